-- Current state of source 'brand' (key BRAND_ID): newest change row per key, deletes dropped.
-- Change row: insert -> after image; delete -> before image; update -> before overlaid by after,
-- where a column present in after wins even when it is null.  Newest: highest op_ts (absent lowest),
-- ties to the later input position (hour folder, file, line, place in the line).
WITH src AS (
    SELECT source_prefix FROM cdc_sources WHERE source_name = 'brand'
), lines AS (
    SELECT l.hour_path, l.file_name, l.line_no,
           list_filter(string_split(
               regexp_replace(
                   regexp_replace(regexp_replace(l.line, '^\s+', ''), '\}\s+$', '}'),
                   '\}\s*\{(\s*"\w)', '}' || chr(30) || '{\1', 'g'),
               chr(30)), lambda x: x <> '') AS recs
    FROM landed_lines l JOIN src USING (source_prefix)
), pieces AS (
    SELECT hour_path, file_name, line_no, unnest(recs) AS record, generate_subscripts(recs, 1) AS rec_pos
    FROM lines
), events AS (
    SELECT hour_path, file_name, line_no, rec_pos,
           json_extract_string(record, '$.op_type') AS op_type,
           json_extract_string(record, '$.op_ts') AS op_ts,
           CASE WHEN json_type(json_extract(record, '$.before')) = 'OBJECT' THEN json_extract(record, '$.before') END AS b,
           CASE WHEN json_type(json_extract(record, '$.after')) = 'OBJECT' THEN json_extract(record, '$.after') END AS a
    FROM pieces
    WHERE json_valid(record) AND starts_with(record, '{')
), changes AS (
    SELECT hour_path, file_name, line_no, rec_pos, op_type, op_ts,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.BRAND_ID') WHEN op_type = 'D' THEN json_extract_string(b, '$.BRAND_ID')
                WHEN json_exists(a, '$.BRAND_ID') THEN json_extract_string(a, '$.BRAND_ID') ELSE json_extract_string(b, '$.BRAND_ID') END AS BRAND_ID,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.BRAND_NM') WHEN op_type = 'D' THEN json_extract_string(b, '$.BRAND_NM')
                WHEN json_exists(a, '$.BRAND_NM') THEN json_extract_string(a, '$.BRAND_NM') ELSE json_extract_string(b, '$.BRAND_NM') END AS BRAND_NM,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.BRAND_DESC') WHEN op_type = 'D' THEN json_extract_string(b, '$.BRAND_DESC')
                WHEN json_exists(a, '$.BRAND_DESC') THEN json_extract_string(a, '$.BRAND_DESC') ELSE json_extract_string(b, '$.BRAND_DESC') END AS BRAND_DESC,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.PRIVATE_LABEL_FLG') WHEN op_type = 'D' THEN json_extract_string(b, '$.PRIVATE_LABEL_FLG')
                WHEN json_exists(a, '$.PRIVATE_LABEL_FLG') THEN json_extract_string(a, '$.PRIVATE_LABEL_FLG') ELSE json_extract_string(b, '$.PRIVATE_LABEL_FLG') END AS PRIVATE_LABEL_FLG,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.LAST_UPD_USER') WHEN op_type = 'D' THEN json_extract_string(b, '$.LAST_UPD_USER')
                WHEN json_exists(a, '$.LAST_UPD_USER') THEN json_extract_string(a, '$.LAST_UPD_USER') ELSE json_extract_string(b, '$.LAST_UPD_USER') END AS LAST_UPD_USER,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.LEGACY_REF') WHEN op_type = 'D' THEN json_extract_string(b, '$.LEGACY_REF')
                WHEN json_exists(a, '$.LEGACY_REF') THEN json_extract_string(a, '$.LEGACY_REF') ELSE json_extract_string(b, '$.LEGACY_REF') END AS LEGACY_REF
    FROM events
    WHERE op_type IN ('I', 'U', 'D')
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY BRAND_ID
               ORDER BY op_ts DESC NULLS LAST, hour_path DESC, file_name DESC, line_no DESC, rec_pos DESC) AS rn
    FROM changes
)
SELECT BRAND_ID, BRAND_NM, BRAND_DESC, PRIVATE_LABEL_FLG, LAST_UPD_USER, LEGACY_REF
FROM ranked
WHERE rn = 1 AND op_type <> 'D'
