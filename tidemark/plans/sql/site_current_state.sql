-- Current state of source 'site' (key SITE_TYP_CD, SITE_NBR): newest change row per key, deletes dropped.
-- Change row: insert -> after image; delete -> before image; update -> before overlaid by after,
-- where a column present in after wins even when it is null.  Newest: highest op_ts (absent lowest),
-- ties to the later input position (hour folder, file, line, place in the line).
WITH src AS (
    SELECT source_prefix FROM cdc_sources WHERE source_name = 'site'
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
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.SITE_TYP_CD') WHEN op_type = 'D' THEN json_extract_string(b, '$.SITE_TYP_CD')
                WHEN json_exists(a, '$.SITE_TYP_CD') THEN json_extract_string(a, '$.SITE_TYP_CD') ELSE json_extract_string(b, '$.SITE_TYP_CD') END AS SITE_TYP_CD,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.SITE_NBR') WHEN op_type = 'D' THEN json_extract_string(b, '$.SITE_NBR')
                WHEN json_exists(a, '$.SITE_NBR') THEN json_extract_string(a, '$.SITE_NBR') ELSE json_extract_string(b, '$.SITE_NBR') END AS SITE_NBR,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.SITE_NM') WHEN op_type = 'D' THEN json_extract_string(b, '$.SITE_NM')
                WHEN json_exists(a, '$.SITE_NM') THEN json_extract_string(a, '$.SITE_NM') ELSE json_extract_string(b, '$.SITE_NM') END AS SITE_NM,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.ADDR_LINE_1') WHEN op_type = 'D' THEN json_extract_string(b, '$.ADDR_LINE_1')
                WHEN json_exists(a, '$.ADDR_LINE_1') THEN json_extract_string(a, '$.ADDR_LINE_1') ELSE json_extract_string(b, '$.ADDR_LINE_1') END AS ADDR_LINE_1,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.CITY_NM') WHEN op_type = 'D' THEN json_extract_string(b, '$.CITY_NM')
                WHEN json_exists(a, '$.CITY_NM') THEN json_extract_string(a, '$.CITY_NM') ELSE json_extract_string(b, '$.CITY_NM') END AS CITY_NM,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.STATE_CD') WHEN op_type = 'D' THEN json_extract_string(b, '$.STATE_CD')
                WHEN json_exists(a, '$.STATE_CD') THEN json_extract_string(a, '$.STATE_CD') ELSE json_extract_string(b, '$.STATE_CD') END AS STATE_CD,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.POSTAL_CD') WHEN op_type = 'D' THEN json_extract_string(b, '$.POSTAL_CD')
                WHEN json_exists(a, '$.POSTAL_CD') THEN json_extract_string(a, '$.POSTAL_CD') ELSE json_extract_string(b, '$.POSTAL_CD') END AS POSTAL_CD,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.LAT') WHEN op_type = 'D' THEN json_extract_string(b, '$.LAT')
                WHEN json_exists(a, '$.LAT') THEN json_extract_string(a, '$.LAT') ELSE json_extract_string(b, '$.LAT') END AS LAT,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.LON') WHEN op_type = 'D' THEN json_extract_string(b, '$.LON')
                WHEN json_exists(a, '$.LON') THEN json_extract_string(a, '$.LON') ELSE json_extract_string(b, '$.LON') END AS LON,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.STORE_FMT_CD') WHEN op_type = 'D' THEN json_extract_string(b, '$.STORE_FMT_CD')
                WHEN json_exists(a, '$.STORE_FMT_CD') THEN json_extract_string(a, '$.STORE_FMT_CD') ELSE json_extract_string(b, '$.STORE_FMT_CD') END AS STORE_FMT_CD,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.SALES_AREA_ID') WHEN op_type = 'D' THEN json_extract_string(b, '$.SALES_AREA_ID')
                WHEN json_exists(a, '$.SALES_AREA_ID') THEN json_extract_string(a, '$.SALES_AREA_ID') ELSE json_extract_string(b, '$.SALES_AREA_ID') END AS SALES_AREA_ID,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.SITE_STAT_CD') WHEN op_type = 'D' THEN json_extract_string(b, '$.SITE_STAT_CD')
                WHEN json_exists(a, '$.SITE_STAT_CD') THEN json_extract_string(a, '$.SITE_STAT_CD') ELSE json_extract_string(b, '$.SITE_STAT_CD') END AS SITE_STAT_CD,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.OPEN_DT') WHEN op_type = 'D' THEN json_extract_string(b, '$.OPEN_DT')
                WHEN json_exists(a, '$.OPEN_DT') THEN json_extract_string(a, '$.OPEN_DT') ELSE json_extract_string(b, '$.OPEN_DT') END AS OPEN_DT,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.CLOSE_DT') WHEN op_type = 'D' THEN json_extract_string(b, '$.CLOSE_DT')
                WHEN json_exists(a, '$.CLOSE_DT') THEN json_extract_string(a, '$.CLOSE_DT') ELSE json_extract_string(b, '$.CLOSE_DT') END AS CLOSE_DT,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.EXT_ATTRS') WHEN op_type = 'D' THEN json_extract_string(b, '$.EXT_ATTRS')
                WHEN json_exists(a, '$.EXT_ATTRS') THEN json_extract_string(a, '$.EXT_ATTRS') ELSE json_extract_string(b, '$.EXT_ATTRS') END AS EXT_ATTRS,
           CASE WHEN op_type = 'I' THEN json_extract_string(a, '$.TIMEZONE_NM') WHEN op_type = 'D' THEN json_extract_string(b, '$.TIMEZONE_NM')
                WHEN json_exists(a, '$.TIMEZONE_NM') THEN json_extract_string(a, '$.TIMEZONE_NM') ELSE json_extract_string(b, '$.TIMEZONE_NM') END AS TIMEZONE_NM
    FROM events
    WHERE op_type IN ('I', 'U', 'D')
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY SITE_TYP_CD, SITE_NBR
               ORDER BY op_ts DESC NULLS LAST, hour_path DESC, file_name DESC, line_no DESC, rec_pos DESC) AS rn
    FROM changes
)
SELECT SITE_TYP_CD, SITE_NBR, SITE_NM, ADDR_LINE_1, CITY_NM, STATE_CD, POSTAL_CD, LAT, LON, STORE_FMT_CD, SALES_AREA_ID, SITE_STAT_CD, OPEN_DT, CLOSE_DT, EXT_ATTRS, TIMEZONE_NM
FROM ranked
WHERE rn = 1 AND op_type <> 'D'
