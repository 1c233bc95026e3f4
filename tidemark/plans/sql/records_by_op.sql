-- Records per source folder and exact op_type ('#unparsed' for records that are not JSON objects).
-- Lines are split at record boundaries: a closing brace, optional blanks, then an opening brace
-- whose first key starts right away.
WITH pieces AS (
    SELECT source_prefix, hour_path,
           unnest(string_split(
               regexp_replace(
                   regexp_replace(regexp_replace(line, '^\s+', ''), '\}\s+$', '}'),
                   '\}\s*\{(\s*"\w)', '}' || chr(30) || '{\1', 'g'),
               chr(30))) AS record
    FROM landed_lines
)
SELECT source_prefix, hour_path,
       CASE WHEN json_valid(record) AND starts_with(record, '{')
            THEN json_extract_string(record, '$.op_type') ELSE '#unparsed' END AS op_type,
       count(*) AS n
FROM pieces
WHERE record <> ''
GROUP BY ALL
