-- Non-empty files whose lines repeat an earlier file of the same source (earliest landed is the original).
WITH contents AS (
    SELECT f.file_path, f.source_prefix, f.landed_at,
           list(l.line ORDER BY l.line_no) AS lines, count(*) AS n_lines
    FROM landed_files f
    JOIN landed_lines l USING (source_prefix, hour_path, file_name)
    GROUP BY f.file_path, f.source_prefix, f.landed_at
), ranked AS (
    SELECT *, first_value(file_path) OVER (
               PARTITION BY source_prefix, lines ORDER BY landed_at, file_path) AS original_path
    FROM contents
)
SELECT file_path, original_path, n_lines FROM ranked WHERE file_path <> original_path
