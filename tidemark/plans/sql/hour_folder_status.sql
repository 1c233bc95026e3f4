-- Every source and hour of 2026-03-02/00 .. 2026-03-08/23: missing, empty (no record) or present.
WITH hours AS (
    SELECT strftime(ts, '%Y-%m-%d/%H') AS hour_path
    FROM generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-08 23:00:00', INTERVAL 1 HOUR) AS t(ts)
), files AS (
    SELECT source_prefix, hour_path, count(*) AS n_files FROM landed_files GROUP BY ALL
), lines AS (
    SELECT source_prefix, hour_path, count(*) AS n_lines,
           count(*) FILTER (WHERE regexp_matches(line, '\S')) AS n_nonblank
    FROM landed_lines GROUP BY ALL
)
SELECT s.source_name, h.hour_path,
       CASE WHEN coalesce(f.n_files, 0) = 0 THEN 'missing'
            WHEN coalesce(l.n_nonblank, 0) = 0 THEN 'empty'
            ELSE 'present' END AS status,
       coalesce(f.n_files, 0) AS n_files,
       coalesce(l.n_lines, 0) AS n_lines
FROM cdc_sources s
CROSS JOIN hours h
LEFT JOIN files f ON f.source_prefix = s.source_prefix AND f.hour_path = h.hour_path
LEFT JOIN lines l ON l.source_prefix = s.source_prefix AND l.hour_path = h.hour_path
