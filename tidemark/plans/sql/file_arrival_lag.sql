-- Seconds from the end of each file's hour folder to its arrival, per source prefix.
WITH lags AS (
    SELECT source_prefix,
           epoch_us(landed_at) - epoch_us(strptime(hour_path, '%Y-%m-%d/%H') + INTERVAL 1 HOUR) AS lag_us
    FROM landed_files
)
SELECT source_prefix, count(*) AS n_files,
       CAST(floor(min(lag_us) / 1e6) AS BIGINT) AS min_lag_s,
       CAST(floor(max(lag_us) / 1e6) AS BIGINT) AS max_lag_s,
       avg(lag_us) / 1e6 AS mean_lag_s
FROM lags
GROUP BY source_prefix
