-- Hour folders that received files more than 75 minutes after their hour started.
SELECT source_prefix, hour_path, count(*) AS n_late_files, min(landed_at) AS first_late_at
FROM landed_files
WHERE landed_at > strptime(hour_path, '%Y-%m-%d/%H') + INTERVAL 75 MINUTE
GROUP BY source_prefix, hour_path
