WITH u AS (SELECT DISTINCT * FROM roster_updates),
d AS (SELECT *, epoch_us(received_at) - epoch_us(updated_at) AS delay FROM u)
SELECT year, change_type, count(*) AS n_updates,
       count(*) FILTER (WHERE delay > 86400000000) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_early,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY year, change_type
