WITH copies AS (SELECT *, count(*) AS _copies FROM player_snapshots GROUP BY ALL)
SELECT sofifa_id, year, CAST(sum(_copies) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM copies GROUP BY sofifa_id, year HAVING count(*) > 1
