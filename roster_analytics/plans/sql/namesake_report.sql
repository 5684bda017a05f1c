SELECT long_name, short_name, count(DISTINCT sofifa_id) AS n_ids, count(*) AS n_rows
FROM player_snapshots WHERE long_name IS NOT NULL AND short_name IS NOT NULL
GROUP BY long_name, short_name HAVING count(DISTINCT sofifa_id) > 1
