SELECT CAST(row_number() OVER (ORDER BY value_eur DESC NULLS LAST, sofifa_id) AS INTEGER) AS rank,
       sofifa_id, long_name, value_eur
FROM player_snapshots WHERE year = 2020
ORDER BY rank LIMIT 10
