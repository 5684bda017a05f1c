WITH rows AS (SELECT DISTINCT * FROM player_snapshots)
SELECT year, team_position, CAST(overall - (((overall % 5) + 5) % 5) AS INTEGER) AS bin, count(*) AS n_rows
FROM rows GROUP BY ALL
