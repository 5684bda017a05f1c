WITH counts AS (
  SELECT nationality, count(DISTINCT long_name) AS n_players
  FROM player_snapshots WHERE year = 2020 AND nationality IS NOT NULL GROUP BY nationality
)
SELECT nationality, n_players FROM counts ORDER BY n_players DESC, nationality LIMIT 1
