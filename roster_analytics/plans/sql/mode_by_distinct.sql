WITH counts AS (
  SELECT player_positions AS value, count(DISTINCT long_name) AS n_players
  FROM player_snapshots WHERE player_positions IS NOT NULL GROUP BY player_positions
)
SELECT value, n_players FROM counts ORDER BY n_players DESC, value LIMIT 1
