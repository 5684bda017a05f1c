WITH pairs AS (
  SELECT 'nation' AS kind, nation_position AS position, long_name FROM player_snapshots WHERE year = 2019
  UNION ALL
  SELECT 'team' AS kind, team_position AS position, long_name FROM player_snapshots WHERE year = 2019
), counts AS (
  SELECT kind, position, count(DISTINCT long_name) AS n_players FROM pairs WHERE position IS NOT NULL GROUP BY kind, position
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY n_players DESC, position) AS rn FROM counts
)
SELECT kind, position, n_players FROM ranked WHERE rn = 1
