WITH pairs AS (
  SELECT year, 'nation' AS kind, nation_position AS position, long_name FROM player_snapshots
  UNION ALL
  SELECT year, 'team' AS kind, team_position AS position, long_name FROM player_snapshots
), counts AS (
  SELECT CAST(year AS VARCHAR) AS year_label, kind, position, count(DISTINCT long_name) AS n_players
  FROM pairs WHERE position IS NOT NULL GROUP BY year, kind, position
  UNION ALL
  SELECT 'all', kind, position, count(DISTINCT long_name)
  FROM pairs WHERE position IS NOT NULL GROUP BY kind, position
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year_label, kind ORDER BY n_players DESC, position) AS rn FROM counts
)
SELECT year_label, kind, position, n_players FROM ranked WHERE rn = 1
