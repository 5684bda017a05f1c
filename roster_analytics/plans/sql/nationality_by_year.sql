WITH counts AS (
  SELECT CAST(year AS VARCHAR) AS year_label, nationality, count(DISTINCT long_name) AS n_players
  FROM player_snapshots WHERE nationality IS NOT NULL GROUP BY year, nationality
  UNION ALL
  SELECT 'all', nationality, count(DISTINCT long_name)
  FROM player_snapshots WHERE nationality IS NOT NULL GROUP BY nationality
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year_label ORDER BY n_players DESC, nationality) AS rn FROM counts
)
SELECT year_label, nationality, n_players FROM ranked WHERE rn = 1
