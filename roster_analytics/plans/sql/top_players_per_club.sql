WITH per AS (
  SELECT year, club, sofifa_id, max(overall) AS overall, min(long_name) AS long_name
  FROM player_snapshots WHERE club IS NOT NULL GROUP BY year, club, sofifa_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, club ORDER BY overall DESC NULLS LAST, sofifa_id) AS rn FROM per
)
SELECT year, club, CAST(rn AS INTEGER) AS rank, sofifa_id, long_name, overall FROM ranked WHERE rn <= 3
