WITH rows AS (SELECT DISTINCT * FROM player_snapshots),
ranked AS (
  SELECT year, sofifa_id, long_name, overall, potential, potential - overall AS gap,
         row_number() OVER (PARTITION BY year ORDER BY potential - overall DESC NULLS LAST, overall DESC NULLS LAST, sofifa_id, long_name) AS rn
  FROM rows
)
SELECT year, CAST(rn AS INTEGER) AS rank, sofifa_id, long_name, overall, potential, gap FROM ranked WHERE rn <= 10
