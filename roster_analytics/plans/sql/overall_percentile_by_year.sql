WITH rows AS (SELECT DISTINCT * FROM player_snapshots),
sized AS (SELECT year, count(*) AS n FROM rows GROUP BY year)
SELECT r.sofifa_id, r.year, r.overall,
  CASE WHEN r.overall IS NULL THEN NULL WHEN s.n <= 1 THEN 0.0
       ELSE CAST((SELECT count(*) FROM rows o WHERE o.year = r.year AND o.overall < r.overall) AS DOUBLE) / (s.n - 1) END AS pct
FROM rows r JOIN sized s ON r.year = s.year
