WITH per AS (
  SELECT sofifa_id, year, max(trim(club)) AS club,
         count(DISTINCT trim(club)) + max(CASE WHEN club IS NULL THEN 1 ELSE 0 END) AS n_values
  FROM player_snapshots GROUP BY sofifa_id, year
), known AS (SELECT * FROM per WHERE n_values = 1)
SELECT a.sofifa_id, a.year AS from_year, a.club AS from_club, b.club AS to_club
FROM known a JOIN known b ON a.sofifa_id = b.sofifa_id AND b.year = a.year + 1
WHERE a.club IS DISTINCT FROM b.club
