WITH m AS (SELECT DISTINCT year, trim(club) AS club, sofifa_id FROM player_snapshots WHERE club IS NOT NULL),
first_year AS (SELECT min(year) AS y FROM player_snapshots),
sizes AS (SELECT year, club, count(*) AS n_players FROM m GROUP BY year, club),
arr AS (SELECT cur.year, cur.club, count(*) AS a FROM m cur
        WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.year = cur.year - 1 AND p.club = cur.club AND p.sofifa_id = cur.sofifa_id)
        GROUP BY cur.year, cur.club),
dep AS (SELECT p.year + 1 AS year, p.club, count(*) AS d FROM m p
        WHERE NOT EXISTS (SELECT 1 FROM m cur WHERE cur.year = p.year + 1 AND cur.club = p.club AND cur.sofifa_id = p.sofifa_id)
        GROUP BY p.year + 1, p.club)
SELECT s.year, s.club, s.n_players,
  CASE WHEN s.year = (SELECT y FROM first_year) THEN NULL ELSE CAST(COALESCE(arr.a, 0) AS BIGINT) END AS n_arrivals,
  CASE WHEN s.year = (SELECT y FROM first_year) THEN NULL ELSE CAST(COALESCE(dep.d, 0) AS BIGINT) END AS n_departures
FROM sizes s LEFT JOIN arr ON s.year = arr.year AND s.club = arr.club
LEFT JOIN dep ON s.year = dep.year AND s.club = dep.club
