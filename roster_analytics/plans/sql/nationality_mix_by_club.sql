WITH rows AS (SELECT * FROM player_snapshots WHERE club IS NOT NULL),
totals AS (
  SELECT year, club, count(DISTINCT sofifa_id) AS n_players, count(DISTINCT nationality) AS n_nationalities
  FROM rows GROUP BY year, club
), per_nat AS (
  SELECT year, club, nationality, count(DISTINCT sofifa_id) AS n,
         row_number() OVER (PARTITION BY year, club ORDER BY count(DISTINCT sofifa_id) DESC, nationality) AS rn
  FROM rows WHERE nationality IS NOT NULL GROUP BY year, club, nationality
)
SELECT t.year, t.club, t.n_players, t.n_nationalities, p.nationality AS top_nationality,
       CAST(p.n AS DOUBLE) / t.n_players AS top_share
FROM totals t LEFT JOIN per_nat p ON t.year = p.year AND t.club = p.club AND p.rn = 1
