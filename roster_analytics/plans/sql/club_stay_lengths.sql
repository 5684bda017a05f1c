WITH known AS (
  SELECT sofifa_id, year, min(trim(club)) AS club FROM player_snapshots GROUP BY sofifa_id, year
  HAVING count(club) = 0 OR (count(club) = count(*) AND count(DISTINCT trim(club)) = 1)),
runs AS (SELECT *, year - row_number() OVER (PARTITION BY sofifa_id, club ORDER BY year) AS run FROM known WHERE club IS NOT NULL),
stays AS (SELECT sofifa_id, club, min(year) AS a, max(year) AS b, count(*) AS n FROM runs GROUP BY sofifa_id, club, run),
seen AS (
  SELECT club, n, EXISTS (SELECT 1 FROM known k WHERE k.sofifa_id = s.sofifa_id AND k.year = b + 1) AS ended FROM stays s
  WHERE EXISTS (SELECT 1 FROM known k WHERE k.sofifa_id = s.sofifa_id AND k.year = a - 1)),
counts AS (
  SELECT club, CAST(y AS INT) AS years, count(*) AS n_observed, count(*) FILTER (WHERE ended AND n = y) AS n_left
  FROM seen JOIN range(1, 100) t(y) ON n > y OR (ended AND n = y) GROUP BY club, y)
SELECT *, product(1 - n_left / n_observed) OVER (PARTITION BY club ORDER BY years) AS share_staying FROM counts
