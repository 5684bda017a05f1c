WITH d AS (
  SELECT DISTINCT sofifa_id, trim(club) AS club, overall, wage_eur, player_positions, contract_valid_until
  FROM player_snapshots WHERE year = 2020),
l AS (
  SELECT *, list_transform(string_split(player_positions, ','), lambda x: trim(x)) AS positions FROM d
  WHERE sofifa_id IN (SELECT sofifa_id FROM d GROUP BY sofifa_id HAVING count(*) = 1) AND contract_valid_until = 2021 AND club IS NOT NULL),
r AS (
  SELECT a.sofifa_id, a.club, row_number() OVER (PARTITION BY a.sofifa_id ORDER BY b.wage_eur, b.overall DESC, b.sofifa_id) AS rank,
    b.sofifa_id AS candidate_id, b.overall AS candidate_overall, b.wage_eur AS candidate_wage
  FROM l a JOIN l b ON a.club <> b.club AND b.overall >= a.overall AND list_has_any(a.positions, b.positions))
SELECT * FROM r WHERE rank <= 3
