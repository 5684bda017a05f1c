WITH d AS (SELECT DISTINCT sofifa_id, year, trim(club) AS club, value_eur, wage_eur FROM player_snapshots),
s AS (SELECT * FROM d WHERE (sofifa_id, year) IN (SELECT (sofifa_id, year) FROM d GROUP BY sofifa_id, year HAVING count(*) = 1)),
u AS (SELECT DISTINCT update_id, sofifa_id, year, change_type, trim(club) AS club, value_eur, wage_eur, CAST(updated_at AS TIMESTAMP) AS moment FROM roster_updates),
m AS (SELECT s.*, CAST(make_date(year - 1, 10, 1) + to_months(CAST(i AS INT)) AS DATE) AS month_start FROM s, range(10) t(i)),
w AS (
  SELECT m.sofifa_id, m.year, m.month_start,
    max_by(struct_pack(v := CASE WHEN change_type = 'release' THEN NULL ELSE u.club END), row(moment, update_id)) FILTER (WHERE change_type = 'release' OR u.club IS NOT NULL) AS club,
    max_by(u.value_eur, row(moment, update_id)) FILTER (WHERE u.value_eur IS NOT NULL) AS value_eur,
    max_by(u.wage_eur, row(moment, update_id)) FILTER (WHERE u.wage_eur IS NOT NULL) AS wage_eur
  FROM m JOIN u ON u.sofifa_id = m.sofifa_id AND u.year = m.year AND moment < m.month_start GROUP BY ALL),
f AS (
  SELECT m.year, m.month_start, CASE WHEN w.club IS NULL THEN m.club ELSE w.club.v END AS club,
    coalesce(w.value_eur, m.value_eur) AS value_eur, coalesce(w.wage_eur, m.wage_eur) AS wage_eur
  FROM m LEFT JOIN w USING (sofifa_id, year, month_start))
SELECT year, month_start, club, count(*) AS n_players, CAST(sum(value_eur) AS BIGINT) AS total_value, CAST(sum(wage_eur) AS BIGINT) AS total_wage
FROM f WHERE club IS NOT NULL GROUP BY year, month_start, club
