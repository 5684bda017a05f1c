WITH per AS (
  SELECT sofifa_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
         count(DISTINCT trim(club)) AS n_clubs, max(overall) AS peak_overall
  FROM player_snapshots GROUP BY sofifa_id
)
SELECT per.sofifa_id, first_year, last_year, n_years, n_clubs, peak_overall,
  (SELECT min(p.year) FROM player_snapshots p WHERE p.sofifa_id = per.sofifa_id AND p.overall = per.peak_overall) AS peak_year,
  (SELECT min(p.long_name) FROM player_snapshots p WHERE p.sofifa_id = per.sofifa_id AND p.year = per.last_year) AS long_name
FROM per
