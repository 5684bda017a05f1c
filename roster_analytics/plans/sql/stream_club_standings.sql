WITH d AS (SELECT DISTINCT sofifa_id, year, trim(club) AS club, contract_valid_until AS ends FROM player_snapshots),
s AS (SELECT * FROM d WHERE (sofifa_id, year) IN (SELECT (sofifa_id, year) FROM d GROUP BY sofifa_id, year HAVING count(*) = 1)),
w AS (
  SELECT sofifa_id, year,
    max_by(struct_pack(v := CASE WHEN change_type = 'release' THEN NULL ELSE trim(club) END), row(updated_at, update_id)) FILTER (WHERE change_type = 'release' OR club IS NOT NULL) AS club,
    max_by(struct_pack(v := CASE WHEN change_type = 'release' THEN NULL ELSE contract_valid_until END), row(updated_at, update_id)) FILTER (WHERE change_type = 'release' OR contract_valid_until IS NOT NULL) AS ends
  FROM roster_updates GROUP BY sofifa_id, year),
f AS (
  SELECT s.year, CASE WHEN w.club IS NULL THEN s.club ELSE w.club.v END AS club, CASE WHEN w.ends IS NULL THEN s.ends ELSE w.ends.v END AS ends
  FROM s LEFT JOIN w USING (sofifa_id, year))
SELECT year, club, count(*) AS n_players, count(*) FILTER (WHERE ends = 2021) AS n_expiring FROM f WHERE club IS NOT NULL GROUP BY year, club
