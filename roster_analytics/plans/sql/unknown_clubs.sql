SELECT p.club, count(*) AS n_rows, count(DISTINCT p.sofifa_id) AS n_players,
       EXISTS (SELECT 1 FROM clubs c2 WHERE c2.club_name = trim(p.club)) AS trimmed_match
FROM player_snapshots p
WHERE p.club IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clubs c WHERE c.club_name = p.club)
GROUP BY p.club
