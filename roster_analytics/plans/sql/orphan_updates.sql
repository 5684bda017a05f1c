WITH u AS (SELECT DISTINCT * FROM roster_updates)
SELECT update_id, sofifa_id, year, change_type, updated_at FROM u
WHERE NOT EXISTS (SELECT 1 FROM player_snapshots p WHERE p.sofifa_id = u.sofifa_id AND p.year = u.year)
