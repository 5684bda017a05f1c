SELECT year, loaned_from, club, count(DISTINCT sofifa_id) AS n_players
FROM player_snapshots WHERE loaned_from IS NOT NULL GROUP BY year, loaned_from, club
