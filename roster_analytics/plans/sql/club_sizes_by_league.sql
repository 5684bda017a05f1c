SELECT p.year, c.league_name, count(DISTINCT p.club) AS n_clubs, count(DISTINCT p.sofifa_id) AS n_players
FROM player_snapshots p JOIN clubs c ON p.club = c.club_name
GROUP BY p.year, c.league_name
