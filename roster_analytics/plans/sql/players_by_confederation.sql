SELECT p.year, c.confederation, count(DISTINCT p.sofifa_id) AS n_players, count(DISTINCT c.country) AS n_countries
FROM player_snapshots p LEFT JOIN countries c ON p.nationality = c.country
GROUP BY p.year, c.confederation
