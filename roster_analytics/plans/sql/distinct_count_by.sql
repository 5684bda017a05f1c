SELECT year, club, count(DISTINCT long_name) AS n_players
FROM player_snapshots
GROUP BY year, club
