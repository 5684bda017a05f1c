WITH counts AS (
  SELECT year, club, count(DISTINCT long_name) AS n_players FROM player_snapshots GROUP BY year, club
)
SELECT year, count(*) AS n_clubs, min(n_players) = max(n_players) AS all_equal
FROM counts GROUP BY year
