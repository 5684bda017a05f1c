WITH counts AS (
  SELECT year, club, count(DISTINCT long_name) AS n_players FROM player_snapshots GROUP BY year, club
)
SELECT year, club, n_players, CAST(rank() OVER (PARTITION BY year ORDER BY n_players DESC) AS INTEGER) AS rank
FROM counts
