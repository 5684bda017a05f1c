WITH counts AS (
  SELECT club, count(DISTINCT long_name) AS n_players
  FROM player_snapshots WHERE year = 2017 AND contract_valid_until = 2021 GROUP BY club
)
SELECT CAST(row_number() OVER (ORDER BY n_players DESC, club ASC NULLS LAST) AS INTEGER) AS rank, club, n_players
FROM counts ORDER BY rank LIMIT 5
