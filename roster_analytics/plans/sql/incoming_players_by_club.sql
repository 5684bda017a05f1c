WITH u AS (SELECT DISTINCT * FROM roster_updates)
SELECT year, club,
  count(DISTINCT sofifa_id) FILTER (WHERE change_type = 'transfer') AS n_transfers,
  count(DISTINCT sofifa_id) FILTER (WHERE change_type = 'loan') AS n_loans,
  count(DISTINCT sofifa_id) AS n_players
FROM u WHERE change_type IN ('transfer', 'loan') AND club IS NOT NULL
GROUP BY year, club
