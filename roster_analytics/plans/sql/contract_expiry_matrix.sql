SELECT year, contract_valid_until, count(DISTINCT sofifa_id) AS n_players
FROM player_snapshots GROUP BY year, contract_valid_until
