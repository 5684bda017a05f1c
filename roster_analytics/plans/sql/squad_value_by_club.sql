WITH rows AS (SELECT DISTINCT * FROM player_snapshots)
SELECT year, club, count(DISTINCT sofifa_id) AS n_players,
       CAST(COALESCE(sum(value_eur), 0) AS BIGINT) AS total_value,
       CAST(COALESCE(sum(wage_eur), 0) AS BIGINT) AS total_wage
FROM rows WHERE club IS NOT NULL GROUP BY year, club
