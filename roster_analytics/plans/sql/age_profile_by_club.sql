WITH rows AS (SELECT DISTINCT * FROM player_snapshots)
SELECT year, club, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM rows WHERE club IS NOT NULL GROUP BY year, club
