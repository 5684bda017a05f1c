WITH rows AS (SELECT DISTINCT * FROM player_snapshots)
SELECT r.year, c.league_name, CAST(sum(r.value_eur) AS BIGINT) AS total_value,
       avg(r.overall) AS avg_overall, max(r.overall) AS max_overall
FROM rows r JOIN clubs c ON r.club = c.club_name
GROUP BY r.year, c.league_name
