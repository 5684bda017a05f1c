WITH per AS (SELECT sofifa_id, year, max(overall) AS overall FROM player_snapshots GROUP BY sofifa_id, year)
SELECT cur.sofifa_id, cur.year, prev.overall AS overall_prev, cur.overall, cur.overall - prev.overall AS change
FROM per cur JOIN per prev ON cur.sofifa_id = prev.sofifa_id AND cur.year = prev.year + 1
