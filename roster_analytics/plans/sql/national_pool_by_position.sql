SELECT year, nationality, nation_position, count(DISTINCT sofifa_id) AS n_players, max(overall) AS best_overall
FROM player_snapshots WHERE nationality IS NOT NULL AND nation_position IS NOT NULL
GROUP BY year, nationality, nation_position
