SELECT 'key_unique' AS rule, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT sofifa_id, year FROM player_snapshots)) AS BIGINT) AS n_violations FROM player_snapshots
UNION ALL SELECT 'score_0_100', count(*) FILTER (WHERE NOT overall BETWEEN 0 AND 100 OR NOT potential BETWEEN 0 AND 100
  OR NOT pace BETWEEN 0 AND 100 OR NOT shooting BETWEEN 0 AND 100 OR NOT passing BETWEEN 0 AND 100
  OR NOT dribbling BETWEEN 0 AND 100 OR NOT defending BETWEEN 0 AND 100 OR NOT physic BETWEEN 0 AND 100) FROM player_snapshots
UNION ALL SELECT 'score_1_5', count(*) FILTER (WHERE NOT international_reputation BETWEEN 1 AND 5
  OR NOT weak_foot BETWEEN 1 AND 5 OR NOT skill_moves BETWEEN 1 AND 5) FROM player_snapshots
UNION ALL SELECT 'preferred_foot_level', count(*) FILTER (WHERE lower(preferred_foot) NOT IN ('left', 'right')) FROM player_snapshots
UNION ALL SELECT 'real_face_level', count(*) FILTER (WHERE lower(real_face) NOT IN ('yes', 'no')) FROM player_snapshots
UNION ALL SELECT 'contract_year_4_digits', count(*) FILTER (WHERE NOT contract_valid_until BETWEEN 1000 AND 9999) FROM player_snapshots
UNION ALL SELECT 'height_3_digits', count(*) FILTER (WHERE NOT height_cm BETWEEN 100 AND 999) FROM player_snapshots
UNION ALL SELECT 'weight_2_3_digits', count(*) FILTER (WHERE NOT weight_kg BETWEEN 10 AND 999) FROM player_snapshots
