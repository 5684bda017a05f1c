WITH flagged AS (SELECT sofifa_id, year, long_name, list_filter([CASE WHEN COALESCE(NOT contract_valid_until BETWEEN 1000 AND 9999, false) THEN 'contract_year_4_digits' END, CASE WHEN COALESCE(NOT height_cm BETWEEN 100 AND 999, false) THEN 'height_3_digits' END, CASE WHEN COALESCE(lower(preferred_foot) NOT IN ('left', 'right'), false) THEN 'preferred_foot_level' END, CASE WHEN COALESCE(lower(real_face) NOT IN ('yes', 'no'), false) THEN 'real_face_level' END, CASE WHEN COALESCE(NOT overall BETWEEN 0 AND 100 OR NOT potential BETWEEN 0 AND 100 OR NOT pace BETWEEN 0 AND 100 OR NOT shooting BETWEEN 0 AND 100 OR NOT passing BETWEEN 0 AND 100 OR NOT dribbling BETWEEN 0 AND 100 OR NOT defending BETWEEN 0 AND 100 OR NOT physic BETWEEN 0 AND 100, false) THEN 'score_0_100' END, CASE WHEN COALESCE(NOT international_reputation BETWEEN 1 AND 5 OR NOT weak_foot BETWEEN 1 AND 5 OR NOT skill_moves BETWEEN 1 AND 5, false) THEN 'score_1_5' END, CASE WHEN COALESCE(NOT weight_kg BETWEEN 10 AND 999, false) THEN 'weight_2_3_digits' END], lambda x: x IS NOT NULL) AS failed_rules FROM player_snapshots)
SELECT sofifa_id, year, long_name, failed_rules, len(failed_rules) = 0 AS is_valid FROM flagged
