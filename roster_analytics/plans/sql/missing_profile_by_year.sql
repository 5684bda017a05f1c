SELECT substr(column_name, 3) AS column_name, _year AS year, CAST(n_missing AS BIGINT) AS n_missing, CAST(n_missing AS DOUBLE) / _rows AS ratio FROM (SELECT * FROM (SELECT year AS _year, count(*) AS _rows, count(*) FILTER (WHERE "sofifa_id" IS NULL) AS m_sofifa_id, count(*) FILTER (WHERE "player_url" IS NULL) AS m_player_url, count(*) FILTER (WHERE "short_name" IS NULL) AS m_short_name, count(*) FILTER (WHERE "long_name" IS NULL) AS m_long_name, count(*) FILTER (WHERE "age" IS NULL) AS m_age, count(*) FILTER (WHERE "dob" IS NULL) AS m_dob, count(*) FILTER (WHERE "height_cm" IS NULL) AS m_height_cm, count(*) FILTER (WHERE "weight_kg" IS NULL) AS m_weight_kg, count(*) FILTER (WHERE "nationality" IS NULL) AS m_nationality, count(*) FILTER (WHERE "club" IS NULL) AS m_club, count(*) FILTER (WHERE "overall" IS NULL) AS m_overall, count(*) FILTER (WHERE "potential" IS NULL) AS m_potential, count(*) FILTER (WHERE "value_eur" IS NULL) AS m_value_eur, count(*) FILTER (WHERE "wage_eur" IS NULL) AS m_wage_eur, count(*) FILTER (WHERE "player_positions" IS NULL) AS m_player_positions, count(*) FILTER (WHERE "preferred_foot" IS NULL) AS m_preferred_foot, count(*) FILTER (WHERE "international_reputation" IS NULL) AS m_international_reputation, count(*) FILTER (WHERE "weak_foot" IS NULL) AS m_weak_foot, count(*) FILTER (WHERE "skill_moves" IS NULL) AS m_skill_moves, count(*) FILTER (WHERE "work_rate" IS NULL) AS m_work_rate, count(*) FILTER (WHERE "body_type" IS NULL) AS m_body_type, count(*) FILTER (WHERE "real_face" IS NULL) AS m_real_face, count(*) FILTER (WHERE "release_clause_eur" IS NULL) AS m_release_clause_eur, count(*) FILTER (WHERE "player_tags" IS NULL) AS m_player_tags, count(*) FILTER (WHERE "team_position" IS NULL) AS m_team_position, count(*) FILTER (WHERE "team_jersey_number" IS NULL) AS m_team_jersey_number, count(*) FILTER (WHERE "loaned_from" IS NULL) AS m_loaned_from, count(*) FILTER (WHERE "joined" IS NULL) AS m_joined, count(*) FILTER (WHERE "contract_valid_until" IS NULL) AS m_contract_valid_until, count(*) FILTER (WHERE "nation_position" IS NULL) AS m_nation_position, count(*) FILTER (WHERE "nation_jersey_number" IS NULL) AS m_nation_jersey_number, count(*) FILTER (WHERE "player_traits" IS NULL) AS m_player_traits, count(*) FILTER (WHERE "pace" IS NULL) AS m_pace, count(*) FILTER (WHERE "shooting" IS NULL) AS m_shooting, count(*) FILTER (WHERE "passing" IS NULL) AS m_passing, count(*) FILTER (WHERE "dribbling" IS NULL) AS m_dribbling, count(*) FILTER (WHERE "defending" IS NULL) AS m_defending, count(*) FILTER (WHERE "physic" IS NULL) AS m_physic, count(*) FILTER (WHERE "gk_diving" IS NULL) AS m_gk_diving, count(*) FILTER (WHERE "gk_handling" IS NULL) AS m_gk_handling, count(*) FILTER (WHERE "gk_kicking" IS NULL) AS m_gk_kicking, count(*) FILTER (WHERE "gk_reflexes" IS NULL) AS m_gk_reflexes, count(*) FILTER (WHERE "gk_speed" IS NULL) AS m_gk_speed, count(*) FILTER (WHERE "gk_positioning" IS NULL) AS m_gk_positioning, count(*) FILTER (WHERE "attacking_crossing" IS NULL) AS m_attacking_crossing, count(*) FILTER (WHERE "attacking_finishing" IS NULL) AS m_attacking_finishing, count(*) FILTER (WHERE "attacking_heading_accuracy" IS NULL) AS m_attacking_heading_accuracy, count(*) FILTER (WHERE "attacking_short_passing" IS NULL) AS m_attacking_short_passing, count(*) FILTER (WHERE "attacking_volleys" IS NULL) AS m_attacking_volleys, count(*) FILTER (WHERE "skill_dribbling" IS NULL) AS m_skill_dribbling, count(*) FILTER (WHERE "skill_curve" IS NULL) AS m_skill_curve, count(*) FILTER (WHERE "skill_fk_accuracy" IS NULL) AS m_skill_fk_accuracy, count(*) FILTER (WHERE "skill_long_passing" IS NULL) AS m_skill_long_passing, count(*) FILTER (WHERE "skill_ball_control" IS NULL) AS m_skill_ball_control, count(*) FILTER (WHERE "movement_acceleration" IS NULL) AS m_movement_acceleration, count(*) FILTER (WHERE "movement_sprint_speed" IS NULL) AS m_movement_sprint_speed, count(*) FILTER (WHERE "movement_agility" IS NULL) AS m_movement_agility, count(*) FILTER (WHERE "movement_reactions" IS NULL) AS m_movement_reactions, count(*) FILTER (WHERE "movement_balance" IS NULL) AS m_movement_balance, count(*) FILTER (WHERE "power_shot_power" IS NULL) AS m_power_shot_power, count(*) FILTER (WHERE "power_jumping" IS NULL) AS m_power_jumping, count(*) FILTER (WHERE "power_stamina" IS NULL) AS m_power_stamina, count(*) FILTER (WHERE "power_strength" IS NULL) AS m_power_strength, count(*) FILTER (WHERE "power_long_shots" IS NULL) AS m_power_long_shots, count(*) FILTER (WHERE "mentality_aggression" IS NULL) AS m_mentality_aggression, count(*) FILTER (WHERE "mentality_interceptions" IS NULL) AS m_mentality_interceptions, count(*) FILTER (WHERE "mentality_positioning" IS NULL) AS m_mentality_positioning, count(*) FILTER (WHERE "mentality_vision" IS NULL) AS m_mentality_vision, count(*) FILTER (WHERE "mentality_penalties" IS NULL) AS m_mentality_penalties, count(*) FILTER (WHERE "mentality_composure" IS NULL) AS m_mentality_composure, count(*) FILTER (WHERE "defending_marking" IS NULL) AS m_defending_marking, count(*) FILTER (WHERE "defending_standing_tackle" IS NULL) AS m_defending_standing_tackle, count(*) FILTER (WHERE "defending_sliding_tackle" IS NULL) AS m_defending_sliding_tackle, count(*) FILTER (WHERE "goalkeeping_diving" IS NULL) AS m_goalkeeping_diving, count(*) FILTER (WHERE "goalkeeping_handling" IS NULL) AS m_goalkeeping_handling, count(*) FILTER (WHERE "goalkeeping_kicking" IS NULL) AS m_goalkeeping_kicking, count(*) FILTER (WHERE "goalkeeping_positioning" IS NULL) AS m_goalkeeping_positioning, count(*) FILTER (WHERE "goalkeeping_reflexes" IS NULL) AS m_goalkeeping_reflexes, count(*) FILTER (WHERE "ls" IS NULL) AS m_ls, count(*) FILTER (WHERE "st" IS NULL) AS m_st, count(*) FILTER (WHERE "rs" IS NULL) AS m_rs, count(*) FILTER (WHERE "lw" IS NULL) AS m_lw, count(*) FILTER (WHERE "lf" IS NULL) AS m_lf, count(*) FILTER (WHERE "cf" IS NULL) AS m_cf, count(*) FILTER (WHERE "rf" IS NULL) AS m_rf, count(*) FILTER (WHERE "rw" IS NULL) AS m_rw, count(*) FILTER (WHERE "lam" IS NULL) AS m_lam, count(*) FILTER (WHERE "cam" IS NULL) AS m_cam, count(*) FILTER (WHERE "ram" IS NULL) AS m_ram, count(*) FILTER (WHERE "lm" IS NULL) AS m_lm, count(*) FILTER (WHERE "lcm" IS NULL) AS m_lcm, count(*) FILTER (WHERE "cm" IS NULL) AS m_cm, count(*) FILTER (WHERE "rcm" IS NULL) AS m_rcm, count(*) FILTER (WHERE "rm" IS NULL) AS m_rm, count(*) FILTER (WHERE "lwb" IS NULL) AS m_lwb, count(*) FILTER (WHERE "ldm" IS NULL) AS m_ldm, count(*) FILTER (WHERE "cdm" IS NULL) AS m_cdm, count(*) FILTER (WHERE "rdm" IS NULL) AS m_rdm, count(*) FILTER (WHERE "rwb" IS NULL) AS m_rwb, count(*) FILTER (WHERE "lb" IS NULL) AS m_lb, count(*) FILTER (WHERE "lcb" IS NULL) AS m_lcb, count(*) FILTER (WHERE "cb" IS NULL) AS m_cb, count(*) FILTER (WHERE "rcb" IS NULL) AS m_rcb, count(*) FILTER (WHERE "rb" IS NULL) AS m_rb, count(*) FILTER (WHERE "year" IS NULL) AS m_year FROM player_snapshots GROUP BY year) UNPIVOT INCLUDE NULLS (n_missing FOR column_name IN (m_sofifa_id, m_player_url, m_short_name, m_long_name, m_age, m_dob, m_height_cm, m_weight_kg, m_nationality, m_club, m_overall, m_potential, m_value_eur, m_wage_eur, m_player_positions, m_preferred_foot, m_international_reputation, m_weak_foot, m_skill_moves, m_work_rate, m_body_type, m_real_face, m_release_clause_eur, m_player_tags, m_team_position, m_team_jersey_number, m_loaned_from, m_joined, m_contract_valid_until, m_nation_position, m_nation_jersey_number, m_player_traits, m_pace, m_shooting, m_passing, m_dribbling, m_defending, m_physic, m_gk_diving, m_gk_handling, m_gk_kicking, m_gk_reflexes, m_gk_speed, m_gk_positioning, m_attacking_crossing, m_attacking_finishing, m_attacking_heading_accuracy, m_attacking_short_passing, m_attacking_volleys, m_skill_dribbling, m_skill_curve, m_skill_fk_accuracy, m_skill_long_passing, m_skill_ball_control, m_movement_acceleration, m_movement_sprint_speed, m_movement_agility, m_movement_reactions, m_movement_balance, m_power_shot_power, m_power_jumping, m_power_stamina, m_power_strength, m_power_long_shots, m_mentality_aggression, m_mentality_interceptions, m_mentality_positioning, m_mentality_vision, m_mentality_penalties, m_mentality_composure, m_defending_marking, m_defending_standing_tackle, m_defending_sliding_tackle, m_goalkeeping_diving, m_goalkeeping_handling, m_goalkeeping_kicking, m_goalkeeping_positioning, m_goalkeeping_reflexes, m_ls, m_st, m_rs, m_lw, m_lf, m_cf, m_rf, m_rw, m_lam, m_cam, m_ram, m_lm, m_lcm, m_cm, m_rcm, m_rm, m_lwb, m_ldm, m_cdm, m_rdm, m_rwb, m_lb, m_lcb, m_cb, m_rcb, m_rb, m_year)))
