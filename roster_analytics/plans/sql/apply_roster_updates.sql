WITH cleaned AS (SELECT sofifa_id, player_url, short_name, long_name, age, dob, height_cm, weight_kg, nationality, club, overall, potential, value_eur, wage_eur, player_positions, preferred_foot, international_reputation, weak_foot, skill_moves, work_rate, body_type, real_face, team_position, team_jersey_number, joined, contract_valid_until, nation_position, pace, shooting, passing, dribbling, defending, physic, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(attacking_crossing, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_crossing, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(attacking_crossing, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_crossing, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS attacking_crossing, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(attacking_finishing, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_finishing, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(attacking_finishing, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_finishing, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS attacking_finishing, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(attacking_heading_accuracy, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_heading_accuracy, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(attacking_heading_accuracy, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_heading_accuracy, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS attacking_heading_accuracy, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(attacking_short_passing, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_short_passing, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(attacking_short_passing, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_short_passing, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS attacking_short_passing, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(attacking_volleys, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_volleys, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(attacking_volleys, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(attacking_volleys, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS attacking_volleys, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(skill_dribbling, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_dribbling, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(skill_dribbling, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_dribbling, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS skill_dribbling, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(skill_curve, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_curve, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(skill_curve, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_curve, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS skill_curve, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(skill_fk_accuracy, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_fk_accuracy, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(skill_fk_accuracy, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_fk_accuracy, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS skill_fk_accuracy, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(skill_long_passing, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_long_passing, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(skill_long_passing, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_long_passing, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS skill_long_passing, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(skill_ball_control, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_ball_control, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(skill_ball_control, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(skill_ball_control, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS skill_ball_control, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(movement_acceleration, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_acceleration, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(movement_acceleration, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_acceleration, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS movement_acceleration, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(movement_sprint_speed, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_sprint_speed, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(movement_sprint_speed, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_sprint_speed, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS movement_sprint_speed, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(movement_agility, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_agility, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(movement_agility, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_agility, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS movement_agility, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(movement_reactions, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_reactions, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(movement_reactions, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_reactions, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS movement_reactions, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(movement_balance, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_balance, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(movement_balance, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(movement_balance, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS movement_balance, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(power_shot_power, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_shot_power, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(power_shot_power, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_shot_power, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS power_shot_power, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(power_jumping, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_jumping, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(power_jumping, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_jumping, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS power_jumping, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(power_stamina, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_stamina, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(power_stamina, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_stamina, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS power_stamina, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(power_strength, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_strength, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(power_strength, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_strength, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS power_strength, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(power_long_shots, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_long_shots, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(power_long_shots, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(power_long_shots, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS power_long_shots, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(mentality_aggression, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_aggression, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(mentality_aggression, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_aggression, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS mentality_aggression, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(mentality_interceptions, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_interceptions, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(mentality_interceptions, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_interceptions, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS mentality_interceptions, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(mentality_positioning, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_positioning, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(mentality_positioning, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_positioning, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS mentality_positioning, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(mentality_vision, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_vision, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(mentality_vision, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_vision, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS mentality_vision, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(mentality_penalties, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_penalties, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(mentality_penalties, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_penalties, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS mentality_penalties, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(mentality_composure, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_composure, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(mentality_composure, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(mentality_composure, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS mentality_composure, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(defending_marking, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(defending_marking, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(defending_marking, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(defending_marking, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS defending_marking, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(defending_standing_tackle, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(defending_standing_tackle, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(defending_standing_tackle, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(defending_standing_tackle, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS defending_standing_tackle, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(defending_sliding_tackle, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(defending_sliding_tackle, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(defending_sliding_tackle, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(defending_sliding_tackle, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS defending_sliding_tackle, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_diving, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_diving, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_diving, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_diving, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS goalkeeping_diving, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_handling, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_handling, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_handling, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_handling, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS goalkeeping_handling, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_kicking, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_kicking, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_kicking, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_kicking, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS goalkeeping_kicking, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_positioning, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_positioning, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_positioning, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_positioning, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS goalkeeping_positioning, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_reflexes, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_reflexes, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(goalkeeping_reflexes, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(goalkeeping_reflexes, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS goalkeeping_reflexes, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(ls, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(ls, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(ls, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(ls, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS ls, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(st, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(st, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(st, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(st, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS st, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rs, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rs, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rs, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rs, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rs, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(lw, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lw, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(lw, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lw, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS lw, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(lf, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lf, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(lf, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lf, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS lf, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(cf, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cf, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(cf, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cf, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS cf, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rf, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rf, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rf, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rf, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rf, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rw, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rw, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rw, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rw, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rw, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(lam, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lam, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(lam, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lam, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS lam, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(cam, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cam, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(cam, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cam, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS cam, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(ram, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(ram, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(ram, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(ram, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS ram, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(lm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(lm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS lm, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(lcm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lcm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(lcm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lcm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS lcm, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(cm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(cm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS cm, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rcm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rcm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rcm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rcm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rcm, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rm, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(lwb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lwb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(lwb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lwb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS lwb, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(ldm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(ldm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(ldm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(ldm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS ldm, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(cdm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cdm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(cdm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cdm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS cdm, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rdm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rdm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rdm, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rdm, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rdm, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rwb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rwb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rwb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rwb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rwb, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(lb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(lb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS lb, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(lcb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lcb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(lcb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(lcb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS lcb, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(cb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(cb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(cb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS cb, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rcb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rcb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rcb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rcb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rcb, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(rb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(rb, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(rb, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rb, year FROM player_snapshots),
means AS (SELECT CAST(trunc(avg(team_jersey_number)) AS INTEGER) AS m_team_jersey_number, CAST(trunc(avg(pace)) AS INTEGER) AS m_pace, CAST(trunc(avg(shooting)) AS INTEGER) AS m_shooting, CAST(trunc(avg(passing)) AS INTEGER) AS m_passing, CAST(trunc(avg(dribbling)) AS INTEGER) AS m_dribbling, CAST(trunc(avg(defending)) AS INTEGER) AS m_defending, CAST(trunc(avg(physic)) AS INTEGER) AS m_physic, CAST(trunc(avg(skill_dribbling)) AS INTEGER) AS m_skill_dribbling, CAST(trunc(avg(movement_acceleration)) AS INTEGER) AS m_movement_acceleration, CAST(trunc(avg(movement_sprint_speed)) AS INTEGER) AS m_movement_sprint_speed, CAST(trunc(avg(movement_agility)) AS INTEGER) AS m_movement_agility, CAST(trunc(avg(movement_balance)) AS INTEGER) AS m_movement_balance, CAST(trunc(avg(power_jumping)) AS INTEGER) AS m_power_jumping, CAST(trunc(avg(power_stamina)) AS INTEGER) AS m_power_stamina, CAST(trunc(avg(power_strength)) AS INTEGER) AS m_power_strength, CAST(trunc(avg(power_long_shots)) AS INTEGER) AS m_power_long_shots, CAST(trunc(avg(mentality_positioning)) AS INTEGER) AS m_mentality_positioning, CAST(trunc(avg(mentality_composure)) AS INTEGER) AS m_mentality_composure, CAST(trunc(avg(defending_marking)) AS INTEGER) AS m_defending_marking, CAST(trunc(avg(goalkeeping_diving)) AS INTEGER) AS m_goalkeeping_diving, CAST(trunc(avg(goalkeeping_handling)) AS INTEGER) AS m_goalkeeping_handling, CAST(trunc(avg(goalkeeping_kicking)) AS INTEGER) AS m_goalkeeping_kicking, CAST(trunc(avg(goalkeeping_positioning)) AS INTEGER) AS m_goalkeeping_positioning, CAST(trunc(avg(goalkeeping_reflexes)) AS INTEGER) AS m_goalkeeping_reflexes, CAST(trunc(avg(ls)) AS INTEGER) AS m_ls, CAST(trunc(avg(st)) AS INTEGER) AS m_st, CAST(trunc(avg(rs)) AS INTEGER) AS m_rs, CAST(trunc(avg(lw)) AS INTEGER) AS m_lw, CAST(trunc(avg(lf)) AS INTEGER) AS m_lf, CAST(trunc(avg(cf)) AS INTEGER) AS m_cf, CAST(trunc(avg(rf)) AS INTEGER) AS m_rf, CAST(trunc(avg(rw)) AS INTEGER) AS m_rw, CAST(trunc(avg(lam)) AS INTEGER) AS m_lam, CAST(trunc(avg(cam)) AS INTEGER) AS m_cam, CAST(trunc(avg(ram)) AS INTEGER) AS m_ram, CAST(trunc(avg(lm)) AS INTEGER) AS m_lm, CAST(trunc(avg(lcm)) AS INTEGER) AS m_lcm, CAST(trunc(avg(cm)) AS INTEGER) AS m_cm, CAST(trunc(avg(rcm)) AS INTEGER) AS m_rcm, CAST(trunc(avg(rm)) AS INTEGER) AS m_rm, CAST(trunc(avg(lwb)) AS INTEGER) AS m_lwb, CAST(trunc(avg(ldm)) AS INTEGER) AS m_ldm, CAST(trunc(avg(cdm)) AS INTEGER) AS m_cdm, CAST(trunc(avg(rdm)) AS INTEGER) AS m_rdm, CAST(trunc(avg(rwb)) AS INTEGER) AS m_rwb, CAST(trunc(avg(lb)) AS INTEGER) AS m_lb, CAST(trunc(avg(lcb)) AS INTEGER) AS m_lcb, CAST(trunc(avg(cb)) AS INTEGER) AS m_cb, CAST(trunc(avg(rcb)) AS INTEGER) AS m_rcb, CAST(trunc(avg(rb)) AS INTEGER) AS m_rb FROM cleaned),
prepared AS (SELECT cleaned.sofifa_id, cleaned.player_url, cleaned.short_name, cleaned.long_name, cleaned.age, CASE WHEN regexp_full_match(cleaned.dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(cleaned.dob, '%Y-%m-%d') AS DATE) END AS dob, cleaned.height_cm, cleaned.weight_kg, cleaned.nationality, cleaned.club, cleaned.overall, cleaned.potential, cleaned.value_eur, cleaned.wage_eur, cleaned.player_positions, cleaned.preferred_foot, cleaned.international_reputation, cleaned.weak_foot, cleaned.skill_moves, cleaned.work_rate, cleaned.body_type, cleaned.real_face, cleaned.team_position, CASE WHEN regexp_full_match(cleaned.joined, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(cleaned.joined, '%Y-%m-%d') AS DATE) END AS joined, cleaned.contract_valid_until, cleaned.nation_position, cleaned.year, cleaned.attacking_crossing, cleaned.attacking_finishing, cleaned.attacking_heading_accuracy, cleaned.attacking_short_passing, cleaned.attacking_volleys, cleaned.skill_curve, cleaned.skill_fk_accuracy, cleaned.skill_long_passing, cleaned.skill_ball_control, cleaned.movement_reactions, cleaned.power_shot_power, cleaned.mentality_aggression, cleaned.mentality_interceptions, cleaned.mentality_vision, cleaned.mentality_penalties, cleaned.defending_standing_tackle, cleaned.defending_sliding_tackle, COALESCE(cleaned.team_jersey_number, means.m_team_jersey_number) AS team_jersey_number, COALESCE(cleaned.pace, means.m_pace) AS pace, COALESCE(cleaned.shooting, means.m_shooting) AS shooting, COALESCE(cleaned.passing, means.m_passing) AS passing, COALESCE(cleaned.dribbling, means.m_dribbling) AS dribbling, COALESCE(cleaned.defending, means.m_defending) AS defending, COALESCE(cleaned.physic, means.m_physic) AS physic, COALESCE(cleaned.skill_dribbling, means.m_skill_dribbling) AS skill_dribbling, COALESCE(cleaned.movement_acceleration, means.m_movement_acceleration) AS movement_acceleration, COALESCE(cleaned.movement_sprint_speed, means.m_movement_sprint_speed) AS movement_sprint_speed, COALESCE(cleaned.movement_agility, means.m_movement_agility) AS movement_agility, COALESCE(cleaned.movement_balance, means.m_movement_balance) AS movement_balance, COALESCE(cleaned.power_jumping, means.m_power_jumping) AS power_jumping, COALESCE(cleaned.power_stamina, means.m_power_stamina) AS power_stamina, COALESCE(cleaned.power_strength, means.m_power_strength) AS power_strength, COALESCE(cleaned.power_long_shots, means.m_power_long_shots) AS power_long_shots, COALESCE(cleaned.mentality_positioning, means.m_mentality_positioning) AS mentality_positioning, COALESCE(cleaned.mentality_composure, means.m_mentality_composure) AS mentality_composure, COALESCE(cleaned.defending_marking, means.m_defending_marking) AS defending_marking, COALESCE(cleaned.goalkeeping_diving, means.m_goalkeeping_diving) AS goalkeeping_diving, COALESCE(cleaned.goalkeeping_handling, means.m_goalkeeping_handling) AS goalkeeping_handling, COALESCE(cleaned.goalkeeping_kicking, means.m_goalkeeping_kicking) AS goalkeeping_kicking, COALESCE(cleaned.goalkeeping_positioning, means.m_goalkeeping_positioning) AS goalkeeping_positioning, COALESCE(cleaned.goalkeeping_reflexes, means.m_goalkeeping_reflexes) AS goalkeeping_reflexes, COALESCE(cleaned.ls, means.m_ls) AS ls, COALESCE(cleaned.st, means.m_st) AS st, COALESCE(cleaned.rs, means.m_rs) AS rs, COALESCE(cleaned.lw, means.m_lw) AS lw, COALESCE(cleaned.lf, means.m_lf) AS lf, COALESCE(cleaned.cf, means.m_cf) AS cf, COALESCE(cleaned.rf, means.m_rf) AS rf, COALESCE(cleaned.rw, means.m_rw) AS rw, COALESCE(cleaned.lam, means.m_lam) AS lam, COALESCE(cleaned.cam, means.m_cam) AS cam, COALESCE(cleaned.ram, means.m_ram) AS ram, COALESCE(cleaned.lm, means.m_lm) AS lm, COALESCE(cleaned.lcm, means.m_lcm) AS lcm, COALESCE(cleaned.cm, means.m_cm) AS cm, COALESCE(cleaned.rcm, means.m_rcm) AS rcm, COALESCE(cleaned.rm, means.m_rm) AS rm, COALESCE(cleaned.lwb, means.m_lwb) AS lwb, COALESCE(cleaned.ldm, means.m_ldm) AS ldm, COALESCE(cleaned.cdm, means.m_cdm) AS cdm, COALESCE(cleaned.rdm, means.m_rdm) AS rdm, COALESCE(cleaned.rwb, means.m_rwb) AS rwb, COALESCE(cleaned.lb, means.m_lb) AS lb, COALESCE(cleaned.lcb, means.m_lcb) AS lcb, COALESCE(cleaned.cb, means.m_cb) AS cb, COALESCE(cleaned.rcb, means.m_rcb) AS rcb, COALESCE(cleaned.rb, means.m_rb) AS rb FROM cleaned, means)
,
u AS (SELECT DISTINCT * FROM roster_updates),
w AS (SELECT sofifa_id, year, count(*) FILTER (WHERE club IS NOT NULL OR change_type = 'release') > 0 AS club_w, first(CASE WHEN change_type = 'release' THEN NULL ELSE club END ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE club IS NOT NULL OR change_type = 'release') AS club_v, count(*) FILTER (WHERE overall IS NOT NULL) > 0 AS overall_w, first(overall ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE overall IS NOT NULL) AS overall_v, count(*) FILTER (WHERE potential IS NOT NULL) > 0 AS potential_w, first(potential ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE potential IS NOT NULL) AS potential_v, count(*) FILTER (WHERE value_eur IS NOT NULL) > 0 AS value_eur_w, first(value_eur ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE value_eur IS NOT NULL) AS value_eur_v, count(*) FILTER (WHERE wage_eur IS NOT NULL) > 0 AS wage_eur_w, first(wage_eur ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE wage_eur IS NOT NULL) AS wage_eur_v, count(*) FILTER (WHERE contract_valid_until IS NOT NULL OR change_type = 'release') > 0 AS contract_valid_until_w, first(CASE WHEN change_type = 'release' THEN NULL ELSE contract_valid_until END ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE contract_valid_until IS NOT NULL OR change_type = 'release') AS contract_valid_until_v, count(*) FILTER (WHERE team_position IS NOT NULL OR change_type = 'release') > 0 AS team_position_w, first(CASE WHEN change_type = 'release' THEN NULL ELSE team_position END ORDER BY updated_at DESC, update_id DESC) FILTER (WHERE team_position IS NOT NULL OR change_type = 'release') AS team_position_v FROM u GROUP BY sofifa_id, year)
SELECT p.sofifa_id, p.year, p.long_name, p.dob, p.joined, CASE WHEN w.club_w THEN w.club_v ELSE p.club END AS club, CASE WHEN w.overall_w THEN w.overall_v ELSE p.overall END AS overall, CASE WHEN w.potential_w THEN w.potential_v ELSE p.potential END AS potential, CASE WHEN w.value_eur_w THEN w.value_eur_v ELSE p.value_eur END AS value_eur, CASE WHEN w.wage_eur_w THEN w.wage_eur_v ELSE p.wage_eur END AS wage_eur, CASE WHEN w.contract_valid_until_w THEN w.contract_valid_until_v ELSE p.contract_valid_until END AS contract_valid_until, CASE WHEN w.team_position_w THEN w.team_position_v ELSE p.team_position END AS team_position, p.team_jersey_number, p.pace, p.attacking_crossing, p.skill_dribbling, p.goalkeeping_reflexes, p.ls, p.rb FROM prepared p LEFT JOIN w ON p.sofifa_id = w.sofifa_id AND p.year = w.year
