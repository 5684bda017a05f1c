SELECT sofifa_id, year, rating_column, CASE WHEN (TRY_CAST(NULLIF(regexp_extract(raw_text, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(raw_text, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) BETWEEN 0 AND 100 THEN (TRY_CAST(NULLIF(regexp_extract(raw_text, '^([0-9]+)', 1), '') AS INTEGER) + COALESCE(TRY_CAST(NULLIF(regexp_extract(raw_text, '^[0-9]+([+-][0-9]+)', 1), '') AS INTEGER), 0)) END AS rating FROM (SELECT * FROM (SELECT sofifa_id, year, attacking_crossing, attacking_finishing, attacking_heading_accuracy, attacking_short_passing, attacking_volleys, skill_dribbling, skill_curve, skill_fk_accuracy, skill_long_passing, skill_ball_control, movement_acceleration, movement_sprint_speed, movement_agility, movement_reactions, movement_balance, power_shot_power, power_jumping, power_stamina, power_strength, power_long_shots, mentality_aggression, mentality_interceptions, mentality_positioning, mentality_vision, mentality_penalties, mentality_composure, defending_marking, defending_standing_tackle, defending_sliding_tackle, goalkeeping_diving, goalkeeping_handling, goalkeeping_kicking, goalkeeping_positioning, goalkeeping_reflexes, ls, st, rs, lw, lf, cf, rf, rw, lam, cam, ram, lm, lcm, cm, rcm, rm, lwb, ldm, cdm, rdm, rwb, lb, lcb, cb, rcb, rb FROM player_snapshots) UNPIVOT INCLUDE NULLS (raw_text FOR rating_column IN (attacking_crossing, attacking_finishing, attacking_heading_accuracy, attacking_short_passing, attacking_volleys, skill_dribbling, skill_curve, skill_fk_accuracy, skill_long_passing, skill_ball_control, movement_acceleration, movement_sprint_speed, movement_agility, movement_reactions, movement_balance, power_shot_power, power_jumping, power_stamina, power_strength, power_long_shots, mentality_aggression, mentality_interceptions, mentality_positioning, mentality_vision, mentality_penalties, mentality_composure, defending_marking, defending_standing_tackle, defending_sliding_tackle, goalkeeping_diving, goalkeeping_handling, goalkeeping_kicking, goalkeeping_positioning, goalkeeping_reflexes, ls, st, rs, lw, lf, cf, rf, rw, lam, cam, ram, lm, lcm, cm, rcm, rm, lwb, ldm, cdm, rdm, rwb, lb, lcb, cb, rcb, rb)))
