SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing, CAST(n_missing AS DOUBLE) / _rows AS ratio FROM (SELECT * FROM (SELECT count(*) AS _rows, count(*) FILTER (WHERE sofifa_id IS NULL) AS sofifa_id, count(*) FILTER (WHERE player_url IS NULL) AS player_url, count(*) FILTER (WHERE short_name IS NULL) AS short_name, count(*) FILTER (WHERE long_name IS NULL) AS long_name, count(*) FILTER (WHERE age IS NULL) AS age, count(*) FILTER (WHERE dob IS NULL) AS dob, count(*) FILTER (WHERE height_cm IS NULL) AS height_cm, count(*) FILTER (WHERE weight_kg IS NULL) AS weight_kg, count(*) FILTER (WHERE nationality IS NULL) AS nationality, count(*) FILTER (WHERE club IS NULL) AS club, count(*) FILTER (WHERE overall IS NULL) AS overall, count(*) FILTER (WHERE potential IS NULL) AS potential, count(*) FILTER (WHERE value_eur IS NULL) AS value_eur, count(*) FILTER (WHERE wage_eur IS NULL) AS wage_eur, count(*) FILTER (WHERE player_positions IS NULL) AS player_positions, count(*) FILTER (WHERE preferred_foot IS NULL) AS preferred_foot, count(*) FILTER (WHERE international_reputation IS NULL) AS international_reputation, count(*) FILTER (WHERE weak_foot IS NULL) AS weak_foot, count(*) FILTER (WHERE skill_moves IS NULL) AS skill_moves, count(*) FILTER (WHERE work_rate IS NULL) AS work_rate, count(*) FILTER (WHERE body_type IS NULL) AS body_type, count(*) FILTER (WHERE real_face IS NULL) AS real_face, count(*) FILTER (WHERE release_clause_eur IS NULL) AS release_clause_eur, count(*) FILTER (WHERE player_tags IS NULL) AS player_tags, count(*) FILTER (WHERE team_position IS NULL) AS team_position, count(*) FILTER (WHERE team_jersey_number IS NULL) AS team_jersey_number, count(*) FILTER (WHERE loaned_from IS NULL) AS loaned_from, count(*) FILTER (WHERE joined IS NULL) AS joined, count(*) FILTER (WHERE contract_valid_until IS NULL) AS contract_valid_until, count(*) FILTER (WHERE nation_position IS NULL) AS nation_position, count(*) FILTER (WHERE nation_jersey_number IS NULL) AS nation_jersey_number, count(*) FILTER (WHERE player_traits IS NULL) AS player_traits, count(*) FILTER (WHERE pace IS NULL) AS pace, count(*) FILTER (WHERE shooting IS NULL) AS shooting, count(*) FILTER (WHERE passing IS NULL) AS passing, count(*) FILTER (WHERE dribbling IS NULL) AS dribbling, count(*) FILTER (WHERE defending IS NULL) AS defending, count(*) FILTER (WHERE physic IS NULL) AS physic, count(*) FILTER (WHERE gk_diving IS NULL) AS gk_diving, count(*) FILTER (WHERE gk_handling IS NULL) AS gk_handling, count(*) FILTER (WHERE gk_kicking IS NULL) AS gk_kicking, count(*) FILTER (WHERE gk_reflexes IS NULL) AS gk_reflexes, count(*) FILTER (WHERE gk_speed IS NULL) AS gk_speed, count(*) FILTER (WHERE gk_positioning IS NULL) AS gk_positioning, count(*) FILTER (WHERE attacking_crossing IS NULL) AS attacking_crossing, count(*) FILTER (WHERE attacking_finishing IS NULL) AS attacking_finishing, count(*) FILTER (WHERE attacking_heading_accuracy IS NULL) AS attacking_heading_accuracy, count(*) FILTER (WHERE attacking_short_passing IS NULL) AS attacking_short_passing, count(*) FILTER (WHERE attacking_volleys IS NULL) AS attacking_volleys, count(*) FILTER (WHERE skill_dribbling IS NULL) AS skill_dribbling, count(*) FILTER (WHERE skill_curve IS NULL) AS skill_curve, count(*) FILTER (WHERE skill_fk_accuracy IS NULL) AS skill_fk_accuracy, count(*) FILTER (WHERE skill_long_passing IS NULL) AS skill_long_passing, count(*) FILTER (WHERE skill_ball_control IS NULL) AS skill_ball_control, count(*) FILTER (WHERE movement_acceleration IS NULL) AS movement_acceleration, count(*) FILTER (WHERE movement_sprint_speed IS NULL) AS movement_sprint_speed, count(*) FILTER (WHERE movement_agility IS NULL) AS movement_agility, count(*) FILTER (WHERE movement_reactions IS NULL) AS movement_reactions, count(*) FILTER (WHERE movement_balance IS NULL) AS movement_balance, count(*) FILTER (WHERE power_shot_power IS NULL) AS power_shot_power, count(*) FILTER (WHERE power_jumping IS NULL) AS power_jumping, count(*) FILTER (WHERE power_stamina IS NULL) AS power_stamina, count(*) FILTER (WHERE power_strength IS NULL) AS power_strength, count(*) FILTER (WHERE power_long_shots IS NULL) AS power_long_shots, count(*) FILTER (WHERE mentality_aggression IS NULL) AS mentality_aggression, count(*) FILTER (WHERE mentality_interceptions IS NULL) AS mentality_interceptions, count(*) FILTER (WHERE mentality_positioning IS NULL) AS mentality_positioning, count(*) FILTER (WHERE mentality_vision IS NULL) AS mentality_vision, count(*) FILTER (WHERE mentality_penalties IS NULL) AS mentality_penalties, count(*) FILTER (WHERE mentality_composure IS NULL) AS mentality_composure, count(*) FILTER (WHERE defending_marking IS NULL) AS defending_marking, count(*) FILTER (WHERE defending_standing_tackle IS NULL) AS defending_standing_tackle, count(*) FILTER (WHERE defending_sliding_tackle IS NULL) AS defending_sliding_tackle, count(*) FILTER (WHERE goalkeeping_diving IS NULL) AS goalkeeping_diving, count(*) FILTER (WHERE goalkeeping_handling IS NULL) AS goalkeeping_handling, count(*) FILTER (WHERE goalkeeping_kicking IS NULL) AS goalkeeping_kicking, count(*) FILTER (WHERE goalkeeping_positioning IS NULL) AS goalkeeping_positioning, count(*) FILTER (WHERE goalkeeping_reflexes IS NULL) AS goalkeeping_reflexes, count(*) FILTER (WHERE ls IS NULL) AS ls, count(*) FILTER (WHERE st IS NULL) AS st, count(*) FILTER (WHERE rs IS NULL) AS rs, count(*) FILTER (WHERE lw IS NULL) AS lw, count(*) FILTER (WHERE lf IS NULL) AS lf, count(*) FILTER (WHERE cf IS NULL) AS cf, count(*) FILTER (WHERE rf IS NULL) AS rf, count(*) FILTER (WHERE rw IS NULL) AS rw, count(*) FILTER (WHERE lam IS NULL) AS lam, count(*) FILTER (WHERE cam IS NULL) AS cam, count(*) FILTER (WHERE ram IS NULL) AS ram, count(*) FILTER (WHERE lm IS NULL) AS lm, count(*) FILTER (WHERE lcm IS NULL) AS lcm, count(*) FILTER (WHERE cm IS NULL) AS cm, count(*) FILTER (WHERE rcm IS NULL) AS rcm, count(*) FILTER (WHERE rm IS NULL) AS rm, count(*) FILTER (WHERE lwb IS NULL) AS lwb, count(*) FILTER (WHERE ldm IS NULL) AS ldm, count(*) FILTER (WHERE cdm IS NULL) AS cdm, count(*) FILTER (WHERE rdm IS NULL) AS rdm, count(*) FILTER (WHERE rwb IS NULL) AS rwb, count(*) FILTER (WHERE lb IS NULL) AS lb, count(*) FILTER (WHERE lcb IS NULL) AS lcb, count(*) FILTER (WHERE cb IS NULL) AS cb, count(*) FILTER (WHERE rcb IS NULL) AS rcb, count(*) FILTER (WHERE rb IS NULL) AS rb, count(*) FILTER (WHERE year IS NULL) AS year FROM player_snapshots) UNPIVOT INCLUDE NULLS (n_missing FOR column_name IN (sofifa_id, player_url, short_name, long_name, age, dob, height_cm, weight_kg, nationality, club, overall, potential, value_eur, wage_eur, player_positions, preferred_foot, international_reputation, weak_foot, skill_moves, work_rate, body_type, real_face, release_clause_eur, player_tags, team_position, team_jersey_number, loaned_from, joined, contract_valid_until, nation_position, nation_jersey_number, player_traits, pace, shooting, passing, dribbling, defending, physic, gk_diving, gk_handling, gk_kicking, gk_reflexes, gk_speed, gk_positioning, attacking_crossing, attacking_finishing, attacking_heading_accuracy, attacking_short_passing, attacking_volleys, skill_dribbling, skill_curve, skill_fk_accuracy, skill_long_passing, skill_ball_control, movement_acceleration, movement_sprint_speed, movement_agility, movement_reactions, movement_balance, power_shot_power, power_jumping, power_stamina, power_strength, power_long_shots, mentality_aggression, mentality_interceptions, mentality_positioning, mentality_vision, mentality_penalties, mentality_composure, defending_marking, defending_standing_tackle, defending_sliding_tackle, goalkeeping_diving, goalkeeping_handling, goalkeeping_kicking, goalkeeping_positioning, goalkeeping_reflexes, ls, st, rs, lw, lf, cf, rf, rw, lam, cam, ram, lm, lcm, cm, rcm, rm, lwb, ldm, cdm, rdm, rwb, lb, lcb, cb, rcb, rb, year)))
