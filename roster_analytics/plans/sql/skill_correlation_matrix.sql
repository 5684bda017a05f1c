SELECT 'pace' AS col_a, 'shooting' AS col_b, nullif(corr(pace, shooting), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'pace' AS col_a, 'passing' AS col_b, nullif(corr(pace, passing), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'pace' AS col_a, 'dribbling' AS col_b, nullif(corr(pace, dribbling), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'pace' AS col_a, 'defending' AS col_b, nullif(corr(pace, defending), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'pace' AS col_a, 'physic' AS col_b, nullif(corr(pace, physic), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'shooting' AS col_a, 'passing' AS col_b, nullif(corr(shooting, passing), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'shooting' AS col_a, 'dribbling' AS col_b, nullif(corr(shooting, dribbling), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'shooting' AS col_a, 'defending' AS col_b, nullif(corr(shooting, defending), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'shooting' AS col_a, 'physic' AS col_b, nullif(corr(shooting, physic), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'passing' AS col_a, 'dribbling' AS col_b, nullif(corr(passing, dribbling), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'passing' AS col_a, 'defending' AS col_b, nullif(corr(passing, defending), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'passing' AS col_a, 'physic' AS col_b, nullif(corr(passing, physic), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'dribbling' AS col_a, 'defending' AS col_b, nullif(corr(dribbling, defending), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'dribbling' AS col_a, 'physic' AS col_b, nullif(corr(dribbling, physic), 'nan'::DOUBLE) AS corr FROM player_snapshots
UNION ALL
SELECT 'defending' AS col_a, 'physic' AS col_b, nullif(corr(defending, physic), 'nan'::DOUBLE) AS corr FROM player_snapshots
