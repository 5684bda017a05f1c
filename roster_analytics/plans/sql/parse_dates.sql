SELECT sofifa_id, year, CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(dob, '%Y-%m-%d') AS DATE) END AS dob, CASE WHEN regexp_full_match(joined, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(joined, '%Y-%m-%d') AS DATE) END AS joined FROM player_snapshots
