WITH copies AS (SELECT *, count(*) AS n_copies FROM player_snapshots GROUP BY ALL)
SELECT sofifa_id, year, short_name, long_name, dob, club, overall, value_eur, release_clause_eur, joined,
       contract_valid_until, player_traits, attacking_crossing, ls, n_copies
FROM copies
