SELECT sofifa_id, year, short_name, long_name, dob, club, overall, value_eur, release_clause_eur, joined, contract_valid_until, player_traits, attacking_crossing, ls FROM player_snapshots
