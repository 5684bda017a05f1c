"""Column groups of the player snapshot table and the curated table built from it."""

from __future__ import annotations

# Identity and profile columns of a snapshot row, in table order.
PROFILE_COLUMNS = [
    "sofifa_id", "player_url", "short_name", "long_name", "age", "dob", "height_cm", "weight_kg",
    "nationality", "club", "overall", "potential", "value_eur", "wage_eur", "player_positions",
    "preferred_foot", "international_reputation", "weak_foot", "skill_moves", "work_rate", "body_type",
    "real_face", "team_position", "joined", "contract_valid_until", "nation_position",
]

# The six summary skill scores (integers, NULL for goalkeepers).
SUMMARY_COLUMNS = ["pace", "shooting", "passing", "dribbling", "defending", "physic"]

# The 34 detail skill ratings, stored as rating text such as "70+2", in table order.
DETAIL_COLUMNS = [
    "attacking_crossing", "attacking_finishing", "attacking_heading_accuracy", "attacking_short_passing",
    "attacking_volleys", "skill_dribbling", "skill_curve", "skill_fk_accuracy", "skill_long_passing",
    "skill_ball_control", "movement_acceleration", "movement_sprint_speed", "movement_agility",
    "movement_reactions", "movement_balance", "power_shot_power", "power_jumping", "power_stamina",
    "power_strength", "power_long_shots", "mentality_aggression", "mentality_interceptions",
    "mentality_positioning", "mentality_vision", "mentality_penalties", "mentality_composure",
    "defending_marking", "defending_standing_tackle", "defending_sliding_tackle", "goalkeeping_diving",
    "goalkeeping_handling", "goalkeeping_kicking", "goalkeeping_positioning", "goalkeeping_reflexes",
]

# The 26 on-field position ratings, stored as rating text, in table order.
POSITION_COLUMNS = [
    "ls", "st", "rs", "lw", "lf", "cf", "rf", "rw", "lam", "cam", "ram", "lm", "lcm", "cm", "rcm", "rm",
    "lwb", "ldm", "cdm", "rdm", "rwb", "lb", "lcb", "cb", "rcb", "rb",
]

# Columns judged mostly empty and dropped during preparation (nation_position is kept on purpose).
SPARSE_COLUMNS = [
    "release_clause_eur", "player_tags", "loaned_from", "nation_jersey_number", "gk_diving", "gk_handling",
    "gk_kicking", "gk_reflexes", "gk_speed", "gk_positioning", "player_traits",
]

# Detail ratings that preparation leaves unfilled (no mean imputation), in table order.
UNFILLED_COLUMNS = [
    "attacking_crossing", "attacking_finishing", "attacking_heading_accuracy", "attacking_short_passing",
    "attacking_volleys", "skill_curve", "skill_fk_accuracy", "skill_long_passing", "skill_ball_control",
    "movement_reactions", "power_shot_power", "mentality_aggression", "mentality_interceptions",
    "mentality_vision", "mentality_penalties", "defending_standing_tackle", "defending_sliding_tackle",
]

# Rating text columns resolved to integers: detail then position ratings.
RATING_COLUMNS = DETAIL_COLUMNS + POSITION_COLUMNS

# Columns whose NULLs are filled with the column mean during preparation.
IMPUTED_COLUMNS = (
    ["team_jersey_number"]
    + SUMMARY_COLUMNS
    + [c for c in DETAIL_COLUMNS if c not in UNFILLED_COLUMNS]
    + POSITION_COLUMNS
)

# Columns added up into a player's skill total.
SKILL_COLUMNS = SUMMARY_COLUMNS + DETAIL_COLUMNS

# Date text columns parsed into dates.
DATE_COLUMNS = ["dob", "joined"]

# Order of the 94 curated columns: profile, year, the unfilled ratings, then the filled columns.
CURATED_COLUMNS = PROFILE_COLUMNS + ["year"] + UNFILLED_COLUMNS + IMPUTED_COLUMNS

# Columns reported by the jobs that return curated rows (a fixed sample of the 94).
CURATED_SAMPLE_COLUMNS = [
    "sofifa_id", "year", "long_name", "dob", "joined", "club", "overall", "potential", "value_eur",
    "wage_eur", "contract_valid_until", "team_position", "team_jersey_number", "pace", "attacking_crossing",
    "skill_dribbling", "goalkeeping_reflexes", "ls", "rb",
]

# Columns reported by the jobs that return raw snapshot rows (a fixed sample of the 105).
RAW_SAMPLE_COLUMNS = [
    "sofifa_id", "year", "short_name", "long_name", "dob", "club", "overall", "value_eur",
    "release_clause_eur", "joined", "contract_valid_until", "player_traits", "attacking_crossing", "ls",
]

# Snapshot years covered by the data.
SNAPSHOT_YEARS = [2015, 2016, 2017, 2018, 2019, 2020]

# Fields an in-season update can overwrite, in the order they are reported.
UPDATE_FIELDS = ["club", "overall", "potential", "value_eur", "wage_eur", "contract_valid_until", "team_position"]

# Fields an update with change_type 'release' clears.
RELEASE_CLEARS = ["club", "team_position", "contract_valid_until"]

# Key of a snapshot row.
KEY_COLUMNS = ["sofifa_id", "year"]
