"""Club-level reports per snapshot year.

All of them are grouped aggregations with map-side partial aggregation; rankings run over the
aggregated groups (one row per club and year), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.functions.names import clean_name
from roster_analytics.operators.counting import distinct_count_by, pick_largest, uniform_group_sizes
from roster_analytics.operators.dimensions import sized_broadcast
from roster_analytics.operators.filtering import filter_snapshot
from roster_analytics.operators.ranking import standing, top_k, top_k_per_group
from roster_analytics.operators.rows import distinct_rows
from roster_analytics.operators.validation import check_count, check_year
from roster_analytics.sources.tables import clubs, snapshots


def club_sizes(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL names per (year, club); the NULL club is a group."""
    return distinct_count_by(raw, ["year", "club"])


def distinct_count_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return club_sizes(snapshots(spark, data_dir))


def club_sizes_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing(club_sizes(snapshots(spark, data_dir)), ["year"], "n_players")


def expiring_contracts_all_years(spark: SparkSession, data_dir: str, contract_year: int = 2021) -> DataFrame:
    rows = filter_snapshot(snapshots(spark, data_dir), equals={"contract_valid_until": contract_year})
    return standing(club_sizes(rows), ["year"], "n_players")


def uniform_group_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uniform_group_sizes(club_sizes(snapshots(spark, data_dir)), ["year"])


def top_k_job(spark: SparkSession, data_dir: str, k: int = 10, year: int = 2020, measure: str = "value_eur") -> DataFrame:
    """The ``k`` rows of ``year`` with the largest ``measure`` (NULL last, then sofifa_id)."""
    check_count(k, 1)
    check_year(year)
    rows = filter_snapshot(snapshots(spark, data_dir), year).select("sofifa_id", "long_name", measure)
    order = [F.col(measure).desc_nulls_last(), F.col("sofifa_id").asc()]
    return top_k(rows, order, k).select("rank", "sofifa_id", "long_name", measure)


def squad_value_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    players = snapshots(spark, data_dir).where(F.col("club").isNotNull())
    rows = distinct_rows(players, ["year", "club", "sofifa_id", "value_eur", "wage_eur"])
    return rows.groupBy("year", "club").agg(
        F.count_distinct("sofifa_id").alias("n_players"),
        F.coalesce(F.sum(F.col("value_eur").cast("bigint")), F.lit(0).cast("bigint")).alias("total_value"),
        F.coalesce(F.sum(F.col("wage_eur").cast("bigint")), F.lit(0).cast("bigint")).alias("total_wage"),
    )


def age_profile_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_rows(snapshots(spark, data_dir).where(F.col("club").isNotNull()), ["year", "club", "age"])
    return rows.groupBy("year", "club").agg(
        F.avg("age").alias("avg_age"), F.min("age").alias("min_age"), F.max("age").alias("max_age")
    )


def club_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad size, arrivals and departures per (year, club); NULL changes in the first year present.

    One scan: every membership is tagged once for its own year and once, shifted, for the next
    year; grouping by (year, club, player) tells who stayed, arrived or left, and a second
    grouping counts them. No joins, so nothing grows with the number of players of a club.
    """
    raw = snapshots(spark, data_dir)
    both = F.array(
        F.struct(F.col("year").alias("year"), F.lit(True).alias("now"), F.lit(False).alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("now"), F.lit(True).alias("before")),
    )
    tagged = raw.where(F.col("club").isNotNull()).select(
        clean_name(F.col("club")).alias("club"), "sofifa_id", F.inline(both))
    per_player = tagged.groupBy("year", "club", "sofifa_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    counts = per_player.groupBy("year", "club").agg(
        F.count_if("now").alias("n_players"),
        F.count_if(F.col("now") & ~F.col("before")).alias("a"),
        F.count_if(F.col("before") & ~F.col("now")).alias("d"),
    ).where(F.col("n_players") > 0)
    first_year = raw.agg(F.min("year")).first()[0]
    first = F.col("year") == F.lit(first_year)
    return counts.select(
        "year",
        "club",
        "n_players",
        F.when(~first, F.col("a")).cast("bigint").alias("n_arrivals"),
        F.when(~first, F.col("d")).cast("bigint").alias("n_departures"),
    )


def top_players_per_club(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    rows = snapshots(spark, data_dir).where(F.col("club").isNotNull())
    per_player = rows.groupBy("year", "club", "sofifa_id").agg(
        F.max("overall").alias("overall"), F.min("long_name").alias("long_name")
    )
    order = [F.col("overall").desc_nulls_last(), F.col("sofifa_id").asc()]
    best = top_k_per_group(per_player, ["year", "club"], order, k)
    return best.select("year", "club", "rank", "sofifa_id", "long_name", "overall")


def nationality_mix_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = snapshots(spark, data_dir).where(F.col("club").isNotNull())
    totals = rows.groupBy("year", "club").agg(
        F.count_distinct("sofifa_id").alias("n_players"),
        F.count_distinct("nationality").alias("n_nationalities"),
    )
    per_nat = distinct_count_by(rows.where(F.col("nationality").isNotNull()), ["year", "club", "nationality"],
                                "sofifa_id", "n")
    top = pick_largest(per_nat, ["year", "club"], "nationality", "n", "top_nationality")
    joined = totals.join(top, ["year", "club"], "left")
    return joined.select(
        "year", "club", "n_players", "n_nationalities", "top_nationality",
        F.try_divide(F.col("n").cast("double"), F.col("n_players")).alias("top_share"),
    )


def _with_league(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    leagues = sized_broadcast(clubs(spark, data_dir).select("club_name", "league_name"))
    return rows.join(leagues, rows["club"] == leagues["club_name"], "inner")


def club_sizes_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_league(spark, data_dir, snapshots(spark, data_dir).select("year", "club", "sofifa_id"))
    return rows.groupBy("year", "league_name").agg(
        F.count_distinct("club").alias("n_clubs"), F.count_distinct("sofifa_id").alias("n_players")
    )


def league_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_league(spark, data_dir, distinct_rows(snapshots(spark, data_dir), ["year", "club", "value_eur", "overall"]))
    return rows.groupBy("year", "league_name").agg(
        F.sum(F.col("value_eur").cast("bigint")).alias("total_value"),
        F.avg("overall").alias("avg_overall"),
        F.max("overall").alias("max_overall"),
    )


def loan_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = snapshots(spark, data_dir).where(F.col("loaned_from").isNotNull())
    return distinct_count_by(rows, ["year", "loaned_from", "club"], "sofifa_id")


def contract_expiry_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_count_by(snapshots(spark, data_dir), ["year", "contract_valid_until"], "sofifa_id")


def overall_histogram_by_position(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    rows = distinct_rows(snapshots(spark, data_dir), ["year", "team_position", "overall"])
    binned = rows.select("year", "team_position", (F.col("overall") - F.pmod("overall", F.lit(width))).alias("bin"))
    return binned.groupBy("year", "team_position", "bin").agg(F.count(F.lit(1)).alias("n_rows"))
