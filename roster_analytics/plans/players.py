"""Player-level reports: careers, year-over-year changes, moves, rankings within a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster_analytics.functions.names import clean_name
from roster_analytics.functions.scores import skill_total
from roster_analytics.operators import cleaning
from roster_analytics.operators.counting import distinct_count_by, mode_by_distinct, pick_largest
from roster_analytics.operators.dimensions import sized_broadcast
from roster_analytics.operators.pairing import snapshot_delta
from roster_analytics.operators.ranking import top_k, top_k_per_group
from roster_analytics.operators.rows import distinct_rows
from roster_analytics.operators.validation import check_count
from roster_analytics.plans.questions import position_pairs
from roster_analytics.schema import SKILL_COLUMNS
from roster_analytics.sources.catalog import ensure_namespace
from roster_analytics.sources.tables import countries, snapshots


def _scored(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    prepared = cleaning.prepare_players(snapshots(spark, data_dir), columns=[*keys, "year", *SKILL_COLUMNS])
    return prepared.select(*keys, "year", skill_total().alias("score"))


NAME_KEYS = ["long_name", "short_name"]


def store_skill_totals(spark: SparkSession, data_dir: str, table: str = "roster.skill_totals", buckets: int = 200) -> None:
    """Store every row's names, year and skill total as a new table, bucketed by the names.

    Rows of one name lie in the same bucket in every year, so ``stored_snapshot_delta`` pairs years without a shuffle.
    """
    ensure_namespace(spark, table)
    totals = _scored(spark, data_dir, NAME_KEYS).repartition(buckets, *NAME_KEYS)
    totals.write.partitionBy("year").bucketBy(buckets, *NAME_KEYS).sortBy(*NAME_KEYS).saveAsTable(table)


def stored_snapshot_delta(spark: SparkSession, from_year: int, to_year: int, table: str = "roster.skill_totals") -> DataFrame:
    """What ``snapshot_delta_job`` gives for any two years, from the stored skill totals."""
    return snapshot_delta(spark.table(table), NAME_KEYS, from_year, to_year)


def snapshot_delta_job(spark: SparkSession, data_dir: str, from_year: int = 2015, to_year: int = 2020) -> DataFrame:
    """Every 2015 row paired with every 2020 row of equal names, with both skill totals."""
    return snapshot_delta(_scored(spark, data_dir, NAME_KEYS), NAME_KEYS, from_year, to_year)


def most_improved_by_id(
    spark: SparkSession, data_dir: str, k: int = 10, from_year: int = 2015, to_year: int = 2020
) -> DataFrame:
    """Players (by id) whose best skill total rose most between the two years."""
    check_count(k, 1)
    scored = _scored(spark, data_dir, ["sofifa_id", "long_name"]).where(F.col("year").isin(from_year, to_year))
    is_from = F.col("year") == from_year
    is_to = F.col("year") == to_year
    per_player = scored.groupBy("sofifa_id").agg(
        F.max(F.when(is_from, F.col("score"))).alias("s_from"),
        F.max(F.when(is_to, F.col("score"))).alias("s_to"),
        F.max(is_from.cast("int")).alias("in_from"),
        F.max(is_to.cast("int")).alias("in_to"),
        F.min(F.when(is_to, F.col("long_name"))).alias("long_name"),
    ).where((F.col("in_from") == 1) & (F.col("in_to") == 1))
    candidates = per_player.select("sofifa_id", "long_name", (F.col("s_to") - F.col("s_from")).alias("improvement"))
    order = [F.col("improvement").desc_nulls_last(), F.col("sofifa_id").asc()]
    return top_k(candidates, order, k).select("rank", "sofifa_id", "long_name", "improvement")


def skill_change_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    per_year = snapshots(spark, data_dir).groupBy("sofifa_id", "year").agg(F.max("overall").alias("overall"))
    prev = per_year.select("sofifa_id", (F.col("year") + 1).alias("year"), F.col("overall").alias("overall_prev"))
    joined = per_year.join(prev, ["sofifa_id", "year"], "inner")
    return joined.select("sofifa_id", "year", "overall_prev", "overall",
                         (F.col("overall") - F.col("overall_prev")).alias("change"))


def known_club_per_year(raw: DataFrame) -> DataFrame:
    """(sofifa_id, year, club, n_values): the trimmed club, and how many different values
    (NULL counting as one) the player's rows of that year hold."""
    club = clean_name(F.col("club"))
    return raw.groupBy("sofifa_id", "year").agg(
        F.max(club).alias("club"),
        (F.count_distinct(club) + F.max(F.col("club").isNull().cast("int"))).alias("n_values"),
    )


def transfers_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    known = known_club_per_year(snapshots(spark, data_dir)).where(F.col("n_values") == 1)
    nxt = known.select("sofifa_id", (F.col("year") - 1).alias("year"), F.col("club").alias("to_club"))
    joined = known.join(nxt, ["sofifa_id", "year"], "inner").where(~F.col("club").eqNullSafe(F.col("to_club")))
    return joined.select("sofifa_id", F.col("year").alias("from_year"), F.col("club").alias("from_club"), "to_club")


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = snapshots(spark, data_dir)
    return raw.groupBy("sofifa_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"),
        F.count_distinct(clean_name(F.col("club"))).alias("n_clubs"),
        F.max("overall").alias("peak_overall"),
        F.min_by("year", F.struct((-F.col("overall")).alias("o"), F.col("year").alias("y"))).alias("peak_year"),
        F.min_by("long_name", F.struct((-F.col("year")).alias("y"), F.col("long_name").alias("n"))).alias("long_name"),
    )


def prospects_by_potential_gap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    rows = distinct_rows(snapshots(spark, data_dir), ["year", "sofifa_id", "long_name", "overall", "potential"]).select(
        "year", "sofifa_id", "long_name", "overall", "potential", (F.col("potential") - F.col("overall")).alias("gap")
    )
    order = [F.col("gap").desc_nulls_last(), F.col("overall").desc_nulls_last(), F.col("sofifa_id").asc(),
             F.col("long_name").asc_nulls_last()]
    best = top_k_per_group(rows, ["year"], order, k)
    return best.select("year", "rank", "sofifa_id", "long_name", "overall", "potential", "gap")


def overall_percentile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the year's distinct rows with a smaller overall, via a per-year histogram.

    The cumulative counts run over (year, overall) groups, not rows, so no task ever holds a
    whole year; the histogram is joined back to the rows on (year, overall).
    """
    rows = distinct_rows(snapshots(spark, data_dir), ["sofifa_id", "year", "overall"])
    hist = rows.groupBy("year", "overall").agg(F.count(F.lit(1)).alias("n"))
    w_year = Window.partitionBy("year")
    w_cum = Window.partitionBy("year").orderBy(F.col("overall").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = hist.select(
        "year",
        "overall",
        F.coalesce(F.sum(F.when(F.col("overall").isNotNull(), F.col("n"))).over(w_cum), F.lit(0)).alias("smaller"),
        F.sum("n").over(w_year).alias("year_rows"),
    )
    joined = rows.join(ranked, ["year", "overall"], "left")
    pct = F.when(F.col("year_rows") <= 1, F.lit(0.0)).otherwise(
        F.col("smaller").cast("double") / (F.col("year_rows") - 1))
    return joined.select("sofifa_id", "year", "overall", F.when(F.col("overall").isNotNull(), pct).alias("pct"))


def national_pool_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = snapshots(spark, data_dir).where(F.col("nationality").isNotNull() & F.col("nation_position").isNotNull())
    return rows.groupBy("year", "nationality", "nation_position").agg(
        F.count_distinct("sofifa_id").alias("n_players"), F.max("overall").alias("best_overall")
    )


def players_by_confederation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = snapshots(spark, data_dir).select("year", "sofifa_id", "nationality")
    dim = sized_broadcast(countries(spark, data_dir).select("country", "confederation"))
    joined = rows.join(dim, rows["nationality"] == dim["country"], "left")
    return joined.groupBy("year", "confederation").agg(
        F.count_distinct("sofifa_id").alias("n_players"), F.count_distinct("country").alias("n_countries")
    )


def _labelled_counts(rows: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Distinct names per (label, *by, value) for every year label and for 'all', from one scan."""
    rows, keys = rows.where(F.col(value).isNotNull()), [F.col(c) for c in (*by, value)]
    counts = rows.groupingSets([[F.col("year"), *keys], keys], F.col("year"), *keys).agg(
        F.grouping("year").alias("all_years"), F.count_distinct("long_name").alias("n_players"))
    label = F.when(F.col("all_years") == 1, "all").otherwise(F.col("year").cast("string"))
    return counts.select(label.alias("year_label"), *by, value, "n_players")


def nationality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _labelled_counts(snapshots(spark, data_dir), "nationality", [])
    return pick_largest(counts, ["year_label"], "nationality", "n_players")


def popular_positions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = position_pairs(snapshots(spark, data_dir), extra=["year"])
    counts = _labelled_counts(pairs, "position", ["kind"])
    return pick_largest(counts, ["year_label", "kind"], "position", "n_players")


def mode_by_distinct_job(spark: SparkSession, data_dir: str, column: str = "player_positions") -> DataFrame:
    return mode_by_distinct(snapshots(spark, data_dir), column)
