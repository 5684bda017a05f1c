"""Folding in-season updates into per-(player, year) state.

An update writes each of its non-NULL fields; a ``release`` clears club, team position and
contract. Per field, the write with the largest (updated_at, update_id) wins. That makes the fold
an ordinary grouped aggregation with ``max_by``: it is order-independent, has a map-side partial
step (a key with very many updates is reduced before the shuffle), and applying the same update
twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster_analytics.schema import RELEASE_CLEARS, UPDATE_FIELDS

KEYS = ["sofifa_id", "year"]


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id (redeliveries are exact copies of the first delivery)."""
    return updates.dropDuplicates(["update_id"])


def _writes(field: str) -> Column:
    """True on updates that write ``field`` (a value, or a clearing release)."""
    w = F.col(field).isNotNull()
    if field in RELEASE_CLEARS:
        w = w | (F.col("change_type") == "release")
    return w


def _written_value(field: str) -> Column:
    if field in RELEASE_CLEARS:
        return F.when(F.col("change_type") == "release", F.lit(None)).otherwise(F.col(field))
    return F.col(field)


def event_order() -> Column:
    return F.struct(F.col("updated_at").alias("t"), F.col("update_id").alias("id"))


def field_writes(updates: DataFrame, fields=UPDATE_FIELDS) -> DataFrame:
    """Per key: for each field a struct (v, t, id) of its latest write, NULL when never written;
    plus n_updates and last_updated_at. Expects deduplicated updates."""
    aggs = []
    for f in fields:
        latest = F.struct(_written_value(f).alias("v"), F.col("updated_at").alias("t"), F.col("update_id").alias("id"))
        aggs.append(F.max_by(latest, F.when(_writes(f), event_order())).alias(f + "_w"))
    return updates.groupBy(*KEYS).agg(
        *aggs,
        F.count(F.lit(1)).alias("n_updates"),
        F.max("updated_at").alias("last_updated_at"),
    )


def latest_state(writes: DataFrame, fields=UPDATE_FIELDS) -> DataFrame:
    """Visible state from ``field_writes``: one column per field plus n_updates, last_updated_at."""
    return writes.select(*KEYS, *[F.col(f + "_w.v").alias(f) for f in fields], "n_updates", "last_updated_at")


def apply_writes(rows: DataFrame, writes: DataFrame, fields=UPDATE_FIELDS) -> DataFrame:
    """``rows`` with every written field replaced by its latest write; other rows unchanged.

    A left join on the key: the write side has one row per key, so rows are never multiplied
    or dropped, and keys without rows add nothing.
    """
    w = writes.select(*KEYS, *[f + "_w" for f in fields if f in rows.columns])
    joined = rows.join(w, KEYS, "left")
    out = []
    for c in rows.columns:
        if c in fields:
            dtype = rows.schema[c].dataType
            out.append(F.when(F.col(c + "_w").isNotNull(), F.col(c + "_w.v").cast(dtype)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def agreed_rows(rows: DataFrame, fields=UPDATE_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Keys whose rows agree in all ``fields`` (NULL equals NULL), with those fields; and the keys whose rows don't."""
    state = F.struct(*fields)
    ends = rows.groupBy(*KEYS).agg(F.min(state).alias("state"), F.max(state).alias("other"))
    agree = F.col("state").eqNullSafe(F.col("other"))
    return ends.where(agree).select(*KEYS, "state.*"), ends.where(~agree).select(*KEYS)


def state_versions(rows: DataFrame, updates: DataFrame, fields=UPDATE_FIELDS) -> DataFrame:
    """Every version of each key's ``fields`` with the time it held: version, valid_from and valid_to.

    ``rows`` has one row per key, its first version. Deduplicated ``updates`` apply in event order, those of one
    moment together, and a version opens where any field then differs. A key's updates meet in one sorted
    window, into which its first version is merged, so no join is needed. Updates without a row or a time are ignored.
    """
    # A written field is a struct, so that a written NULL differs from a field left alone.
    first = rows.select(*KEYS, F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("bigint").alias("id"), *(F.struct(F.col(f).alias("v")).alias(f) for f in fields))
    later = updates.where(F.col("updated_at").isNotNull()).select(
        *KEYS, F.col("updated_at").alias("at"), F.col("update_id").alias("id"),
        *(F.when(_writes(f), F.struct(_written_value(f).cast(rows.schema[f].dataType).alias("v"))).alias(f) for f in fields))
    key = Window.partitionBy(*KEYS)
    events = key.orderBy(F.col("at").asc_nulls_first(), "id")
    moments = key.orderBy(F.col("at").asc_nulls_first())
    so_far = events.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        first.union(later)
        .select(*KEYS, "at", F.first("at").over(so_far).alias("start"), F.lead("at").over(events).alias("next"),
                F.struct(*(F.last(f, ignorenulls=True).over(so_far)["v"].alias(f) for f in fields)).alias("state"))
        .where("start is null and (at is null or next is null or next > at)")
    )
    before = F.lag("state").over(moments)
    opened = states.withColumn("before", before).where(F.col("at").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return opened.select(
        *KEYS, F.row_number().over(moments).alias("version"), "state.*", F.col("at").alias("valid_from"), F.lead("at").over(moments).alias("valid_to"))
