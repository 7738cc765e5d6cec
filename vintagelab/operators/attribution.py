"""Same-day acquisition-channel attribution.

The newest touch of a (customer, acquisition day) wins; a NULL time ranks
below every time, and equal newest times go to the smallest filled channel
(binary order), so the result is deterministic. The newest touch wins even
when its channel is NULL (it becomes the sentinel).

The winner is found with one aggregation, ``min`` over an ordering struct,
rather than a window: the aggregation combines rows map-side before the
shuffle, so a customer holding a large share of all touches is reduced to one
row per task instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.functions.calendar import epoch_micros

KEYS = ("customer_id", "acquired_on")


def winner_key(sentinel: str = "N/D"):
    """Struct whose minimum is the winning touch of a key."""
    ts = F.col("touched_at")
    return F.struct(
        ts.isNull().alias("no_time"),
        F.coalesce(-epoch_micros(ts), F.lit(0).cast("long")).alias("neg_time"),
        F.coalesce(F.col("channel"), F.lit(sentinel)).alias("channel"),
        ts.alias("touched_at"),
    )


def latest_touch_per_day(touches: DataFrame, sentinel: str = "N/D",
                         since: dt.date | None = None) -> DataFrame:
    """One row per (customer_id, acquired_on): the winner's time and filled channel."""
    if since is not None:
        touches = touches.where(F.col("acquired_on") >= F.lit(since))
    best = touches.groupBy(*KEYS).agg(F.min(winner_key(sentinel)).alias("w"))
    return best.select(
        *KEYS,
        F.col("w.touched_at").alias("touched_at"),
        F.col("w.channel").alias("channel"),
    )


def attribute(facts: DataFrame, latest: DataFrame, sentinel: str = "N/D",
              day_col: str = "conv_day", keep_match_flag: bool = False) -> DataFrame:
    """Left-join facts to the winning touch of their customer and day.

    Unmatched rows get the sentinel; the row count never changes because the
    right side has one row per key. No broadcast is forced: touches grow with
    accounts, and adaptive execution broadcasts only when the measured size
    allows and splits skewed partitions otherwise.
    """
    right = latest.select(
        F.col("customer_id").alias("_t_customer"),
        F.col("acquired_on").alias("_t_day"),
        F.col("channel").alias("_t_channel"),
    )
    joined = facts.join(
        right,
        (facts["customer_id"] == right["_t_customer"]) & (facts[day_col] == right["_t_day"]),
        "left",
    )
    cols = [c for c in facts.columns if c != "channel"]
    out = [F.col(c) for c in cols] + [F.coalesce(F.col("_t_channel"), F.lit(sentinel)).alias("channel")]
    if keep_match_flag:
        out.append(F.col("_t_customer").isNotNull().alias("has_touch"))
    return joined.select(*out)
