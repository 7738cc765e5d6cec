"""Views of the acquisition-touch feed: deduplication, validation, ties, daily quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelab.operators.attribution import KEYS


def filled_channel(sentinel: str = "N/D"):
    return F.coalesce(F.col("channel"), F.lit(sentinel))


def first_copy(columns) -> Column:
    """The whole earliest copy of an event: the minimum of a struct that starts with its ingestion time."""
    return F.min(F.struct("ingested_at", *[c for c in columns if c not in ("event_id", "ingested_at")])).alias("first")


def dedupe_touch_events(touches: DataFrame) -> DataFrame:
    """One row per event: its earliest copy. Later copies may know other times or channels; they change nothing."""
    first = touches.groupBy("event_id").agg(first_copy(touches.columns))
    return first.select("event_id", "first.*").select(*touches.columns)


def event_report(touches: DataFrame) -> DataFrame:
    """Per event: copies, missing time and channel, first ingestion."""
    return touches.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("touched_at").isNull()).alias("null_time"),
        F.max(F.col("channel").isNull()).alias("null_channel"),
        F.min("ingested_at").alias("first_ingested_at"),
    )


def newest_time_channels(touches: DataFrame, sentinel: str = "N/D") -> DataFrame:
    """Per (customer, day) with a known time: the newest time, how many distinct
    filled channels carry it, and the smallest of them."""
    timed = touches.where(F.col("touched_at").isNotNull()).select(
        *KEYS, "touched_at", filled_channel(sentinel).alias("channel"))
    per_time = timed.groupBy(*KEYS, "touched_at").agg(
        F.count_distinct("channel").alias("n_channels"),
        F.min("channel").alias("channel"),
    )
    newest = per_time.groupBy(*KEYS).agg(
        F.max(F.struct("touched_at", "n_channels", "channel")).alias("w"))
    return newest.select(
        *KEYS,
        F.col("w.touched_at").alias("touched_at"),
        F.col("w.n_channels").cast("long").alias("n_channels"),
        F.col("w.channel").alias("channel"),
    )


def tied_latest_touches(touches: DataFrame, sentinel: str = "N/D") -> DataFrame:
    """Customer-days whose newest touches tie in time but disagree on channel."""
    return newest_time_channels(touches, sentinel).where(F.col("n_channels") >= 2)


def touch_quality_by_day(touches: DataFrame, sentinel: str = "N/D") -> DataFrame:
    """Daily profile of the feed: volume, distinct events and customers, gaps, ties."""
    daily = touches.groupBy("acquired_on").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("event_id").alias("n_events"),
        F.sum(F.when(F.col("touched_at").isNull(), 1).otherwise(0)).cast("long").alias("n_null_time"),
        F.sum(F.when(F.col("channel").isNull(), 1).otherwise(0)).cast("long").alias("n_null_channel"),
        F.count_distinct("customer_id").alias("n_keys"),
    )
    ties = newest_time_channels(touches, sentinel).groupBy("acquired_on").agg(
        F.sum(F.when(F.col("n_channels") >= 2, 1).otherwise(0)).cast("long").alias("n_tied_keys"))
    out = daily.join(ties, "acquired_on", "left")
    return out.select(
        "acquired_on", "n_rows", "n_events", "n_null_time", "n_null_channel", "n_keys",
        F.coalesce(F.col("n_tied_keys"), F.lit(0).cast("long")).alias("n_tied_keys"),
    )
