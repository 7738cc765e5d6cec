"""Streaming views of the touch feed.

* :func:`latest_touch_stream` keeps the winning touch per (customer, day) in
  the state store of a streaming aggregation (``min`` over the ordering
  struct, the same rule as the batch job). There is no watermark, so a touch
  of any lateness still updates its key; each micro-batch upserts the changed
  keys into the table of :func:`latest_table`.
* :func:`redelivery_filter` emits each event once, as its first copy to arrive;
  later copies are dropped however late they come, also if they know other times
  or channels. The state store keeps, per event, its earliest copy and the
  timestamps of the first and the latest micro-batch that carried it; an event is
  new exactly when the two are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagelab.operators.attribution import KEYS, winner_key
from vintagelab.plans.touch_feed import first_copy
from vintagelab.sources.tables import ACQUISITION_TOUCHES
from vintagelab.streaming.keyed import KeyedTable

LATEST = T.StructType([f for f in ACQUISITION_TOUCHES if f.name in (*KEYS, "touched_at", "channel")])
EVENT_COLUMNS = [f.name for f in ACQUISITION_TOUCHES.fields]


def latest_touch_stream(touches: DataFrame, sentinel: str = "N/D") -> DataFrame:
    """Streaming aggregation: the current winner of every key touched (update mode)."""
    best = touches.groupBy(*KEYS).agg(F.min(winner_key(sentinel)).alias("w"))
    return best.select(*KEYS, F.col("w.touched_at").alias("touched_at"), F.col("w.channel").alias("channel"))


def latest_table(root: str) -> KeyedTable:
    """The stored winners, one row per customer and day after every micro-batch."""
    return KeyedTable(root, LATEST, list(KEYS), "acquired_on")


def redelivery_filter(touches: DataFrame) -> DataFrame:
    """Per event touched in a micro-batch: its earliest copy, and the timestamps of
    the first and the latest micro-batch that carried it (update mode).

    Use :func:`first_arrivals` on each micro-batch's output to keep the events
    whose first micro-batch is the current one.
    """
    # current_timestamp() is one value per micro-batch, replayed unchanged after a restart.
    stamped = touches.withColumn("_batch", F.current_timestamp())
    first = stamped.groupBy("event_id").agg(
        first_copy(EVENT_COLUMNS), F.min("_batch").alias("_first_batch"), F.max("_batch").alias("_last_batch"))
    return first.select("event_id", "first.*", "_first_batch", "_last_batch")


def first_arrivals(updates: DataFrame) -> DataFrame:
    """Events seen for the first time in this micro-batch, in the source schema."""
    return updates.where(F.col("_first_batch") == F.col("_last_batch")).select(*EVENT_COLUMNS)
