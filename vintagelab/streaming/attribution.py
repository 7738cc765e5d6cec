"""Channel attribution kept current while conversions and touches both stream in.

The two feeds are unioned into one stream of events keyed by (customer, day).
Two keyed tables (see :mod:`vintagelab.streaming.keyed`) hold the state: the winning
touch of every key, and every account with its channel. Each micro-batch, in
``foreachBatch``:

1. folds its touches into the stored winners of their keys and finds those that change;
2. finds the accounts that are seen for the first time;
3. stores new accounts with their key's winner (or the sentinel), and gives the
   stored accounts of changed keys their new channel.

Only the months that the micro-batch concerns are read and written. Every step is a
join or aggregation on the (customer, day) key, so no key's accounts are ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagelab.operators.attribution import winner_key
from vintagelab.streaming.keyed import KeyedTable

KEY = ["customer_id", "day"]

WINNER = T.StructType([
    T.StructField("no_time", T.BooleanType()),
    T.StructField("neg_time", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("touched_at", T.TimestampNTZType()),
])
WINNERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("w", WINNER),
])
ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("channel", T.StringType()),
])


def attribution_events(accounts: DataFrame, touches: DataFrame, sentinel: str = "N/D") -> DataFrame:
    """One stream of account and touch events with a common schema."""
    a = accounts.select(
        F.lit("account").alias("kind"), "account_id", "customer_id", F.to_date("converted_at").alias("day"),
        F.lit(None).cast(WINNER).alias("w"),
    )
    t = touches.select(
        F.lit("touch").alias("kind"), F.lit(None).cast("long").alias("account_id"), "customer_id",
        F.col("acquired_on").alias("day"), winner_key(sentinel).alias("w"),
    )
    return a.unionByName(t)


class AttributionUpdater:
    """``foreachBatch`` function maintaining the table of attributed accounts under ``root``."""

    def __init__(self, root: str, sentinel: str = "N/D"):
        root = root.rstrip("/")
        self.sentinel = sentinel
        self.winners = KeyedTable(f"{root}/winners", WINNERS_SCHEMA, KEY, "day")
        self.accounts = KeyedTable(f"{root}/accounts", ACCOUNTS_SCHEMA, ["account_id"], "day")

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        events = events.persist()

        # 1. Winners that this micro-batch changes.
        best = events.where(F.col("kind") == "touch").groupBy(*KEY).agg(F.min("w").alias("w"))
        stored = self.winners.read(spark, self.winners.parts_of(best), batch_id).withColumnRenamed("w", "old")
        changed = best.join(stored, KEY, "left").where(F.col("old").isNull() | (F.col("w") < F.col("old"))).drop("old").persist()

        # 2. Accounts seen for the first time.
        arrived = events.where(F.col("kind") == "account").select("account_id", *KEY).distinct()
        known = self.accounts.read(spark, self.accounts.parts_of(arrived) | self.winners.parts_of(changed), batch_id)
        new = arrived.join(known.select("account_id"), "account_id", "left_anti")

        # 3. New accounts take their key's winner; stored accounts of a changed key take the new channel.
        self.winners.upsert(changed, batch_id)
        current = self.winners.read(spark, self.accounts.parts_of(arrived), batch_id + 1)
        first = new.join(current, KEY, "left").select("account_id", *KEY, F.coalesce("w.channel", F.lit(self.sentinel)).alias("channel"))
        moved = known.drop("channel").join(changed, KEY).select("account_id", *KEY, F.col("w.channel").alias("channel"))
        self.accounts.upsert(first.unionByName(moved), batch_id)
        changed.unpersist()
        events.unpersist()

    def result(self, spark) -> DataFrame:
        """The stored table: one row per account."""
        return self.accounts.read(spark).select("account_id", "channel")
