"""Tables whose row order survives in several files, for readers that page through them.

Rows are sorted across all tasks, and each row is stored with its ``place``: the
number of its task, which rises with the order, and its number within the task.
Counting the rows of every task then gives each row its position, without any task
ever seeing all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACE = "place"
# monotonically_increasing_id() keeps the number of the task above these bits.
ROW_BITS = 33


def write_in_order(df: DataFrame, group: str, keys: list[str], path: str) -> None:
    """Store ``df`` with one folder per ``group``, each in ascending order of ``keys`` (text by code point)."""
    placed = df.orderBy(group, *keys).withColumn(PLACE, F.monotonically_increasing_id())
    placed.write.mode("overwrite").partitionBy(group).parquet(path)


def stretches(stored: DataFrame, group: str) -> DataFrame:
    """Every task's stretch of a group: its first place, its rows, and the rows before it.

    This table has one row per task and group, so numbering it is cheap.
    """
    found = stored.groupBy(group, F.shiftright(PLACE, ROW_BITS).alias("task")).agg(F.min(PLACE).alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))


def with_positions(stored: DataFrame, group: str) -> DataFrame:
    """The stored rows with their ``position`` in their group, from 1."""
    starts = stretches(stored, group).select(group, "task", "first", "before")
    joined = stored.withColumn("task", F.shiftright(PLACE, ROW_BITS)).join(starts, [group, "task"])
    position = F.col("before") + F.col(PLACE) - F.col("first") + 1
    return joined.withColumn("position", position).drop("task", "first", "before", PLACE)


def read_page(spark: SparkSession, path: str, group: str, name: str, first: int, last: int) -> DataFrame:
    """Rows ``first`` to ``last`` of one group, in order; only the files that hold them are read."""
    stored = spark.read.parquet(path).where(F.col(group) == name)
    found = stretches(stored, group).where((F.col("before") < last) & (F.col("before") + F.col("rows") >= first)).orderBy("task").collect()
    if not found:
        return with_positions(stored.limit(0), group)
    low = found[0]["first"] + max(first - 1 - found[0]["before"], 0)
    high = found[-1]["first"] + min(last - 1 - found[-1]["before"], found[-1]["rows"] - 1)
    page = stored.where(F.col(PLACE).between(low, high))
    number = F.row_number().over(Window.partitionBy(group).orderBy(PLACE)) + max(first, 1) - 1
    return page.withColumn("position", number.cast("long")).drop(PLACE).orderBy("position")
