"""Micro-batch output tables that survive restarts.

Each micro-batch writes its rows into ``<root>/batch_id=<n>`` with overwrite,
so re-running a batch after a failure replaces its own output and never
duplicates it; the query's checkpoint records which batches are done. The
current content of a keyed table is, per key, the row of the highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagelab.sources import store


class BatchLog:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.root)

    def read_before(self, spark: SparkSession, batch_id: int, schema: T.StructType) -> DataFrame:
        """Rows of the batches before ``batch_id`` (empty when there are none yet).

        Reading only earlier batches makes a re-run of a batch see exactly what
        its first run saw.
        """
        if not store.exists(spark, self.root):
            return spark.createDataFrame([], schema)
        log = spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(self.root)
        return log.where(F.col("batch_id") < batch_id).select(*schema.fieldNames())

    def rows(self, spark: SparkSession, columns) -> DataFrame:
        """Every row ever written (for append-only outputs)."""
        return self.read(spark).select(*columns)

    def current(self, spark: SparkSession, keys, columns) -> DataFrame:
        """Per key, the values written by the latest batch (an upserted table)."""
        values = [c for c in columns if c not in keys]
        log = self.read(spark)
        latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def run_available(stream_writer, checkpoint: str):
    """Process everything available now in micro-batches, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
