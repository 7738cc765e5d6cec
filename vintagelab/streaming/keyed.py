"""A table with one row per key that micro-batches keep current.

Rows lie in parts, one per month, because new events mostly concern recent days. A
micro-batch reads and rewrites only the parts that it changes. Each part is in the
folder of the last micro-batch that changed it, and a manifest names these folders.
It is renamed into place when all parts are written, so readers see a micro-batch
wholly or not at all. A micro-batch that is run again after a stop starts from the
manifest before it, and does nothing if its own is already there.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagelab.sources import store

FILES_PER_PART = 8
NEVER = 1 << 62


class KeyedTable:
    """One row per ``keys``; ``day`` is the date column whose month is a row's part."""

    def __init__(self, root: str, schema: T.StructType, keys: list[str], day: str):
        self.root, self.schema, self.keys, self.day = root.rstrip("/"), schema, keys, day
        self.written: set[str] = set()

    def part(self) -> Column:
        return F.coalesce(F.date_format(self.day, "yyyy-MM"), F.lit("none"))

    def parts_of(self, rows: DataFrame) -> set[str]:
        """The parts that rows belong to; there are no more of them than months."""
        return {r[0] for r in rows.select(self.part()).distinct().collect()}

    def _manifests(self, spark: SparkSession) -> list[int]:
        fs, path = store._fs(spark, f"{self.root}/manifests")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith("."))

    def _folders(self, spark: SparkSession, before: int) -> dict[str, str]:
        """Folder of every part after the last micro-batch before the given one."""
        earlier = [n for n in self._manifests(spark) if n < before]
        if not earlier:
            return {}
        return json.loads(spark.read.text(f"{self.root}/manifests/{earlier[-1]}.json", wholetext=True).first()[0])

    def read(self, spark: SparkSession, parts: set[str] | None = None, before: int = NEVER) -> DataFrame:
        """The current rows, of some parts only or as they were before a micro-batch."""
        paths = [p for part, p in self._folders(spark, before).items() if parts is None or part in parts]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Replace or add the changed rows; ``changes`` has at most one row per key."""
        spark = changes.sparkSession
        if batch_id in self._manifests(spark):
            return
        # Stored first, because the changes of a stateful stream must not be computed twice.
        arrived = f"{self.root}/changes/{batch_id}"
        changes.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(arrived)
        changes = spark.read.schema(self.schema).parquet(arrived)
        parts = self.parts_of(changes)
        folders = self._folders(spark, batch_id)
        if parts:
            kept = self.read(spark, parts, batch_id).join(changes.select(*self.keys), self.keys, "left_anti")
            rows = kept.unionByName(changes).withColumn("part", self.part())
            spread = rows.repartition("part", F.pmod(F.xxhash64(*self.keys), F.lit(FILES_PER_PART)))
            spread.write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/data/{batch_id}")
            folders |= {part: f"{self.root}/data/{batch_id}/part={part}" for part in parts}
            self.written |= {folders[part] for part in parts}
        self._commit(spark, folders, batch_id)
        self._delete(spark, arrived)

    def _commit(self, spark: SparkSession, folders: dict[str, str], batch_id: int) -> None:
        previous = self._folders(spark, batch_id)
        store.write_text_at_once(spark, f"{self.root}/manifests", f"{batch_id}.json", json.dumps(folders))
        # Reads begun on the previous micro-batch can finish; what only older ones used may go.
        for path in self.written - set(folders.values()) - set(previous.values()):
            self._delete(spark, path)
            self.written.discard(path)

    def _delete(self, spark: SparkSession, path: str) -> None:
        fs, folder = store._fs(spark, path)
        fs.delete(folder, True)
