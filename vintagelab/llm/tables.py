"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from vintagelab.sources import store

# Lets Spark delete a query's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This cuts the lineage: a lost executor costs only the tasks of the current
    step, and statistics of the written files let Spark choose its joins. Nothing
    reads the step's shuffles again, so their files go at once.
    """
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        path = store.write_version(df, f"{store.workspace(spark)}/llm", name)
    finally:
        spark.conf.set(CLEANUP, before)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The stored result of ``make``, without the tables that it stored on the way.

    Those are deleted once the result is written.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        result = make()
    finally:
        _passing.reset(token)
    kept = stored(result, name)
    spark = kept.sparkSession
    for path in made:
        fs, folder = store._fs(spark, path)
        fs.delete(folder, True)
    return kept
