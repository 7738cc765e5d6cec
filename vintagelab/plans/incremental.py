"""Incremental refresh of the policy and macro marts by cohort.

State lives in a folder: the two marts and a manifest, each stored as
committed versions. The manifest row (watermark, marts version) is written
last, so a run that stops half-way leaves the previous manifest in force and
a restart recomputes the same cohorts from the same rows.

A run reads only the rows loaded after the stored watermark to find the
cohorts they touch, recomputes those cohorts from all of their rows (the scan
is restricted to their conversion-month ranges, which reach the Parquet
reader), and replaces exactly those cohorts in the stored marts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagelab.functions.calendar import cohort_month, month_range
from vintagelab.functions.measures import POLICY_MEASURES
from vintagelab.operators.prepare import Labeler, account_rows, eligible
from vintagelab.plans import marts as M
from vintagelab.sources import store
from vintagelab.spec import CohortSpec

MARTS = ("mart_macro", "mart_policy")
MANIFEST = "_manifest"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("watermark", T.TimestampNTZType()),
    T.StructField("marts_version", T.StringType()),
])


def _build(rows: DataFrame, spec: CohortSpec) -> dict[str, DataFrame]:
    cells = M.build_cells(rows, ["cohort", "segment", "policy"], POLICY_MEASURES, spec)
    return {"mart_macro": M.mart_macro(cells, spec), "mart_policy": M.mart_policy(cells, spec)}


def _commit(spark: SparkSession, root: str, marts: dict[str, DataFrame], watermark, marts_version: str | None):
    if marts:
        marts_version = store.new_version()
        for name, df in marts.items():
            store.write_version(df, root, name, marts_version)
    manifest = spark.createDataFrame([(watermark, marts_version)], MANIFEST_SCHEMA)
    store.write_version(manifest.coalesce(1), root, MANIFEST)
    return marts_version


def read_state(spark: SparkSession, root: str) -> tuple[dt.datetime, str]:
    row = store.read_latest(spark, root, MANIFEST).first()
    return row["watermark"], row["marts_version"]


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    _, version = read_state(spark, root)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/{version}")


def initial_run(accounts: DataFrame, labeler: Labeler, spec: CohortSpec, root: str,
                watermark: dt.datetime) -> str:
    """Build the marts from the rows loaded up to ``watermark`` and store them."""
    loaded = accounts.where(F.col("loaded_at") <= F.lit(watermark).cast("timestamp_ntz"))
    marts = _build(account_rows(loaded, labeler, spec), spec)
    return _commit(accounts.sparkSession, root, marts, watermark, None)


def cohort_filter(cohorts: list[str], col: str = "converted_at"):
    """OR of half-open month ranges: a predicate on the raw timestamp that prunes the scan."""
    conds = []
    for c in cohorts:
        lo, hi = month_range(c)
        conds.append((F.col(col) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(col) < F.lit(hi).cast("timestamp_ntz")))
    return reduce(lambda a, b: a | b, conds)


def incremental_run(accounts: DataFrame, labeler: Labeler, spec: CohortSpec, root: str) -> str:
    """Fold rows loaded after the stored watermark into the stored marts."""
    spark = accounts.sparkSession
    watermark, version = read_state(spark, root)
    later = accounts.where(F.col("loaded_at") > F.lit(watermark).cast("timestamp_ntz"))
    new_watermark = later.agg(F.max("loaded_at")).first()[0]
    if new_watermark is None:
        return version
    upper = F.lit(new_watermark).cast("timestamp_ntz")
    arrived = later.where(F.col("loaded_at") <= upper)
    # Cohorts are months, so the calendar bounds their number.
    affected_rows = eligible(arrived, spec).select(cohort_month(F.col("converted_at")).alias("cohort")).distinct().collect()
    affected = sorted(r["cohort"] for r in affected_rows)
    if not affected:
        return _commit(spark, root, {}, new_watermark, version)
    current = accounts.where(F.col("loaded_at") <= upper).where(cohort_filter(affected))
    fresh = _build(account_rows(current, labeler, spec), spec)
    merged = {}
    for name in MARTS:
        old = spark.read.parquet(f"{root.rstrip('/')}/{name}/{version}")
        kept = old.where(~F.col("cohort").isin(affected))
        merged[name] = kept.unionByName(fresh[name].where(F.col("cohort").isin(affected)))
    return _commit(spark, root, merged, new_watermark, None)
