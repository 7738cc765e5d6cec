"""Full refresh of the seven marts and the count laws that tie them together.

``refresh_marts`` computes the shared cells once (one scan of each source, one
join, one map-side-combined aggregation), stores them, and derives the seven
marts from the stored cells. Each mart is written as a new committed version,
so a reader sees a whole old or a whole new mart; a stopped run leaves only an
uncommitted version that readers ignore, and a rerun writes the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelab.context import Sources
from vintagelab.functions.measures import POLICY_MEASURES
from vintagelab.operators.breakdown import dim_pairs
from vintagelab.plans import marts as M
from vintagelab.sources import store
from vintagelab.spec import CohortSpec


def all_cells(src: Sources) -> DataFrame:
    """Cells at the finest grain any mart needs, with every measure's states."""
    rows = src.rows(with_channel=True)
    return M.build_cells(rows, M.cell_grain(M.MART_NAMES, src.spec), POLICY_MEASURES, src.spec)


def refresh_marts(src: Sources, root: str, version: str | None = None) -> DataFrame:
    """Rebuild and store all seven marts; returns (mart, n_rows, n_accounts_total)."""
    spark = src.spark
    version = version or store.new_version()
    cells_path = store.write_version(all_cells(src), root, "_cells", version)
    cells = spark.read.parquet(cells_path)
    paths = {}
    for name, build in M.MART_BUILDERS.items():
        paths[name] = store.write_version(build(cells, src.spec), root, name, version)
    return mart_summary(spark, paths)


def mart_summary(spark: SparkSession, paths: dict) -> DataFrame:
    parts = [
        spark.read.parquet(path).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum("n_accounts"), F.lit(0)).cast("long").alias("n_accounts_total"),
        ).select(F.lit(name).alias("mart"), "n_rows", "n_accounts_total")
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: store.read_latest(spark, root, name) for name in M.MART_NAMES}


def _law(name: str, expected: DataFrame, actual: DataFrame, keys) -> DataFrame:
    """One check row: does ``actual`` equal ``expected`` for every key of either side?

    A key missing on one side counts as zero there.
    """
    e = expected.select(*keys, F.col("n").alias("_e"))
    a = actual.select(*keys, F.col("n").alias("_a"))
    j = e.join(a, list(keys), "full_outer")
    same = F.coalesce(F.col("_e"), F.lit(0)) == F.coalesce(F.col("_a"), F.lit(0))
    return j.agg(
        F.coalesce(F.min(same), F.lit(True)).alias("ok"),
        F.count(F.lit(1)).alias("n_keys"),
    ).select(F.lit(name).alias("check"), "ok", "n_keys")


def _total(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n_accounts").alias("n"))


def _with_names(df: DataFrame, keys, names_struct) -> DataFrame:
    return df.select(*keys, F.col("n_accounts").alias("n"), F.inline(names_struct))


def consistency_checks(marts: dict[str, DataFrame], unclassified: DataFrame, spec: CohortSpec) -> DataFrame:
    """The count laws of a refresh, one row per law.

    ``unclassified`` has (cohort, segment, n) of eligible rows without a policy.
    """
    pk = ["cohort", "segment", "policy"]
    mk = ["cohort", "segment"]
    dims = F.array(*[F.struct(F.lit(d).alias("dim_name")) for d in spec.dimension_names])
    ppairs = F.array(*[F.struct(F.lit(a).alias("dim1_name"), F.lit(b).alias("dim2_name"))
                       for a, b in dim_pairs(spec.policy_pair_order)])
    cpairs = F.array(*[F.struct(F.lit(a).alias("dim1_name"), F.lit(b).alias("dim2_name"))
                       for a, b in dim_pairs(spec.channel_pair_order)])
    policy, macro = marts["mart_policy"], marts["mart_macro"]
    policy_total = policy.groupBy(*mk).agg(F.sum("n_accounts").alias("n_policy"))
    gap = (
        macro.join(policy_total, mk, "left")
        .select(*mk, (F.col("n_accounts") - F.coalesce(F.col("n_policy"), F.lit(0))).alias("n"))
    )
    checks = [
        _law("policy_dims_sum", _with_names(policy, pk, dims),
             _total(marts["mart_policy_dims"], [*pk, "dim_name"]), [*pk, "dim_name"]),
        _law("policy_pairs_sum", _with_names(policy, pk, ppairs),
             _total(marts["mart_policy_pairs"], [*pk, "dim1_name", "dim2_name"]), [*pk, "dim1_name", "dim2_name"]),
        _law("policy_channel_sum", policy.select(*pk, F.col("n_accounts").alias("n")),
             _total(marts["mart_policy_channel"], pk), pk),
        _law("channel_dims_sum", _with_names(macro, mk, dims),
             _total(marts["mart_channel_dims"], [*mk, "dim_name"]), [*mk, "dim_name"]),
        _law("channel_pairs_sum", _with_names(macro, mk, cpairs),
             _total(marts["mart_channel_pairs"], [*mk, "dim1_name", "dim2_name"]), [*mk, "dim1_name", "dim2_name"]),
        _law("unclassified_gap", gap, unclassified, mk),
    ]
    return reduce(DataFrame.unionByName, checks)


def unclassified_counts(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("policy").isNull()).groupBy("cohort", "segment").agg(F.count(F.lit(1)).alias("n"))
