"""The seven marts as one table, for everything that treats them alike.

Key columns that a mart lacks are NULL; a single dimension stands in ``dim1_name``
and ``dim1_value``. Measures that it lacks are NULL too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelab.context import Sources
from vintagelab.functions.measures import POLICY_MEASURES
from vintagelab.plans import marts as M
from vintagelab.plans.refresh import all_cells
from vintagelab.sources import store
from vintagelab.sources.ordered import write_in_order
from vintagelab.sources.publication import Version

KEYS = ["cohort", "segment", "policy", "channel", *M.PAIR_KEYS]
SINGLE = {"dim1_name": "dim_name", "dim1_value": "dim_value"}
# Every measure of every mart is among those of the policy mart.
MEASURES = list(POLICY_MEASURES)


def together(marts: dict[str, DataFrame]) -> DataFrame:
    """All rows of all marts, with the mart's name."""
    parts = []
    for name, mart in marts.items():
        def column(c, mart=mart, kind="string"):
            own = SINGLE[c] if SINGLE.get(c) in mart.columns else c
            return (F.col(own) if own in mart.columns else F.lit(None).cast(kind)).alias(c)
        parts.append(mart.select(F.lit(name).alias("mart"), *[column(k) for k in KEYS], "n_accounts",
                                 *[column(m, kind="double") for m in MEASURES if m != "n_accounts"]))
    return reduce(DataFrame.unionByName, parts)


def one_mart(table: DataFrame, name: str) -> DataFrame:
    """A mart with its own columns, taken from the common table."""
    keys = M.MART_KEYS[name]
    named = {v: k for k, v in SINGLE.items() if v in keys}
    return table.where(F.col("mart") == name).select(*[F.col(named.get(k, k)).alias(k) for k in keys], *M.MART_MEASURES[name])


def stored_cells(src: Sources) -> DataFrame:
    """The cells of a refresh, stored so that the marts roll them up without another scan of the sources."""
    return src.spark.read.parquet(store.write_version(all_cells(src), f"{store.workspace(src.spark)}/tables", "mart_cells"))


def built_marts(src: Sources) -> dict[str, DataFrame]:
    cells = stored_cells(src)
    return {name: build(cells, src.spec) for name, build in M.MART_BUILDERS.items()}


def write_marts(src: Sources, path: str) -> None:
    """Build the seven marts and store them in key order.

    The order goes by each mart's own keys. Those that it lacks are NULL in all its
    rows, so one order of the common columns serves all marts whose keys follow it.
    """
    write_in_order(together(built_marts(src)), "mart", KEYS, path)


def version_summary(spark: SparkSession, kept: list[Version]) -> DataFrame:
    """Per kept version and mart: whether it is live, its rows and its accounts, as read from storage."""
    names = spark.createDataFrame([(name,) for name in M.MART_NAMES], "mart string")
    parts = []
    for k, version in enumerate(kept):
        counts = spark.read.parquet(version.path).groupBy("mart").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("n_accounts").alias("n_accounts"))
        parts.append(names.join(counts, "mart", "left").select(
            F.lit(version.label).cast("date").alias("version"), "mart", F.lit(k == 0).alias("is_live"),
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_rows", "n_accounts")]))
    return reduce(DataFrame.unionByName, parts)


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every measure of every mart row that differs between two versions of the common table."""
    values = F.struct(*[F.col(m).cast("double").alias(m) for m in MEASURES])
    both = old.select("mart", *KEYS, values.alias("old"), F.lit(None).cast(old.select(values.alias("v")).schema["v"].dataType).alias("new"))
    both = both.unionByName(new.select("mart", *KEYS, values.alias("new")), allowMissingColumns=True)
    # Grouping treats NULL keys as equal, so one shuffle matches the rows of both versions.
    rows = both.groupBy("mart", *KEYS).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change")
    figures = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in MEASURES]))
    long = rows.select("mart", *KEYS, change, figures).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return long.select("mart", *KEYS, "measure", "old_value", "new_value", "change")
