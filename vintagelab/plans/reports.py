"""Cohort reports built on eligible conversion rows (repeated rows counted) or on marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelab.functions.calendar import cohort_month, is_partial_calendar, is_partial_listed, week_start
from vintagelab.functions.measures import CUBE_MEASURES, WEEKLY_MEASURES, finalize, merge_states, pct_rounded
from vintagelab.operators.breakdown import unpivot_dims
from vintagelab.plans.marts import build_cells
from vintagelab.spec import CohortSpec


def unclassified_by_cohort(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("cohort", "segment").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count("policy").alias("n_classified"),
    )
    agg = agg.withColumn("n_unclassified", (F.col("n_accounts") - F.col("n_classified")).cast("long"))
    return agg.select(
        "cohort", "segment", "n_accounts", F.col("n_classified").cast("long"), "n_unclassified",
        pct_rounded("n_unclassified", "n_accounts", 1).alias("unclassified_pct"),
    )


def top_unmatched_labels(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per cohort, the ``k`` most frequent labels no policy rule matches.

    Labels are counted with a map-side-combined aggregation; the per-cohort
    top-k is a ranked window whose limit Spark applies before the shuffle.
    """
    counts = rows.where(F.col("policy").isNull()).groupBy("cohort", "raw_group").agg(
        F.count(F.lit(1)).alias("n_accounts"))
    w = Window.partitionBy("cohort").orderBy(F.desc("n_accounts"), F.asc_nulls_first("raw_group"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "cohort", F.col("rank").cast("int"), "raw_group", "n_accounts")


def rule_shadowing_audit(labels: DataFrame, matches_col: str = "matches") -> DataFrame:
    """Pairs (winning rule, later matching rule) with the number of accounts.

    ``labels`` has one row per account and an array of its matching rules in
    rank order.
    """
    m = F.col(matches_col)
    per_account = labels.where(F.size(m) >= 2).select(
        m[0]["label"].alias("winner"),
        F.explode(F.slice(m, 2, F.size(m) - 1)).alias("s"),
    )
    return per_account.groupBy("winner", F.col("s.label").alias("shadowed")).agg(
        F.count(F.lit(1)).alias("n_accounts"))


def policy_segment_span(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("policy").isNotNull()).groupBy("cohort", "policy").agg(
        F.sum(F.when(F.col("segment") == "micro", 1).otherwise(0)).cast("long").alias("n_micro"),
        F.sum(F.when(F.col("segment") == "full", 1).otherwise(0)).cast("long").alias("n_full"),
    )


def attribution_coverage_by_cohort(rows: DataFrame, sentinel: str = "N/D") -> DataFrame:
    """Rows that find a same-day touch, and rows whose attributed channel is known."""
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum(F.when(F.col("has_touch"), 1).otherwise(0)).cast("long").alias("n_with_touch"),
        F.sum(F.when(F.col("channel") != F.lit(sentinel), 1).otherwise(0)).cast("long").alias("n_known_channel"),
    )


def channel_mix_by_cohort(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("cohort", "channel").agg(F.count(F.lit(1)).alias("n_accounts"))
    counts = counts.withColumn("_total", F.sum("n_accounts").over(Window.partitionBy("cohort")))
    return counts.select(
        "cohort", "channel", "n_accounts",
        pct_rounded("n_accounts", "_total", 1).alias("share_pct"),
    )


def utilization_curve_long(macro: DataFrame, spec: CohortSpec) -> DataFrame:
    """One row per (cohort, segment, horizon) from the macro mart."""
    entries = F.array(*[
        F.struct(
            F.lit(h).cast("int").alias("horizon"),
            F.col(f"util_d{h}").alias("util"),
            (F.col(f"high_d{h}") if h in spec.high_horizons else F.lit(None).cast("double")).alias("high"),
        )
        for h in spec.spend_horizons
    ])
    return macro.select("cohort", "segment", F.inline(entries), "n_accounts")


def policy_utilization_curve_long(policy_mart: DataFrame, spec: CohortSpec) -> DataFrame:
    """One row per (cohort, segment, policy, horizon) from the policy mart."""
    entries = F.array(*[
        F.struct(
            F.lit(h).cast("int").alias("horizon"),
            F.col(f"util_d{h}").alias("util"),
            (F.col(f"high_d{h}") if h in spec.high_horizons else F.lit(None).cast("double")).alias("high"),
        )
        for h in spec.spend_horizons
    ])
    return policy_mart.select("cohort", "segment", "policy", F.inline(entries), "n_accounts")


CHANNEL_OVERDUE_MEASURES = ("n_accounts", "overdue6", "overdue15", "overdue30")


def channel_overdue_by_cohort(rows: DataFrame, spec: CohortSpec) -> DataFrame:
    """Overdue ratios per cohort and attributed channel over all eligible rows."""
    cells = build_cells(rows, ["cohort", "channel"], CHANNEL_OVERDUE_MEASURES, spec)
    return cells.select("cohort", "channel", *finalize(CHANNEL_OVERDUE_MEASURES, spec))


def previous_cohort(cohort) -> F.Column:
    first_day = F.to_date(F.concat(cohort, F.lit("-01")))
    return F.date_format(F.add_months(first_day, -1), "yyyy-MM")


def cohort_size_trend(rows: DataFrame) -> DataFrame:
    """Month-over-month change of eligible conversions per segment.

    The previous count is that of the calendar month before, not of the
    previous present row; the self-join runs on the small aggregate.
    """
    counts = rows.groupBy("segment", "cohort").agg(F.count(F.lit(1)).alias("n_accounts"))
    prev = counts.select(
        F.col("segment").alias("_seg"), F.col("cohort").alias("_cohort"),
        F.col("n_accounts").alias("prev_n_accounts"))
    joined = counts.join(
        prev, (counts["segment"] == prev["_seg"]) & (previous_cohort(counts["cohort"]) == prev["_cohort"]), "left")
    joined = joined.withColumn("_delta", F.col("n_accounts") - F.col("prev_n_accounts"))
    change = pct_rounded("_delta", "prev_n_accounts", 1)
    return joined.select("segment", "cohort", "n_accounts", "prev_n_accounts", change.alias("change_pct"))


def cohort_mix_shift(rows: DataFrame) -> DataFrame:
    """Each policy's share of its cohort's eligible rows and the change from the month before.

    ``share_pct`` is 100 x policy rows / all eligible rows of the cohort (1
    decimal); ``prev_share_pct`` is the same policy's share in the previous
    calendar month (NULL when the policy had no rows there); ``change_pp`` is
    the difference of the two rounded shares. The rows are read and counted once;
    totals and previous months come from the small (cohort, policy) aggregate.
    """
    counts = rows.groupBy("cohort", "policy").agg(F.count(F.lit(1)).alias("n_accounts"))
    counts = counts.withColumn("_total", F.sum("n_accounts").over(Window.partitionBy("cohort")))
    first_day = F.to_date(F.concat("cohort", F.lit("-01")))
    shares = counts.where(F.col("policy").isNotNull()).select(
        "cohort", "policy", "n_accounts", pct_rounded("n_accounts", "_total", 1).alias("share_pct"),
        (12 * F.year(first_day) + F.month(first_day)).alias("_month"))
    month_before = Window.partitionBy("policy").orderBy("_month").rangeBetween(-1, -1)
    return shares.withColumn("prev_share_pct", F.max("share_pct").over(month_before)).select(
        "cohort", "policy", "n_accounts", "share_pct", "prev_share_pct",
        F.round(F.col("share_pct") - F.col("prev_share_pct"), 1).alias("change_pp"),
    )


def policy_overdue_ranking(policy_mart: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("cohort").orderBy(F.desc("overdue30"), F.asc("segment"), F.asc("policy"))
    ranked = policy_mart.where(F.col("overdue30").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "cohort", F.col("rank").cast("int"), "segment", "policy", "overdue30", "n_accounts")


def cohorts_of(accounts: DataFrame) -> DataFrame:
    return accounts.select(cohort_month(F.col("converted_at")).alias("cohort")).distinct()


def partial_cohorts_calendar(accounts: DataFrame, as_of: dt.date, grace_day: int = 15) -> DataFrame:
    c = cohorts_of(accounts)
    return c.select("cohort", is_partial_calendar(F.col("cohort"), as_of, grace_day).alias("is_partial"))


def partial_cohorts_listed(accounts: DataFrame, cohorts) -> DataFrame:
    c = cohorts_of(accounts)
    return c.select("cohort", is_partial_listed(F.col("cohort"), cohorts).alias("is_partial"))


def cohort_maturity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count("spend_d30").alias("n_spend_d30"),
        F.count("debt_mob1").alias("n_debt_mob1"),
        F.count("debt_mob2").alias("n_debt_mob2"),
        F.count("debt_mob3").alias("n_debt_mob3"),
    )


def overdue_progression(rows: DataFrame) -> DataFrame:
    def share(col):
        hits = F.sum(F.when(F.col(col) > 0, 1).otherwise(0))
        known = F.count(col)
        return hits, known

    aggs = []
    for col in ("overdue6_mob1", "overdue15_mob2", "overdue30_mob3"):
        hits, known = share(col)
        aggs += [hits.alias(f"{col}__hits"), known.alias(f"{col}__known")]
    agg = rows.groupBy("cohort").agg(*aggs)
    return agg.select(
        "cohort",
        pct_rounded("overdue6_mob1__hits", "overdue6_mob1__known", 2).alias("pct_over6_mob1"),
        pct_rounded("overdue15_mob2__hits", "overdue15_mob2__known", 2).alias("pct_over15_mob2"),
        pct_rounded("overdue30_mob3__hits", "overdue30_mob3__known", 2).alias("pct_over30_mob3"),
        F.col("overdue30_mob3__known").cast("long").alias("n_mob3"),
    )


def dimension_value_catalog(rows: DataFrame, spec: CohortSpec) -> DataFrame:
    """Every filled dimension value with its row count and first and last cohort.

    Rows are first reduced per combination of the five dimensions, then the
    (much smaller) combinations are unpivoted and summed.
    """
    dims = list(spec.dimension_names)
    combos = rows.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("converted_at").alias("first_at"),
        F.max("converted_at").alias("last_at"),
    )
    long = unpivot_dims(combos, dims)
    agg = long.groupBy("dim_name", "dim_value").agg(
        F.sum("n").alias("n_accounts"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return agg.select(
        "dim_name", "dim_value", F.col("n_accounts").cast("long"),
        cohort_month(F.col("first_at")).alias("first_cohort"),
        cohort_month(F.col("last_at")).alias("last_cohort"),
    )


def dimension_cube(rows: DataFrame, spec: CohortSpec) -> DataFrame:
    """Measures per cohort and segment for all 32 subsets of the five dimensions.

    Cells at (cohort, segment, five dimensions) are computed once; the 32
    grouping sets then expand cells, not accounts.
    """
    dims = list(spec.dimension_names)
    head = ["cohort", "segment"]
    cells = build_cells(rows, [*head, *dims], CUBE_MEASURES, spec)
    sets = []
    for mask in range(1 << len(dims)):
        sets.append([*head, *[d for i, d in enumerate(dims) if mask >> i & 1]])
    cube = cells.groupingSets(sets, *head, *dims).agg(*merge_states(CUBE_MEASURES, spec))
    return cube.select(*head, *dims, *finalize(CUBE_MEASURES, spec))


def weekly_cohort_macro(rows: DataFrame, spec: CohortSpec) -> DataFrame:
    weekly = rows.withColumn("week_start", week_start(F.col("converted_at")))
    cells = build_cells(weekly, ["week_start", "segment"], WEEKLY_MEASURES, spec)
    return cells.select("week_start", "segment", *finalize(WEEKLY_MEASURES, spec))


def approx_distinct_customers(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per cohort and segment (mergeable)."""
    return rows.groupBy("cohort", "segment").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("n_customers"))


def approx_utilization_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of 30-day utilization per cohort and segment.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of at most n / accuracy.
    """
    vals = rows.where(F.col("pct_d30").isNotNull()).select(
        "cohort", "segment", F.col("pct_d30").cast("double").alias("u"))
    agg = vals.groupBy("cohort", "segment").agg(
        F.percentile_approx("u", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.count(F.lit(1)).alias("n_values"),
    )
    return agg.select(
        "cohort", "segment",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        "n_values",
    )
