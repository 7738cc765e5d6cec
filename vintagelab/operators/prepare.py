"""Row-level preparation of card conversions.

Filters (start day, positive limit), the monthly cohort, segment and policy
labels, filled customer dimensions and per-horizon utilization. All of it is a
single projection over the scan, so Catalyst fuses it into one code-generated
stage and pushes the two filters into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelab.functions import rules as R
from vintagelab.functions.calendar import cohort_month
from vintagelab.functions.measures import reaches, utilization
from vintagelab.spec import CohortSpec


def since(df: DataFrame, start: dt.date, col: str = "converted_at") -> DataFrame:
    """Rows on or after the start day; a time on that day counts. NULL drops.

    Compares the raw timestamp with midnight of ``start`` so the predicate
    reaches the Parquet scan.
    """
    return df.where(F.col(col) >= F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz"))


def with_positive(df: DataFrame, col: str = "credit_limit") -> DataFrame:
    """Rows whose limit is above zero (zero, negative and NULL drop)."""
    return df.where(F.col(col) > 0)


def eligible(accounts: DataFrame, spec: CohortSpec) -> DataFrame:
    return with_positive(since(accounts, spec.start))


def one_per_account(df: DataFrame) -> DataFrame:
    """One row per account.

    Repeated deliveries of an account are exact copies, so a distinct over the
    (already narrowed) columns keeps one copy with a hash aggregation.
    """
    return df.distinct()


def filled(col: str, sentinel: str) -> Column:
    return F.coalesce(F.col(col), F.lit(sentinel)).alias(col)


def filled_dimensions(spec: CohortSpec) -> list[Column]:
    """The customer dimensions with NULL replaced by each one's sentinel."""
    return [filled(name, sentinel) for name, sentinel in spec.dimensions]


class Labeler:
    """Segment and policy classifiers compiled from the rules table."""

    def __init__(self, rules: DataFrame, spec: CohortSpec):
        self.spec = spec
        rows = R.collect_rule_rows(rules, spec.max_rule_rows)
        self.segment_rules = R.rules_from_rows(rows, "segment")
        self.policy_rules = R.rules_from_rows(rows, "policy")

    def segment(self, label: str = "raw_group") -> Column:
        return R.classify(label, self.segment_rules, self.spec.default_segment)

    def policy(self, label: str = "raw_group") -> Column:
        return R.classify(label, self.policy_rules, None)

    def policy_order(self, label: str = "raw_group") -> Column:
        return R.first_rule_order(label, self.policy_rules)

    def policy_matches(self, label: Column | None = None) -> Column:
        label = F.col("raw_group") if label is None else label
        return R.matching_rules(label, self.policy_rules)


def utilization_columns(spec: CohortSpec, horizons=None, prefix: str = "util_d",
                        as_double: bool = True) -> list[Column]:
    """Per-horizon utilization; doubles for reporting, decimals for aggregation."""
    horizons = spec.spend_horizons if horizons is None else horizons
    cols = []
    for h in horizons:
        u = utilization(F.col(f"spend_d{h}"), F.col("credit_limit"))
        cols.append((u.cast("double") if as_double else u).alias(f"{prefix}{h}"))
    return cols


def hit_columns(spec: CohortSpec, horizons=None, prefix: str = "hit_d") -> list[Column]:
    horizons = spec.high_horizons if horizons is None else horizons
    return [
        reaches(F.col(f"spend_d{h}"), F.col("credit_limit"), spec.threshold_pct).alias(f"{prefix}{h}")
        for h in horizons
    ]


MONEY_COLUMNS = (
    "spend_d0", "spend_d3", "spend_d7", "spend_d14", "spend_d30", "instant_d0", "instant_d30",
    "debt_mob1", "overdue6_mob1", "debt_mob2", "overdue15_mob2", "debt_mob3", "overdue30_mob3",
)


def account_rows(accounts: DataFrame, labeler: Labeler, spec: CohortSpec,
                 extra: list[Column] | None = None, filter_eligible: bool = True) -> DataFrame:
    """Eligible conversions with everything a cohort measure needs.

    Columns: account_id, customer_id, converted_at, conv_day, cohort, segment,
    policy, the filled dimensions, pct_d<N> (utilization), hit_d<N> (0/1) and
    the money columns. Repeated deliveries stay: the marts count rows.
    """
    base = eligible(accounts, spec) if filter_eligible else accounts
    cols = [
        F.col("account_id"), F.col("customer_id"), F.col("converted_at"),
        F.to_date("converted_at").alias("conv_day"),
        cohort_month(F.col("converted_at")).alias("cohort"),
        labeler.segment().alias("segment"),
        labeler.policy().alias("policy"),
        *filled_dimensions(spec),
        *utilization_columns(spec, prefix="pct_d", as_double=False),
        *hit_columns(spec),
        *[F.col(c) for c in MONEY_COLUMNS],
    ]
    return base.select(*cols, *(extra or []))
