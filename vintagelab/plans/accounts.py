"""Account-level views: one row per card account (or per kept conversion row).

Repeated deliveries of an account are exact copies, so these views narrow the
columns first and then keep one row per account with a hash ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.functions.calendar import MICROS_PER_DAY, cohort_month, epoch_micros
from vintagelab.operators.attribution import attribute, latest_touch_per_day
from vintagelab.operators.breakdown import unpivot_dims, unpivot_pairs
from vintagelab.operators.prepare import (
    Labeler, eligible, filled_dimensions, hit_columns, one_per_account, utilization_columns, with_positive,
)
from vintagelab.spec import CohortSpec


def eligible_accounts(accounts: DataFrame, spec: CohortSpec) -> DataFrame:
    """Conversions on or after the start day with a positive limit, tagged with their cohort.

    Repeated rows stay repeated.
    """
    return eligible(accounts, spec).select(
        "account_id", "customer_id", "converted_at",
        cohort_month(F.col("converted_at")).alias("cohort"),
    )


def account_segment(accounts: DataFrame, labeler: Labeler) -> DataFrame:
    return one_per_account(accounts.select("account_id", labeler.segment().alias("segment")))


def account_policy(accounts: DataFrame, labeler: Labeler) -> DataFrame:
    return one_per_account(accounts.select(
        "account_id", labeler.policy().alias("policy"), labeler.policy_order().alias("rule_order"),
    ))


def account_filled_dimensions(accounts: DataFrame, spec: CohortSpec) -> DataFrame:
    return one_per_account(accounts.select("account_id", *filled_dimensions(spec)))


def account_utilization(accounts: DataFrame, spec: CohortSpec) -> DataFrame:
    """Utilization per horizon (unrounded) and 0/1 high-utilization flags; limit > 0 only."""
    return one_per_account(with_positive(accounts).select(
        "account_id",
        *utilization_columns(spec),
        *[c.cast("int").alias(f"high_d{h}") for c, h in zip(hit_columns(spec), spec.high_horizons)],
    ))


def account_base(accounts: DataFrame, labeler: Labeler, spec: CohortSpec) -> DataFrame:
    """The row-level projection behind every mart, one row per eligible account."""
    return one_per_account(eligible(accounts, spec).select(
        "account_id",
        cohort_month(F.col("converted_at")).alias("cohort"),
        labeler.segment().alias("segment"),
        labeler.policy().alias("policy"),
        *filled_dimensions(spec),
        *utilization_columns(spec, horizons=(0, 7, 30)),
    ))


def account_channel(accounts: DataFrame, touches: DataFrame, spec: CohortSpec) -> DataFrame:
    """Channel of each account's newest same-day touch, else the sentinel."""
    keys = one_per_account(accounts.select(
        "account_id", "customer_id", F.to_date("converted_at").alias("conv_day"),
    ))
    latest = latest_touch_per_day(touches, spec.channel_sentinel)
    return attribute(keys, latest, spec.channel_sentinel).select("account_id", "channel")


def account_dim_rows(accounts: DataFrame, spec: CohortSpec) -> DataFrame:
    narrow = one_per_account(eligible(accounts, spec).select("account_id", *filled_dimensions(spec)))
    return unpivot_dims(narrow, spec.dimension_names)


def account_dim_pair_rows(accounts: DataFrame, spec: CohortSpec) -> DataFrame:
    narrow = one_per_account(eligible(accounts, spec).select("account_id", *filled_dimensions(spec)))
    return unpivot_pairs(narrow, spec.policy_pair_order)


def high_utilization_accounts(accounts: DataFrame, labeler: Labeler, spec: CohortSpec) -> DataFrame:
    """Eligible accounts at or above the threshold on conversion day (NULL spend excluded)."""
    rows = eligible(accounts, spec).where(
        F.col("spend_d0") * F.lit(100) >= F.col("credit_limit") * F.lit(spec.threshold_pct)
    )
    return one_per_account(rows.select(
        "account_id",
        cohort_month(F.col("converted_at")).alias("cohort"),
        labeler.policy().alias("policy"),
        *utilization_columns(spec, horizons=(0,)),
    ))


def repeat_conversion_customers(accounts: DataFrame) -> DataFrame:
    """Customers with at least two distinct accounts, with first and last cohort.

    Grouping by customer aggregates map-side, so a customer holding a large
    share of the accounts never lands whole in one task.
    """
    per_account = one_per_account(accounts.select("customer_id", "account_id", "converted_at"))
    per_customer = per_account.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.min("converted_at").alias("_first"),
        F.max("converted_at").alias("_last"),
    )
    return per_customer.where(F.col("n_accounts") >= 2).select(
        "customer_id", "n_accounts",
        cohort_month(F.col("_first")).alias("first_cohort"),
        cohort_month(F.col("_last")).alias("last_cohort"),
    )


def late_account_arrivals(accounts: DataFrame, late_days: int = 7) -> DataFrame:
    """Per cohort: accounts, those loaded more than ``late_days`` after conversion, max delay."""
    per_account = one_per_account(accounts.select("account_id", "converted_at", "loaded_at"))
    delay = epoch_micros(F.col("loaded_at")) - epoch_micros(F.col("converted_at"))
    rows = per_account.select(
        cohort_month(F.col("converted_at")).alias("cohort"),
        delay.alias("delay"),
    )
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum(F.when(F.col("delay") > F.lit(late_days * MICROS_PER_DAY), 1).otherwise(0)).cast("long").alias("n_late"),
        F.max(F.floor(F.col("delay") / F.lit(MICROS_PER_DAY))).cast("int").alias("max_delay_days"),
    )


def dedupe_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account with all its columns (repeated deliveries are exact copies)."""
    return accounts.distinct()


VALIDATION_STATUSES = ("before_start", "limit_missing", "limit_not_positive", "ok")


def account_status(accounts: DataFrame, spec: CohortSpec) -> DataFrame:
    """Per account: why it is quarantined, or 'ok', and how many copies arrived."""
    start = F.lit(spec.start)
    per_account = accounts.groupBy("account_id", "converted_at", "credit_limit").agg(
        F.count(F.lit(1)).alias("copies"))
    status = (
        F.when(F.to_date("converted_at") < start, F.lit("before_start"))
        .when(F.col("credit_limit").isNull(), F.lit("limit_missing"))
        .when(F.col("credit_limit") <= 0, F.lit("limit_not_positive"))
        .otherwise(F.lit("ok"))
    )
    return per_account.select("account_id", status.alias("status"), F.col("copies").cast("long"))
