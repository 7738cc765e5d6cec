"""What a change to the policy rules would move, before it goes live."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelab.functions import rules as R
from vintagelab.functions.calendar import cohort_month
from vintagelab.operators.prepare import eligible
from vintagelab.spec import CohortSpec


def ignoring_case(rules: list[R.Rule]) -> list[R.Rule]:
    """The same rules for labels in upper case."""
    return [replace(r, matchers=tuple((kind, pattern.upper()) for kind, pattern in r.matchers)) for r in rules]


def tidy_label(label: Column) -> Column:
    """The label without outer blanks, in upper case."""
    return F.upper(F.trim(label))


def rule_change_backtest(accounts: DataFrame, old_rules: list[R.Rule], new_rules: list[R.Rule], new_label, spec: CohortSpec) -> DataFrame:
    """Eligible conversions that change their policy, per cohort, old and new policy.

    ``new_label`` prepares the label for the new rules. Labels repeat a lot, so
    both rule sets are applied once to every distinct label; its conversions travel
    along as one count per cohort.
    """
    cohort = cohort_month(F.col("converted_at")).alias("cohort")
    counts = eligible(accounts, spec).groupBy("raw_group", cohort).agg(F.count(F.lit(1)).alias("n"))
    labels = counts.groupBy("raw_group").agg(F.collect_list(F.struct("cohort", "n")).alias("cohorts"))
    judged = labels.withColumn("new_label", new_label(F.col("raw_group"))).select(
        R.classify("raw_group", old_rules).alias("old_policy"), R.classify("new_label", new_rules).alias("new_policy"), F.inline("cohorts"))
    moves = judged.groupBy("cohort", "old_policy", "new_policy").agg(F.sum("n").alias("n_accounts"), F.count(F.lit(1)).alias("n_labels"))
    # Phrased over a sum, so that it stays above the grouping and no label is classified twice.
    return moves.where(F.when(F.col("n_accounts") > 0, ~F.col("old_policy").eqNullSafe(F.col("new_policy"))))
