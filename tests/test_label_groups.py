"""Proposed rules for unclassified labels must match the labels they were made from."""

from pyspark.sql import functions as F

from vintagelab import jobs
from vintagelab.plans.label_groups import unmatched_label_groups, with_stem


def unmatched_by_own_pattern(labels, groups):
    """Labels with a word that neither pattern of their group matches."""
    joined = with_stem(labels.withColumn("n", F.lit(1))).join(groups, "stem").where("stem <> ''")
    upper = F.upper("raw_group")
    return joined.where(~F.coalesce(F.like(upper, F.col("proposed_pattern")), F.lit(False)) & ~F.coalesce(F.like(upper, F.col("padded_pattern")), F.lit(False)))


def test_patterns_match_every_label_of_their_group(spark):
    labels = ["ÜBER 12", "UBER 7 later notes", "  UBER 9", "ÜBÉR  3", "50%_OFF", "50%_OFF now", "a\\B", "Straße 1", "\tTAB", "CAFÉ", "CAFE", "", "  ", "x"]
    rows = spark.createDataFrame([(v, None) for v in [*labels, "CAFE", None]] + [("UBER 1", "known")], "raw_group string, policy string")
    groups = unmatched_label_groups(rows)
    found = {r.stem: r for r in groups.collect()}
    assert (found["UBER #"].n_labels, found["UBER #"].proposed_pattern, found["UBER #"].padded_pattern) == (4, "_B_R %%%", " %_B_R %%%")
    assert (found["CAFE"].n_labels, found["CAFE"].n_accounts, found["CAFE"].example_label, found["CAFE"].padded_pattern) == (2, 3, "CAFE", None)
    assert (found[""].n_labels, found[""].proposed_pattern, found[""].padded_pattern) == (2, None, None)
    assert sum(r.n_labels for r in found.values()) == len(labels)
    assert unmatched_by_own_pattern(rows.where("policy IS NULL AND raw_group IS NOT NULL").select("raw_group").distinct(), groups).collect() == []


def test_patterns_match_the_portfolio(spark, sf001):
    accounts = spark.read.parquet(f"{sf001}/card_accounts.parquet").where("raw_group IS NOT NULL").select("raw_group").distinct()
    groups = jobs.unmatched_label_grouping(spark, sf001)
    assert groups.where("n_accounts < n_labels OR n_labels < 1").isEmpty()
    assert unmatched_by_own_pattern(accounts, groups).isEmpty()
