"""Hand-computed cases: filters, rules, measures, rounding, attribution and partial cohorts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from vintagelab import jobs
from vintagelab.context import Sources
from vintagelab.functions.calendar import partial_cohorts
from vintagelab.functions.rules import classify, rules_from_rows, word_regex
from vintagelab.plans import models
from vintagelab.sources import store
from vintagelab.spec import DEFAULT_SPEC

from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def tiny(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="tiny-"))


def by_key(df, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r.asDict() for r in df.collect()}
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_filters_keep_inclusive_start_and_positive_limits(spark, tiny):
    ids = {r.account_id for r in jobs.eligible_accounts(spark, tiny).collect()}
    assert ids == {1, 2, 3, 4, 5, 6}


def test_policy_rules_first_match_and_word_boundary(spark, tiny):
    got = by_key(jobs.account_policy(spark, tiny), "account_id")
    assert got[1]["policy"] == "std" and got[1]["rule_order"] == 1
    assert got[4]["policy"] is None and got[4]["rule_order"] is None
    assert got[5]["policy"] == "priority_building"  # rule 2 outranks the 9Q word rule
    assert got[6]["policy"] == "low"  # 19Q is not the word 9Q


def test_segment_null_label_is_full(spark, tiny):
    got = by_key(jobs.account_segment(spark, tiny), "account_id")
    assert got[4]["segment"] == "full" and got[5]["segment"] == "micro" and got[6]["segment"] == "full"


def test_macro_measures(spark, tiny):
    got = by_key(jobs.mart_macro(spark, tiny), "cohort", "segment")
    assert set(got) == {("2025-04", "full"), ("2025-04", "micro"), ("2025-05", "full"), ("2025-05", "micro")}
    full04 = got[("2025-04", "full")]
    assert (full04["n_accounts"], full04["util_d0"], full04["util_d30"], full04["high_d0"], full04["high_d30"]) == (
        1, 80.0, 80.0, 100.0, 100.0)
    assert full04["overdue30"] is None  # zero debt
    micro04 = got[("2025-04", "micro")]
    assert (micro04["n_accounts"], micro04["util_d0"], micro04["util_d30"], micro04["high_d0"], micro04["overdue30"]) == (
        3, 45.0, 70.0, 33.3, 2.5)
    full05 = got[("2025-05", "full")]
    assert (full05["util_d0"], full05["util_d30"], full05["high_d30"], full05["overdue30"]) == (6.3, 100.0, 100.0, 33.33)
    micro05 = got[("2025-05", "micro")]
    assert (micro05["util_d0"], micro05["overdue30"]) == (0.0, None)


def test_policy_mart_drops_unclassified_and_instant_share(spark, tiny):
    got = by_key(jobs.mart_policy(spark, tiny), "cohort", "segment", "policy")
    assert set(got) == {("2025-04", "micro", "std"), ("2025-05", "full", "low"), ("2025-05", "micro", "priority_building")}
    assert got[("2025-04", "micro", "std")]["instant_d30"] == 18.8  # 60 / 320 = 18.75, half away from zero
    assert got[("2025-05", "full", "low")]["instant_d30"] == 25.0
    assert got[("2025-05", "micro", "priority_building")]["instant_d30"] is None  # zero denominator


def test_channel_attribution(spark, tiny):
    got = {r.account_id: r.channel for r in jobs.account_channel(spark, tiny).collect()}
    assert got[1] == "push"  # newest wins
    assert got[2] == "N/D"  # newest has a NULL channel
    assert got[3] == "N/D"  # touch on another day
    assert got[4] == "app"  # equal times: smallest channel
    assert got[5] == "web"  # NULL time ranks last
    assert got[6] == "N/D"  # no touch
    assert len(got) == 9


def test_exact_eighty_percent_counts_as_high(spark, tiny):
    got = by_key(jobs.account_utilization(spark, tiny), "account_id")
    assert got[4]["high_d0"] == 1 and got[4]["util_d0"] == pytest.approx(80.0)
    assert got[3]["high_d0"] == 0 and got[3]["util_d0"] is None


def test_partial_cohort_calendar_boundaries():
    assert sorted(partial_cohorts(dt.date(2025, 5, 14))) == ["2025-04", "2025-05"]
    assert partial_cohorts(dt.date(2025, 5, 15)) == ["2025-05"]
    assert sorted(partial_cohorts(dt.date(2026, 1, 1))) == ["2025-12", "2026-01"]


def test_word_regex_is_ascii_bounded(spark):
    df = spark.createDataFrame([("CORE-Ó7B",), ("CORE-17B MERCHANTS",), ("CORE-7BX",), ("x 7B",), ("7B",)], "s string")
    got = {r.s: r.m for r in df.select("s", F.col("s").rlike(word_regex("7B")).alias("m")).collect()}
    assert got == {"CORE-Ó7B": True, "CORE-17B MERCHANTS": False, "CORE-7BX": False, "x 7B": True, "7B": True}


def test_rule_examples_on_the_real_rule_table(spark, sf0001):
    from vintagelab.operators.prepare import Labeler
    from vintagelab.sources import tables
    labeler = Labeler(tables.rules(spark, sf0001), jobs.DEFAULT_SPEC)
    df = spark.createDataFrame([("CORE-MINI CORE 7B",), ("CORE-17B MERCHANTS",), ("CORE-",), (None,)], "raw_group string")
    got = {r.raw_group: (r.p, r.o, r.s) for r in df.select(
        "raw_group", labeler.policy().alias("p"), labeler.policy_order().alias("o"), labeler.segment().alias("s")).collect()}
    assert got["CORE-MINI CORE 7B"][1] == 3
    assert got["CORE-17B MERCHANTS"][0] is None
    assert got["CORE-"] == ("core", 1, "micro")
    assert got[None] == (None, None, "full")


def test_rule_order_uses_rank_not_table_order(spark):
    fields = ("rule_set", "rule_order", "label", "matcher", "pattern", "matcher_id")
    rows = [dict(zip(fields, r)) for r in [
        ("policy", 10, "last", "like", "%", 1), ("policy", 2, "second", "like", "x%", 3),
        ("other", 1, "elsewhere", "like", "%", 5), ("policy", 1, "first", "equals", "xy", 2)]]
    labels = spark.createDataFrame([("xy",), ("xz",), ("z",)], "label string")
    for shuffled in (rows, rows[::-1], rows[2:] + rows[:2]):
        found = labels.select("label", classify("label", rules_from_rows(shuffled, "policy")))
        assert dict(map(tuple, found.collect())) == {"xy": "first", "xz": "second", "z": "last"}


def test_a_second_run_replaces_the_stored_mart(spark, sf0001):
    root = f"{store.workspace(spark)}/marts"
    first = jobs.mart_macro(spark, sf0001)
    before = store.latest_path(spark, root, "mart_macro")
    second = jobs.mart_macro(spark, sf0001)
    assert store.latest_path(spark, root, "mart_macro") != before
    stored = store.read_latest(spark, root, "mart_macro")
    assert sorted(stored.collect()) == sorted(second.collect()) == sorted(first.collect())


def test_clusters_converge_from_a_low_iteration_limit(spark, sf0001):
    src = Sources(spark, sf0001, DEFAULT_SPEC)
    low = models.utilization_curve_clusters(src.accounts, DEFAULT_SPEC, iterations=2)
    high = models.utilization_curve_clusters(src.accounts, DEFAULT_SPEC)
    assert sorted(low.collect()) == sorted(high.collect())


def test_usable_accounts_are_stored(spark, sf0001):
    status = jobs.validate_card_accounts(spark, sf0001)
    usable = store.read_latest(spark, f"{store.workspace(spark)}/tables", "card_accounts_usable")
    assert {r.account_id for r in usable.collect()} == {r.account_id for r in status.where("status = 'ok'").collect()}
