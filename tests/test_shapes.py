"""Round trips, count laws, approximation bounds, model quality and plan shape."""

import json
import math

import pytest
from pyspark.sql import functions as F

from vintagelab import jobs
from vintagelab.context import Sources
from vintagelab.functions.measures import STANDARD_MEASURES
from vintagelab.plans import refresh
from vintagelab.sources import store
from vintagelab.sources.tables import SchemaMismatch, check_schema, CARD_ACCOUNTS
from vintagelab.spec import DEFAULT_SPEC

from tests.compare import assert_same


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nest_policy_dims_explodes_back_to_the_mart(spark, sf001):
    nested = jobs.nest_policy_dims(spark, sf001)
    flat = nested.select("segment", "policy", "cohort", F.explode("dims").alias("dim_name", "cells")) \
        .select("cohort", "segment", "policy", "dim_name", F.inline("cells")) \
        .withColumnRenamed("value", "dim_value")
    mart = jobs.mart_policy_dims(spark, sf001)
    assert _rows(flat.select(*mart.columns)) == _rows(mart)


def test_nest_pairs_carry_both_orientations(spark, sf001):
    nested = jobs.nest_policy_pairs(spark, sf001)
    flat = nested.select("segment", "policy", "cohort", F.explode("pairs").alias("pair", "cells"))
    cells = flat.select("segment", "policy", "cohort", "pair", F.inline("cells"))
    mart = jobs.mart_policy_pairs(spark, sf001)
    assert cells.count() == 2 * mart.count()
    forward = cells.where(F.split("pair", r"\|\|")[0] < F.split("pair", r"\|\|")[1]).count()
    assert forward == mart.count()
    sorted_ok = nested.select(F.forall(F.map_values("pairs"), lambda a: a == F.array_sort(a)).alias("ok"))
    assert sorted_ok.where(~F.col("ok")).count() == 0


def test_channel_sections_explode_back_to_their_marts(spark, sf001):
    by_policy = jobs.nest_policy_channel(spark, sf001).select("segment", "policy", "cohort", F.inline("cells"))
    mart = jobs.mart_policy_channel(spark, sf001)
    assert _rows(by_policy.withColumnRenamed("value", "channel").select(*mart.columns)) == _rows(mart)

    key = ["channel", "cohort", "segment"]
    dims = jobs.nest_channel_dims(spark, sf001).select(*key, F.explode("dims").alias("dim_name", "cells"))
    dims = dims.select(*key, "dim_name", F.inline("cells")).withColumnRenamed("value", "dim_value")
    mart = jobs.mart_channel_dims(spark, sf001)
    assert _rows(dims.select(*mart.columns)) == _rows(mart)

    pairs = jobs.nest_channel_pairs(spark, sf001).select(*key, F.explode("pairs").alias("pair", "cells"))
    pairs = pairs.select(*key, "pair", F.inline("cells")).withColumnsRenamed({"value1": "dim1_value", "value2": "dim2_value"})
    names = F.split("pair", r"\|\|")
    pairs = pairs.withColumns({"dim1_name": names[0], "dim2_name": names[1]})
    mart = jobs.mart_channel_pairs(spark, sf001)
    swapped = mart.toDF(*[c.translate(str.maketrans("12", "21")) if c.startswith("dim") else c for c in mart.columns])
    assert _rows(pairs.select(*mart.columns)) == _rows(mart.unionByName(swapped))


def test_mirrored_pairs_double_and_close_under_swap(spark, sf001):
    mirrored = jobs.mirrored_policy_pairs(spark, sf001)
    assert mirrored.count() == 2 * jobs.mart_policy_pairs(spark, sf001).count()
    swapped = mirrored.select(
        "cohort", "segment", "policy",
        F.col("dim2_name").alias("dim1_name"), F.col("dim2_value").alias("dim1_value"),
        F.col("dim1_name").alias("dim2_name"), F.col("dim1_value").alias("dim2_value"),
        *STANDARD_MEASURES)
    assert _rows(swapped) == _rows(mirrored)


def test_nest_macro_map_sizes(spark, sf001):
    nested = {r.segment: len(r.cohorts) for r in jobs.nest_macro(spark, sf001).collect()}
    counts = {r.segment: r["count"] for r in jobs.mart_macro(spark, sf001).groupBy("segment").count().collect()}
    assert nested == counts


def test_export_json_parses_back_to_the_sections(spark, sf001):
    docs = jobs.export_dashboard_json(spark, sf001)
    sections = {r.section: r["count"] for r in docs.groupBy("section").count().collect()}
    assert set(sections) == {"policy", "policy_dims", "policy_pairs", "policy_channel", "channel_dims",
                             "channel_pairs", "macro"}
    macro = {r.key: json.loads(r.json) for r in docs.where("section = 'macro'").collect()}
    expected = {r.segment: r.cohorts for r in jobs.nest_macro(spark, sf001).collect()}
    for seg, cohorts in expected.items():
        assert set(macro[seg]["cohorts"]) == set(cohorts)
        for cohort, measures in cohorts.items():
            for k, v in measures.asDict().items():
                got = macro[seg]["cohorts"][cohort][k]
                assert (got is None and v is None) or math.isclose(got, v)
    policy = docs.where("section = 'policy'").first()
    assert '"is_partial"' in policy.json and policy.key.count("||") == 2
    # NULL fields are kept as null
    assert docs.where("section = 'policy' AND json LIKE '%null%'").count() > 0
    written = store.latest_path(spark, f"{store.workspace(spark)}/export", "dashboard_json")
    lines = spark.read.text(written)
    assert lines.count() == docs.count()


def test_refresh_laws_and_rerun(spark, sf001):
    first = {r.mart: (r.n_rows, r.n_accounts_total) for r in jobs.refresh_marts(spark, sf001).collect()}
    policy = first["mart_policy"][1]
    macro = first["mart_macro"][1]
    assert first["mart_policy_dims"][1] == 5 * policy
    assert first["mart_policy_pairs"][1] == 10 * policy
    assert first["mart_policy_channel"][1] == policy
    assert first["mart_channel_dims"][1] == 5 * macro
    assert first["mart_channel_pairs"][1] == 10 * macro
    second = {r.mart: (r.n_rows, r.n_accounts_total) for r in jobs.refresh_marts(spark, sf001).collect()}
    assert first == second


def test_consistency_checks_hold(spark, sf001):
    checks = {r.check: (r.ok, r.n_keys) for r in jobs.mart_consistency_checks(spark, sf001).collect()}
    assert len(checks) == 6 and all(ok for ok, _ in checks.values())


@pytest.mark.parametrize(("mart", "law"), [("mart_policy_channel", "policy_channel_sum"), ("mart_channel_dims", "channel_dims_sum")])
def test_a_lost_mart_row_breaks_its_law_only(spark, sf0001, tmp_path, mart, law):
    src = Sources(spark, sf0001, DEFAULT_SPEC)
    refresh.refresh_marts(src, str(tmp_path))
    marts = refresh.read_marts(spark, str(tmp_path))
    lost = marts[mart].orderBy(*marts[mart].columns).limit(1)
    marts[mart] = marts[mart].exceptAll(lost)
    checks = refresh.consistency_checks(marts, refresh.unclassified_counts(src.rows()), DEFAULT_SPEC)
    assert [r.check for r in checks.collect() if not r.ok] == [law]


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    from vintagelab.plans import incremental as INC
    src = Sources(spark, sf001)
    root = f"{store.workspace(spark)}/incremental-test/{store.new_version()}"
    INC.initial_run(src.accounts, src.labeler, src.spec, root, jobs.INITIAL_WATERMARK)
    before = INC.read_mart(spark, root, "mart_policy")
    INC.incremental_run(src.accounts, src.labeler, src.spec, root)
    # A second run with nothing new keeps the marts.
    INC.incremental_run(src.accounts, src.labeler, src.spec, root)
    assert_same(INC.read_mart(spark, root, "mart_policy"), jobs.mart_policy(spark, sf001).toPandas())
    assert_same(INC.read_mart(spark, root, "mart_macro"), jobs.mart_macro(spark, sf001).toPandas())
    assert before.count() > 0


def test_declared_schema_is_enforced(spark, sf001):
    wrong = spark.read.parquet(f"{sf001}/card_accounts.parquet").withColumn("credit_limit", F.col("credit_limit").cast("double"))
    with pytest.raises(SchemaMismatch):
        check_schema(wrong, CARD_ACCOUNTS, "card_accounts")
    with pytest.raises(SchemaMismatch):
        check_schema(wrong.drop("loaded_at"), CARD_ACCOUNTS, "card_accounts")


def test_validation_writes_quarantine(spark, sf001):
    status = jobs.validate_card_accounts(spark, sf001)
    q = store.read_latest(spark, f"{store.workspace(spark)}/tables", "card_accounts_quarantine")
    assert q.count() == status.where("status <> 'ok'").count() > 0
    usable = jobs.usable_card_accounts(spark, sf001)
    assert usable.select("account_id").distinct().count() == status.where("status = 'ok'").count()


def test_approx_distinct_within_five_percent(spark, sf001):
    est = jobs.approx_distinct_customers_by_cohort(spark, sf001)
    exact = Sources(spark, sf001).rows().groupBy("cohort", "segment").agg(F.countDistinct("customer_id").alias("x"))
    j = est.join(exact, ["cohort", "segment"])
    assert j.count() == exact.count()
    assert j.where(F.abs(F.col("n_customers") - F.col("x")) > 0.05 * F.col("x")).count() == 0


def test_approx_quantiles_within_rank_bound(spark, sf001):
    q = jobs.approx_utilization_quantiles(spark, sf001).collect()
    vals = Sources(spark, sf001).rows().where(F.col("pct_d30").isNotNull()) \
        .select("cohort", "segment", F.col("pct_d30").cast("double").alias("u")).toPandas()
    for r in q:
        v = sorted(vals[(vals.cohort == r.cohort) & (vals.segment == r.segment)].u)
        n = len(v)
        assert n == r.n_values
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_risk_score_auc_on_holdout(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = jobs.overdue_risk_score(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/card_accounts.parquet").select("account_id", "overdue30_mob3").distinct()
    h = scores.where("in_holdout").join(labels, "account_id").select(
        "score", (F.col("overdue30_mob3") > 0).cast("double").alias("label"))
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(h) >= 0.55


def test_nowcast_beats_carrying_day_14_forward(spark, sf001):
    now = jobs.utilization_d30_nowcast(spark, sf001)
    util = jobs.account_utilization(spark, sf001).select("account_id", "util_d14")
    h = now.where("in_holdout").join(util, "account_id").agg(
        F.avg(F.abs(F.col("predicted_util_d30") - F.col("observed_util_d30"))).alias("model"),
        F.avg(F.abs(F.col("util_d14") - F.col("observed_util_d30"))).alias("carry")).first()
    assert h.model <= 0.9 * h.carry


def test_clusters_are_converged_and_ordered(spark, sf001):
    clusters = jobs.utilization_curve_clusters(spark, sf001)
    util = jobs.account_utilization(spark, sf001)
    curve = [f"util_d{h}" for h in (0, 3, 7, 14, 30)]
    pdf = clusters.join(util, "account_id").toPandas()
    cents = pdf.groupby("cluster")[curve].mean()
    assert sorted(cents.index) == [0, 1, 2, 3, 4]
    assert list(cents["util_d30"]) == sorted(cents["util_d30"])
    import numpy as np
    x = pdf[curve].to_numpy()
    d = ((x[:, None, :] - cents.to_numpy()[None, :, :]) ** 2).sum(axis=2) ** 0.5
    own = d[np.arange(len(pdf)), pdf["cluster"].to_numpy()]
    assert (own <= d.min(axis=1) * (1 + 1e-6) + 1e-9).all()


def _plan(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_marts_plan_pushes_filters_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(jobs.build_mart(spark, sf001, "mart_channel_pairs"))
    assert "GreaterThanOrEqual(converted_at,2025-04-01T00:00)" in plan
    assert "GreaterThan(credit_limit,0.00)" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_refresh_scans_accounts_once(spark, sf001):
    from vintagelab.plans import refresh as RF
    plan = _plan(RF.all_cells(Sources(spark, sf001)))
    import re
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 2
    assert "GreaterThanOrEqual(acquired_on,2025-04-01)" in plan


def test_newest_touch_combines_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.latest_touch_per_day(spark, sf001))
    assert "partial_min(struct(" in plan
    assert "Window" not in plan


def test_top_labels_limit_before_the_shuffle(spark, sf001):
    import re
    plan = _plan(jobs.top_unmatched_labels(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"WindowGroupLimit", tree)) == 2
    assert "partial_count" in plan or "HashAggregate" in plan
