"""Runnable jobs: each reads the source tables from a folder and returns a DataFrame.

Every function takes ``(spark, source_dir)``; ``source_dir`` holds
``card_accounts.parquet``, ``acquisition_touches.parquet`` and
``policy_rules.parquet``. Jobs that store tables write under the shared folder
named by the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelab.context import Sources
from vintagelab.plans import marts as M
from vintagelab.operators import nest as N
from vintagelab.operators.attribution import latest_touch_per_day as _latest
from vintagelab.operators.breakdown import add_dimension, mirror_pairs
from vintagelab.operators.prepare import account_rows
from vintagelab.functions.rules import Rule
from vintagelab.plans import accounts as A
from vintagelab.plans import credit as CR
from vintagelab.plans import export as X
from vintagelab.plans import incremental as INC
from vintagelab.plans import label_groups as LG
from vintagelab.plans import ledger as LD
from vintagelab.plans import mart_table as MT
from vintagelab.plans import models as MD
from vintagelab.plans import page_data as PD
from vintagelab.plans import refresh as RF
from vintagelab.plans import reports as RP
from vintagelab.plans import risky_profiles as PR
from vintagelab.plans import rule_backtest as RB
from vintagelab.plans import touch_credit as TC
from vintagelab.plans import touch_feed as TF
from vintagelab.sources import ordered, publication, store
from vintagelab.spec import DEFAULT_SPEC, CohortSpec


def build_mart(spark: SparkSession, source_dir: str, name: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """A mart by name, computed from the source tables and not stored."""
    src = Sources(spark, source_dir, spec)
    grain = M.cell_grain([name], spec)
    rows = src.rows(with_channel="channel" in grain)
    cells = M.build_cells(rows, grain, M.MART_MEASURES[name], spec)
    return M.MART_BUILDERS[name](cells, spec)


def _stored_mart(spark: SparkSession, source_dir: str, name: str, spec: CohortSpec) -> DataFrame:
    """Replace the stored mart with a new version in reading order, and return that version."""
    mart = build_mart(spark, source_dir, name, spec)
    keys = [column for column, kind in mart.dtypes if kind == "string"]
    return spark.read.parquet(store.write_version(M.ordered(mart, keys), f"{store.workspace(spark)}/marts", name))


def mart_macro(spark: SparkSession, source_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Portfolio utilization curve, high-utilization rates and 30-day overdue per cohort and segment."""
    return _stored_mart(spark, source_dir, "mart_macro", spec)


def mart_policy(spark: SparkSession, source_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Utilization, high-utilization, instant share and overdue per cohort, segment and policy."""
    return _stored_mart(spark, source_dir, "mart_policy", spec)


def mart_policy_dims(spark: SparkSession, source_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Standard measures per segment and policy, by each customer dimension's values."""
    return _stored_mart(spark, source_dir, "mart_policy_dims", spec)


def mart_policy_pairs(spark: SparkSession, source_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Standard measures per segment and policy, by every pair of customer dimensions."""
    return _stored_mart(spark, source_dir, "mart_policy_pairs", spec)


def mart_policy_channel(spark: SparkSession, source_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Standard measures per segment, policy and same-day acquisition channel."""
    return _stored_mart(spark, source_dir, "mart_policy_channel", spec)


def mart_channel_dims(spark: SparkSession, source_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Standard measures per segment and channel by each dimension, all eligible accounts."""
    return _stored_mart(spark, source_dir, "mart_channel_dims", spec)


def mart_channel_pairs(spark: SparkSession, source_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Standard measures per segment and channel by every dimension pair, all eligible accounts."""
    return _stored_mart(spark, source_dir, "mart_channel_pairs", spec)


# ---------------------------------------------------------------- account level




# Day on which the dashboard is published, for the partial-cohort flag.
AS_OF = dt.date(2026, 5, 10)
# Cohorts an operator has declared partial by hand.
LISTED_PARTIAL = ("2026-04", "2026-05")


def eligible_accounts(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Conversions on or after the start day with a positive limit, with their cohort."""
    return A.eligible_accounts(Sources(spark, source_dir, spec).accounts, spec)


def account_segment(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Two-way segment of every account from its campaign label."""
    src = Sources(spark, source_dir, spec)
    return A.account_segment(src.accounts, src.labeler)


def account_policy(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """First matching policy rule of every account, with the rule's rank."""
    src = Sources(spark, source_dir, spec)
    return A.account_policy(src.accounts, src.labeler)


def filled_dimensions(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Customer dimensions of every account with missing values replaced by sentinels."""
    return A.account_filled_dimensions(Sources(spark, source_dir, spec).accounts, spec)


def account_utilization(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Per-account utilization at each spend horizon and the 80% flags."""
    return A.account_utilization(Sources(spark, source_dir, spec).accounts, spec)


def account_base(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Row-level projection feeding the marts, one row per eligible account."""
    src = Sources(spark, source_dir, spec)
    return A.account_base(src.accounts, src.labeler, spec)


def account_channel(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Channel of each account's newest same-day acquisition touch."""
    src = Sources(spark, source_dir, spec)
    return A.account_channel(src.accounts, src.touches, spec)


def account_dim_rows(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """One row per eligible account and customer dimension."""
    return A.account_dim_rows(Sources(spark, source_dir, spec).accounts, spec)


def account_dim_pair_rows(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """One row per eligible account and unordered pair of customer dimensions."""
    return A.account_dim_pair_rows(Sources(spark, source_dir, spec).accounts, spec)


def high_utilization_accounts(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Eligible accounts that used at least 80% of their limit on conversion day."""
    src = Sources(spark, source_dir, spec)
    return A.high_utilization_accounts(src.accounts, src.labeler, spec)


def repeat_conversion_customers(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Customers with more than one card, with their first and last cohorts."""
    return A.repeat_conversion_customers(Sources(spark, source_dir, spec).accounts)


def late_account_arrivals(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, late_days: int = 7):
    """How late card conversions reach the table, per cohort."""
    return A.late_account_arrivals(Sources(spark, source_dir, spec).accounts, late_days)


def dedupe_card_accounts(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Store card conversions with repeated deliveries removed; returns the stored table."""
    src = Sources(spark, source_dir, spec)
    root = f"{store.workspace(spark)}/tables"
    path = store.write_version(A.dedupe_accounts(src.accounts), root, "card_accounts_deduped")
    return spark.read.parquet(path)


def validate_card_accounts(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Sort accounts into usable ('ok') or quarantined with a reason; stores both parts."""
    src = Sources(spark, source_dir, spec)
    status = A.account_status(src.accounts, spec)
    root = f"{store.workspace(spark)}/tables"
    path = store.write_version(status, root, "card_accounts_status")
    stored = spark.read.parquet(path)
    store.write_version(stored.where(F.col("status") != "ok"), root, "card_accounts_quarantine")
    store.write_version(usable_card_accounts(spark, source_dir, spec), root, "card_accounts_usable")
    return stored


def usable_card_accounts(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """The conversions that pass validation, unchanged (repeats kept)."""
    src = Sources(spark, source_dir, spec)
    ok = A.account_status(src.accounts, spec).where(F.col("status") == "ok").select("account_id")
    return src.accounts.join(ok, "account_id", "left_semi")


# ---------------------------------------------------------------- touch feed

def latest_touch_per_day(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Newest acquisition touch per customer and day, ties to the smallest channel."""
    return _latest(Sources(spark, source_dir, spec).touches, spec.channel_sentinel)


def tied_latest_touches(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Customer-days whose newest touches tie in time but disagree on channel."""
    return TF.tied_latest_touches(Sources(spark, source_dir, spec).touches, spec.channel_sentinel)


def touch_quality_by_day(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Daily quality profile of the touch feed."""
    return TF.touch_quality_by_day(Sources(spark, source_dir, spec).touches, spec.channel_sentinel)


def dedupe_touch_events(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Store touches with each event once at its first ingestion; returns the stored table."""
    src = Sources(spark, source_dir, spec)
    root = f"{store.workspace(spark)}/tables"
    path = store.write_version(TF.dedupe_touch_events(src.touches), root, "acquisition_touches_deduped")
    return spark.read.parquet(path)


def validate_touches(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Per event: copies, missing time or channel, first ingestion; stores repeated events."""
    src = Sources(spark, source_dir, spec)
    root = f"{store.workspace(spark)}/tables"
    path = store.write_version(TF.event_report(src.touches), root, "touch_events_report")
    stored = spark.read.parquet(path)
    store.write_version(stored.where(F.col("copies") > 1), root, "touch_events_repeated")
    return stored


# ---------------------------------------------------------------- cohort reports

def unclassified_by_cohort(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Eligible conversions that no policy rule classifies, per cohort and segment."""
    return RP.unclassified_by_cohort(Sources(spark, source_dir, spec).rows())


def top_unmatched_labels(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, k: int = 10):
    """The most frequent unclassified campaign labels per cohort."""
    src = Sources(spark, source_dir, spec)
    rows = account_rows(src.accounts, src.labeler, spec, extra=[F.col("raw_group")])
    return RP.top_unmatched_labels(rows, k)


def rule_shadowing_audit(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Accounts whose label matches several policy rules, per winner and hidden rule."""
    src = Sources(spark, source_dir, spec)
    labels = A.one_per_account(src.accounts.select("account_id", "raw_group"))
    labels = labels.select("account_id", src.labeler.policy_matches().alias("matches"))
    return RP.rule_shadowing_audit(labels)


def policy_segment_span(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """How each policy's accounts split between the micro and full segments per cohort."""
    return RP.policy_segment_span(Sources(spark, source_dir, spec).rows())


def attribution_coverage_by_cohort(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Eligible conversions with a same-day touch and with a known channel, per cohort."""
    rows = Sources(spark, source_dir, spec).rows(with_channel=True, keep_match_flag=True)
    return RP.attribution_coverage_by_cohort(rows, spec.channel_sentinel)


def channel_mix_by_cohort(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Share of each cohort's eligible conversions by attributed channel."""
    return RP.channel_mix_by_cohort(Sources(spark, source_dir, spec).rows(with_channel=True))


def utilization_curve_long(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """The macro utilization curve in long form, one row per horizon."""
    return RP.utilization_curve_long(build_mart(spark, source_dir, "mart_macro", spec), spec)


def policy_utilization_curve_long(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """The policy mart's utilization curve in long form, one row per horizon."""
    return RP.policy_utilization_curve_long(build_mart(spark, source_dir, "mart_policy", spec), spec)


def channel_overdue_by_cohort(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """30-day and earlier overdue ratios per cohort and acquisition channel."""
    return RP.channel_overdue_by_cohort(Sources(spark, source_dir, spec).rows(with_channel=True), spec)


def cohort_mix_shift(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Month-over-month change in each policy's share of the cohort's eligible conversions."""
    return RP.cohort_mix_shift(Sources(spark, source_dir, spec).rows())


def cohort_size_trend(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Month-over-month change in eligible conversions per segment."""
    return RP.cohort_size_trend(Sources(spark, source_dir, spec).rows())


def policy_overdue_ranking(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, k: int = 3):
    """Top segment-policy groups by 30-day overdue ratio per cohort."""
    return RP.policy_overdue_ranking(build_mart(spark, source_dir, "mart_policy", spec), k)


def partial_cohorts_calendar(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, as_of: dt.date = AS_OF):
    """Cohorts still incomplete on ``as_of`` by the calendar rule."""
    return RP.partial_cohorts_calendar(Sources(spark, source_dir, spec).accounts, as_of, spec.partial_grace_day)


def partial_cohorts_listed(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, cohorts=LISTED_PARTIAL):
    """Cohorts flagged partial because they are named in a list."""
    return RP.partial_cohorts_listed(Sources(spark, source_dir, spec).accounts, cohorts)


def cohort_maturity(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Eligible accounts per cohort with each spend and debt horizon observed."""
    return RP.cohort_maturity(Sources(spark, source_dir, spec).rows())


def overdue_progression(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Share of accounts with any overdue balance at month on book 1, 2 and 3."""
    return RP.overdue_progression(Sources(spark, source_dir, spec).rows())


def dimension_value_catalog(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Every customer-dimension value among eligible conversions, with counts and cohort span."""
    return RP.dimension_value_catalog(Sources(spark, source_dir, spec).rows(), spec)


def dimension_cube(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Cohort measures for every combination of the five dimensions, rolled up."""
    return RP.dimension_cube(Sources(spark, source_dir, spec).rows(), spec)


def weekly_cohort_macro(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Portfolio measures per segment with weekly cohorts."""
    return RP.weekly_cohort_macro(Sources(spark, source_dir, spec).rows(), spec)


def approx_distinct_customers_by_cohort(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Approximate distinct customers per cohort and segment (HyperLogLog++)."""
    return RP.approx_distinct_customers(Sources(spark, source_dir, spec).rows())


def approx_utilization_quantiles(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Approximate median, p90 and p99 of 30-day utilization per cohort and segment."""
    return RP.approx_utilization_quantiles(Sources(spark, source_dir, spec).rows())


# ---------------------------------------------------------------- credit quality

def multi_touch_attribution(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, days: int = 30):
    """Conversions credited to all channels that touched the customer in the days before."""
    src = Sources(spark, source_dir, spec)
    return TC.multi_touch_attribution(src.accounts, src.touches, spec, days)


def lead_conversion_by_channel(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, days: int = 30):
    """How many first contacts of each channel and month become customers."""
    src = Sources(spark, source_dir, spec)
    return TC.lead_conversion_by_channel(src.touches, src.accounts, spec, days)


def roll_rate_forecast(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Expected 30-day overdue ratio per cohort and segment, projected where month 3 is not reached."""
    return CR.roll_rate_forecast(Sources(spark, source_dir, spec).rows())


def mix_adjusted_policy_overdue(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """The policies' 30-day overdue ratios on equal customer mix."""
    return CR.mix_adjusted_policy_overdue(Sources(spark, source_dir, spec).rows())


def overdue_change_drivers(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Month-over-month change of the overdue ratio, split into policy mix and policy performance."""
    return CR.overdue_change_drivers(Sources(spark, source_dir, spec).rows())


def limit_raise_effect(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC,
                       raised: str = "tier_group_raise", held: str = "tier_group_hold"):
    """What raised limits changed in spend, debt and overdue, against the group whose limits were held."""
    src = Sources(spark, source_dir, spec)
    rows = account_rows(src.accounts, src.labeler, spec, extra=[F.col("credit_limit")])
    needed = ["account_id", "cohort", "policy", "credit_limit", "spend_d30", "debt_mob3", "overdue30_mob3"]
    return CR.limit_raise_effect(A.one_per_account(rows.select(*needed)), raised, held)


def risky_profiles(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, most: int = 10):
    """The customer profiles that hold most of the excess overdue debt, each beyond the ones before it."""
    attributes = ["segment", "channel", *spec.dimension_names]
    cells = PR.profile_cells(Sources(spark, source_dir, spec).rows(with_channel=True), attributes)
    path = store.write_version(cells, f"{store.workspace(spark)}/tables", "profile_cells")
    return PR.risky_profiles(spark.read.parquet(path), attributes, most)


def rule_change_backtest(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, new_rules: list[Rule] | None = None,
                         new_label=RB.tidy_label):
    """Conversions that a rule change would move; by default, matching regardless of case and outer blanks."""
    src = Sources(spark, source_dir, spec)
    old = src.labeler.policy_rules
    return RB.rule_change_backtest(src.accounts, old, RB.ignoring_case(old) if new_rules is None else new_rules, new_label, spec)


# ---------------------------------------------------------------- fact table from a ledger

# After how many days a purchase is overdue at the end of each month on book.
LATE_DAYS = {1: 6, 2: 15, 3: 30}


def _replaced(spark, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the new version of a table, and return that version."""
    return spark.read.parquet(store.write_version(df, f"{store.workspace(spark)}/tables", name))


def build_spend_horizons(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Spend-horizon columns from raw purchases (``orders``), one row per customer."""
    bought = LD.purchases(spark.read.parquet(f"{source_dir}/orders.parquet"))
    return _replaced(spark, LD.spend_horizons(bought, spec), "spend_horizons")


def build_debt_months(spark, source_dir, late_days: dict[int, int] = LATE_DAYS):
    """Debt and overdue columns from raw purchases (``orders``) and payments (``lineitem``)."""
    orders = spark.read.parquet(f"{source_dir}/orders.parquet")
    paid = LD.payments(orders, spark.read.parquet(f"{source_dir}/lineitem.parquet"))
    return _replaced(spark, LD.debt_months(LD.purchases(orders), paid, late_days), "debt_months")


# ---------------------------------------------------------------- dashboard sections

def nest_policy(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, as_of: dt.date = AS_OF):
    """Policy section: policy mart rows with the partial-cohort flag."""
    return N.nest_policy(build_mart(spark, source_dir, "mart_policy", spec), as_of, spec.partial_grace_day)


def nest_policy_dims(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Dimension section: per segment, policy and cohort, dimension -> sorted cells."""
    return N.nest_policy_dims(build_mart(spark, source_dir, "mart_policy_dims", spec))


def nest_policy_pairs(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Cross section: per segment, policy and cohort, ordered pair -> sorted pair cells."""
    return N.nest_policy_pairs(build_mart(spark, source_dir, "mart_policy_pairs", spec))


def nest_policy_channel(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Channel section by policy: per segment, policy and cohort, sorted channel cells."""
    return N.nest_policy_channel(build_mart(spark, source_dir, "mart_policy_channel", spec))


def nest_channel_dims(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Channel-dimension section: per channel, cohort and segment, dimension -> sorted cells."""
    return N.nest_channel_dims(build_mart(spark, source_dir, "mart_channel_dims", spec))


def nest_channel_pairs(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Channel-cross section: per channel, cohort and segment, ordered pair -> pair cells."""
    return N.nest_channel_pairs(build_mart(spark, source_dir, "mart_channel_pairs", spec))


def nest_macro(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Macro section: per segment, cohort -> portfolio measures."""
    return N.nest_macro(build_mart(spark, source_dir, "mart_macro", spec))


def mirrored_policy_pairs(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Every policy pair cell in both orientations."""
    return mirror_pairs(build_mart(spark, source_dir, "mart_policy_pairs", spec))


def policy_dims_with_channel(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """The policy dimension breakdown with the acquisition channel as a sixth dimension."""
    src = Sources(spark, source_dir, spec)
    cells = M.build_cells(src.rows(with_channel=True),
                          M.cell_grain(["mart_policy_dims", "mart_policy_channel"], spec),
                          M.MART_MEASURES["mart_policy_dims"], spec)
    # Stored, so that both marts roll up the same cells without another scan.
    cells = spark.read.parquet(store.write_version(cells, f"{store.workspace(spark)}/tables", "policy_dims_cells"))
    dims = M.mart_policy_dims(cells, spec)
    channel = M.mart_policy_channel(cells, spec)
    return add_dimension(dims, channel, spec.channel_dimension, "channel")


def policy_cohort_list(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Sorted distinct cohorts of the policy mart for the cohort selector."""
    return N.distinct_cohorts(build_mart(spark, source_dir, "mart_policy", spec))


# ---------------------------------------------------------------- refresh and export

def refresh_marts(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Rebuild and store the seven marts; one summary row per mart."""
    src = Sources(spark, source_dir, spec)
    return RF.refresh_marts(src, f"{store.workspace(spark)}/marts")


def mart_consistency_checks(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Check the count laws tying the seven marts together."""
    src = Sources(spark, source_dir, spec)
    path = store.write_version(RF.all_cells(src), f"{store.workspace(spark)}/checks", "_cells")
    cells = spark.read.parquet(path)
    marts = {name: build(cells, spec) for name, build in M.MART_BUILDERS.items()}
    return RF.consistency_checks(marts, RF.unclassified_counts(src.rows()), spec)


def export_dashboard_json(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, as_of: dt.date = AS_OF):
    """Refresh the marts, then write the seven nested sections as JSON; returns (section, key, json)."""
    src = Sources(spark, source_dir, spec)
    ws = store.workspace(spark)
    RF.refresh_marts(src, f"{ws}/marts")
    marts = RF.read_marts(spark, f"{ws}/marts")
    docs = X.section_documents(X.nested_sections(marts, as_of, spec.partial_grace_day))
    docs = spark.read.parquet(store.write_version(docs, f"{ws}/tables", "dashboard_documents"))
    X.export_json(docs, f"{ws}/export")
    return docs.drop("line")


def dashboard_page_data(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, partial_cohorts=LISTED_PARTIAL,
                        names=PD.PAGE_NAMES, section_names=PD.SECTION_NAMES):
    """Write the dashboard page's data, one JSON folder per section; returns (section, key, position, json, n_accounts)."""
    ws = store.workspace(spark)
    documents = PD.page_documents(MT.built_marts(Sources(spark, source_dir, spec)), partial_cohorts, spec, names, section_names)
    path = f"{ws}/tables/page_documents/{store.new_version()}"
    ordered.write_in_order(documents, "section", PD.READING_ORDER, path)
    placed = ordered.with_positions(spark.read.parquet(path), "section")
    X.export_json(PD.exported_lines(placed), f"{ws}/page")
    return placed.select("section", "key", F.col("position").cast("int").alias("position"), "json", "n_accounts")


# ---------------------------------------------------------------- versions of the marts

# Moments as of which the marts are published, one after the other.
REFRESHES = (dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1))
# The older version's moment when two versions are compared.
COMPARED_WITH = dt.datetime(2026, 3, 1)


def marts_in_key_order(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Store the seven marts in key order and read them back with every row's position."""
    root = f"{store.workspace(spark)}/marts_in_order"
    live = publication.Publisher(spark, root, keep=1).publish(lambda path: MT.write_marts(Sources(spark, source_dir, spec), path), "latest")
    rows = ordered.with_positions(spark.read.parquet(live.path), "mart")
    return rows.select("mart", "position", *MT.KEYS, "n_accounts")


def publish_mart_versions(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, moments=REFRESHES, keep: int = 2):
    """Publish the marts as they were known at each moment, keeping the newest versions; returns what is left."""
    root = f"{store.workspace(spark)}/mart_versions/{store.new_version()}"
    publisher = publication.Publisher(spark, root, keep)
    for moment in moments:
        src = Sources(spark, source_dir, spec, known_at=moment)
        publisher.publish(lambda path: MT.write_marts(src, path), moment.date().isoformat())
    return MT.version_summary(spark, publication.versions(spark, root))


def mart_version_diff(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC, known_at: dt.datetime = COMPARED_WITH):
    """Every figure of the seven marts that changed since ``known_at``."""
    old, new = (MT.together(MT.built_marts(Sources(spark, source_dir, spec, known_at=at))) for at in (known_at, None))
    return MT.changed_figures(old, new)


# ---------------------------------------------------------------- incremental refresh

# Rows loaded up to this time make the first stored version in the
# incremental refresh job; later rows arrive in the second run.
INITIAL_WATERMARK = dt.datetime(2026, 3, 1)


def incremental_mart_refresh(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC,
                             initial_watermark: dt.datetime = INITIAL_WATERMARK):
    """Build the marts from rows loaded up to a watermark, then fold in the later rows
    cohort by cohort; returns the stored macro mart after the second run."""
    src = Sources(spark, source_dir, spec)
    root = f"{store.workspace(spark)}/incremental/{store.new_version()}"
    INC.initial_run(src.accounts, src.labeler, spec, root, initial_watermark)
    INC.incremental_run(src.accounts, src.labeler, spec, root)
    return INC.read_mart(spark, root, "mart_macro")


# ---------------------------------------------------------------- models

def overdue_risk_score(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Risk of 30-day overdue debt for every eligible account, learned from mature cohorts."""
    src = Sources(spark, source_dir, spec)
    return MD.overdue_risk_score(src.accounts, src.labeler, spec)


def utilization_d30_nowcast(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Predicted 30-day utilization for accounts whose day-30 spend is not yet observed."""
    return MD.utilization_d30_nowcast(Sources(spark, source_dir, spec).accounts, spec)


def utilization_curve_clusters(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Five usage-curve clusters of eligible accounts."""
    return MD.utilization_curve_clusters(Sources(spark, source_dir, spec).accounts, spec)


def unmatched_label_grouping(spark, source_dir, spec: CohortSpec = DEFAULT_SPEC):
    """Unclassified campaign labels grouped by stem, each group with a proposed rule pattern."""
    src = Sources(spark, source_dir, spec)
    rows = src.accounts.select("raw_group", src.labeler.policy().alias("policy"))
    return LG.unmatched_label_groups(rows)
