"""Credit-quality reports: forecasts, fair comparisons and drivers of overdue debt.

All of them need only sums of balances, so accounts are reduced to a few sums per
group in one scan, and the arithmetic runs on those groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OVERDUE = ("overdue6_mob1", "overdue15_mob2", "overdue30_mob3")
DEBT = ("debt_mob1", "debt_mob2", "debt_mob3")


def as_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole in doubles; NULL when the whole is zero."""
    return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))


def sum_where(column: str, condition: Column, name: str) -> Column:
    return F.sum(F.when(condition, F.col(column))).alias(name)


def _roll_sums(months: tuple[str, str, str], name: str) -> list[Column]:
    """Sums that a projection of one balance needs: by the last month known, and over pairs of known months."""
    first, second, third = months
    known = [F.col(m).isNotNull() for m in months]
    out = [sum_where(third, known[2], f"{name}_3"), sum_where(second, ~known[2], f"{name}_2"),
           sum_where(first, ~known[2] & ~known[1], f"{name}_1")]
    for k, (earlier, later) in enumerate(((first, second), (second, third))):
        both = known[k] & known[k + 1]
        out += [sum_where(later, both, f"{name}_to{k}"), sum_where(earlier, both, f"{name}_from{k}")]
    return out


def _projected(name: str) -> Column:
    """The balance at month 3: known ones, and earlier ones times the segment's roll rates."""
    segment = Window.partitionBy("segment")
    rate12, rate23 = (F.try_divide(F.sum(f"{name}_to{k}").over(segment).cast("double"), F.sum(f"{name}_from{k}").over(segment).cast("double"))
                      for k in (0, 1))
    terms = [F.col(f"{name}_3").cast("double"), F.col(f"{name}_2").cast("double") * rate23, F.col(f"{name}_1").cast("double") * rate12 * rate23]
    known = F.coalesce(*terms)
    return F.when(known.isNotNull(), sum((F.coalesce(t, F.lit(0.0)) for t in terms), F.lit(0.0)))


def roll_rate_forecast(rows: DataFrame) -> DataFrame:
    """Expected 30-day overdue ratio per cohort and segment, also where month 3 is not reached yet.

    A balance that is not known at month 3 is the latest earlier one times the rates
    at which such balances rolled forward in the whole segment. Rates multiply sums
    as well as single rows, so one scan suffices.
    """
    sums = rows.groupBy("cohort", "segment").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.count(OVERDUE[2]).alias("n_observed"),
        *_roll_sums(OVERDUE, "overdue"), *_roll_sums(DEBT, "debt"))
    projected = sums.select("cohort", "segment", "n_accounts", "n_observed", _projected("overdue").alias("overdue"), _projected("debt").alias("debt"))
    return projected.select("cohort", "segment", "n_accounts", "n_observed", as_pct(F.col("overdue"), F.col("debt")).alias("expected_overdue30"))


def balance_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows, overdue and debt per group, over the rows where both balances are known at month 3."""
    known = rows.where(F.col(OVERDUE[2]).isNotNull() & F.col(DEBT[2]).isNotNull())
    return known.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(OVERDUE[2]).alias("overdue"), F.sum(DEBT[2]).alias("debt"))


def mix_adjusted_policy_overdue(rows: DataFrame, strata=("bureau_band", "rating")) -> DataFrame:
    """Each policy's overdue ratio as it would be if all policies had the portfolio's customer mix.

    The ratios of a policy's strata are weighted by the strata's shares of all debt,
    over the strata in which the policy has debt (``covered_pct`` of it).
    """
    cells = balance_sums(rows, "policy", *strata)
    whole = balance_sums(rows).select("debt").scalar().cast("double")
    weighted = cells.withColumn("weight", F.sum("debt").over(Window.partitionBy(*strata)).cast("double"))
    ratio, covered = as_pct(F.col("overdue"), F.col("debt")), F.col("debt") > 0
    sums = weighted.groupBy("policy").agg(
        F.sum("n").alias("n_accounts"), F.sum("overdue").alias("overdue"), F.sum("debt").alias("debt"),
        F.sum(F.when(covered, F.col("weight"))).alias("covered"), F.sum(F.when(covered, F.col("weight") * ratio)).alias("weighted"))
    # Held back behind the sums, so that rows are not classified once more for the filter.
    named = sums.where(F.when(F.col("n_accounts") > 0, F.col("policy").isNotNull()))
    return named.select(
        "policy", "n_accounts", as_pct(F.col("overdue"), F.col("debt")).alias("raw_overdue30"),
        F.try_divide("weighted", "covered").alias("adjusted_overdue30"),
        F.try_divide(F.lit(100.0) * F.coalesce("covered", F.lit(0.0)), whole).alias("covered_pct"))


def overdue_change_drivers(rows: DataFrame) -> DataFrame:
    """What each policy adds to the change of a cohort's overdue ratio from the month before.

    The mix effect comes from the policy's share of the debt, the rate effect from its
    own ratio. Unclassified rows are a policy of their own (NULL).
    """
    cells = balance_sums(rows, "cohort", "policy").where("debt <> 0 OR overdue <> 0")
    this_month = F.struct("cohort", F.col("debt").alias("debt"), F.col("overdue").alias("overdue"), F.lit(None).cast("decimal(28,2)").alias("debt_before"), F.lit(None).cast("decimal(28,2)").alias("overdue_before"))
    next_cohort = F.date_format(F.add_months(F.to_date(F.concat("cohort", F.lit("-01"))), 1), "yyyy-MM")
    next_month = F.struct(next_cohort.alias("cohort"), F.lit(None).cast("decimal(28,2)").alias("debt"), F.lit(None).cast("decimal(28,2)").alias("overdue"), F.col("debt").alias("debt_before"), F.col("overdue").alias("overdue_before"))
    values = ["debt", "overdue", "debt_before", "overdue_before"]
    pairs = cells.select("policy", F.inline(F.array(this_month, next_month))).groupBy("cohort", "policy").agg(
        *[F.coalesce(F.sum(v), F.lit(0)).cast("double").alias(v) for v in values])
    cohort = Window.partitionBy("cohort")
    pairs = pairs.withColumns({f"all_{v}": F.sum(v).over(cohort) for v in values}).where("all_debt > 0 AND all_debt_before > 0")

    rate, rate_before = (F.when(F.col(f"debt{t}") > 0, as_pct(F.col(f"overdue{t}"), F.col(f"debt{t}"))) for t in ("", "_before"))
    share, share_before = (F.when(F.col(f"debt{t}") > 0, F.col(f"debt{t}") / F.col(f"all_debt{t}")).otherwise(0.0) for t in ("", "_before"))
    total, total_before = (as_pct(F.col(f"all_overdue{t}"), F.col(f"all_debt{t}")) for t in ("", "_before"))
    now, before = F.coalesce(rate, rate_before), F.coalesce(rate_before, rate)
    return pairs.where("debt > 0 OR debt_before > 0").select(
        "cohort", "policy",
        ((share - share_before) * ((now + before) / 2 - (total + total_before) / 2)).alias("mix_effect"),
        ((now - before) * (share + share_before) / 2).alias("rate_effect"), (total - total_before).alias("total_change"))


def limit_raise_effect(rows: DataFrame, raised: str, held: str) -> DataFrame:
    """What a raised limit changed, compared cohort by cohort with the accounts whose limit was held.

    ``rows`` has one row per account. Each outcome's difference is the mean over
    cohorts, weighted by their raised accounts, with a 95 % interval.
    """
    money = {c: F.col(c).cast("double") for c in ("credit_limit", "spend_d30", "debt_mob3")}
    outcomes = {**money, "util_d30": 100 * money["spend_d30"] / money["credit_limit"],
                "overdue30": F.when(F.col("overdue30_mob3") > 0, 100.0).when(F.col("overdue30_mob3").isNotNull(), 0.0)}
    values = F.array(*[F.struct(F.lit(name).alias("outcome"), value.alias("value")) for name, value in outcomes.items()])
    long = rows.where(F.col("policy").isin(raised, held)).select(
        "cohort", F.when(F.col("policy") == raised, "raise").otherwise("hold").alias("side"), F.inline(values)).where("value IS NOT NULL")
    stats = long.groupBy("outcome", "cohort").pivot("side", ["raise", "hold"]).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var"))
    both = stats.where("raise_n >= 2 AND hold_n >= 2")
    error = F.col("raise_var") / F.col("raise_n") + F.col("hold_var") / F.col("hold_n")
    sums = both.groupBy("outcome").agg(
        F.sum("hold_n").alias("n_hold"), F.sum("raise_n").alias("n_raise"),
        F.sum(F.col("raise_n") * (F.col("raise_mean") - F.col("hold_mean"))).alias("gain"),
        F.sum(F.col("raise_n").cast("double") ** 2 * error).alias("error"))
    every = rows.sparkSession.createDataFrame([(name,) for name in outcomes], "outcome string")
    difference, reach = F.col("gain") / F.col("n_raise"), 1.96 * F.sqrt("error") / F.col("n_raise")
    return every.join(sums, "outcome", "left").select(
        "outcome", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("n_hold", "n_raise")],
        difference.alias("difference"), (difference - reach).alias("ci_low"), (difference + reach).alias("ci_high"))
