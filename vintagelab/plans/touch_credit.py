"""Credit for conversions shared among all channels that touched the customer before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelab.functions.calendar import cohort_month
from vintagelab.operators.attribution import attribute, latest_touch_per_day
from vintagelab.operators.prepare import eligible
from vintagelab.plans.touch_feed import dedupe_touch_events, filled_channel
from vintagelab.spec import CohortSpec


def period(day: Column, days: int) -> Column:
    """Number of the period of ``days`` days that a day falls into."""
    return F.floor(F.unix_date(day) / days)


def touch_shares(customer_days: DataFrame, touches: DataFrame, days: int) -> DataFrame:
    """What each channel contributed per cohort: ``parts`` of ``touches`` equal parts of a conversion.

    ``customer_days`` has (customer_id, day, cohort, n_rows). A window of ``days``
    days reaches into at most two periods of that length, so the interval join is an
    equi-join on customer and period. Both sides hold one row per customer and day
    (and channel) by then, so a customer with very many touches stays small.
    """
    windows = customer_days.withColumn("period", F.explode(F.array_distinct(F.array(
        period(F.date_sub("day", days - 1), days), period(F.col("day"), days)))))
    daily = touches.groupBy("customer_id", "acquired_on", "channel").agg(F.count(F.lit(1)).alias("n"))
    daily = daily.withColumn("period", period(F.col("acquired_on"), days))
    within = F.col("acquired_on").between(F.date_sub("day", days - 1), F.col("day"))
    matched = windows.join(daily, ["customer_id", "period"]).where(within)
    per_channel = matched.groupBy("customer_id", "day", "cohort", "n_rows", "channel").agg(F.sum("n").alias("n"))
    all_channels = F.sum("n").over(Window.partitionBy("customer_id", "day"))
    return (
        per_channel.withColumn("touches", all_channels)
        .groupBy("cohort", "channel", "touches").agg(F.sum(F.col("n_rows") * F.col("n")).alias("parts"))
    )


def multi_touch_attribution(accounts: DataFrame, touches: DataFrame, spec: CohortSpec, days: int = 30) -> DataFrame:
    """Per cohort and channel: shared credit over ``days`` days, beside the last-touch count.

    With n touches each gives 1/n of the conversion to its channel; a conversion
    without touches goes to the sentinel. Redelivered touches count once.
    """
    rows = eligible(accounts, spec).select(
        "customer_id", F.to_date("converted_at").alias("day"), cohort_month(F.col("converted_at")).alias("cohort"))
    customer_days = rows.groupBy("customer_id", "day", "cohort").agg(F.count(F.lit(1)).alias("n_rows"))
    events = dedupe_touch_events(touches).withColumn("channel", filled_channel(spec.channel_sentinel))
    events = events.where(F.col("acquired_on") >= F.lit(spec.start - dt.timedelta(days - 1)))
    shares = touch_shares(customer_days, events, days)

    # Conversions without a touch are all conversions less those whose parts were given out. The parts of
    # all channels together are whole conversions, so this difference is exact.
    untouched = F.struct(F.lit(spec.channel_sentinel).alias("channel"), (-F.col("parts")).alias("parts"), F.lit(True).alias("whole"))
    touched = F.struct("channel", "parts", F.lit(False).alias("whole"))
    given = shares.select("cohort", "touches", F.inline(F.array(touched, untouched)))
    everyone = customer_days.groupBy("cohort").agg(F.sum("n_rows").alias("parts")).select(
        "cohort", F.lit(1).cast("long").alias("touches"), F.lit(spec.channel_sentinel).alias("channel"), "parts",
        F.lit(True).alias("whole"))
    parts = given.unionByName(everyone).groupBy("cohort", "channel", "touches", "whole").agg(F.sum("parts").alias("parts"))
    credit = parts.groupBy("cohort", "channel").agg(
        (F.sum(F.when(F.col("whole"), F.expr("parts div touches")).otherwise(0))
         + F.sum(F.when(F.col("whole"), 0.0).otherwise(F.col("parts") / F.col("touches")))).alias("credit"))

    latest = latest_touch_per_day(touches, spec.channel_sentinel, since=spec.start)
    last = attribute(rows, latest, spec.channel_sentinel, day_col="day").groupBy("cohort", "channel").agg(
        F.count(F.lit(1)).alias("last_touch_accounts"))
    return credit.where("credit > 0").join(last, ["cohort", "channel"], "full_outer").select(
        "cohort", "channel", F.coalesce("credit", F.lit(0.0)).alias("credit"),
        F.coalesce("last_touch_accounts", F.lit(0).cast("long")).alias("last_touch_accounts"))


def lead_conversion_by_channel(touches: DataFrame, accounts: DataFrame, spec: CohortSpec, days: int = 30) -> DataFrame:
    """Per month and channel of the first contact: leads, and how many became customers within ``days`` days.

    A lead whose period ends after the last known conversion is still open and
    enters neither the rate nor the mean.
    """
    first = F.min(F.struct(
        "acquired_on", F.col("touched_at").isNull().alias("no_time"), "touched_at",
        filled_channel(spec.channel_sentinel).alias("channel"))).alias("first")
    leads = touches.groupBy("customer_id").agg(first).select(
        "customer_id", F.col("first.acquired_on").alias("since"), F.col("first.channel").alias("channel"))
    leads = leads.where(F.col("since") >= F.lit(spec.start))
    days_converted = accounts.select("customer_id", F.to_date("converted_at").alias("day")).distinct()
    last_day = accounts.agg(F.max(F.to_date("converted_at"))).scalar()
    in_time = leads.join(days_converted, "customer_id").where(
        F.col("day").between(F.col("since"), F.date_add("since", days))).groupBy("customer_id").agg(F.min("day").alias("day"))
    closed = F.coalesce(F.date_add("since", days) <= last_day, F.lit(False))
    after = F.when(closed, F.date_diff("day", "since"))
    judged = leads.join(in_time, "customer_id", "left").select(
        F.date_format("since", "yyyy-MM").alias("month"), "channel", closed.alias("closed"), after.alias("after"))
    counts = judged.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("n_leads"), F.count_if(~F.col("closed")).alias("n_open"),
        F.count("after").alias("n_converted"), F.avg("after").alias("mean_days"))
    rate = F.try_divide(F.lit(100.0) * F.col("n_converted"), F.col("n_leads") - F.col("n_open"))
    return counts.select("month", "channel", "n_leads", "n_open", "n_converted", rate.alias("conversion_pct"), "mean_days")
