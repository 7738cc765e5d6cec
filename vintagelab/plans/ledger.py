"""Columns of the card fact table built from raw purchases and payments.

A customer's conversion is the day of the first purchase. Amounts are first summed
per customer and day, before anything is shuffled, so a customer with very many
purchases is one row per day by the time its days come together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelab.spec import CohortSpec


def purchases(orders: DataFrame) -> DataFrame:
    """Orders read as purchases: customer_id, day and amount; rows without a customer or a day are left out."""
    rows = orders.select(F.col("o_custkey").alias("customer_id"), F.to_date("o_orderdate").alias("day"), F.col("o_totalprice").alias("amount"))
    return rows.where("customer_id IS NOT NULL AND day IS NOT NULL")


def payments(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order items read as payments by the order's customer: customer_id, day and amount."""
    paid = items.where("l_shipdate IS NOT NULL AND l_extendedprice > 0")
    paid = paid.groupBy(F.col("l_orderkey").alias("o_orderkey"), F.to_date("l_shipdate").alias("day")).agg(F.sum("l_extendedprice").alias("amount"))
    return paid.join(orders.select("o_orderkey", F.col("o_custkey").alias("customer_id")), "o_orderkey").where(
        "customer_id IS NOT NULL").select("customer_id", "day", "amount")


def until_known(end: Column, last_day: Column, value: Column) -> Column:
    """The value, or NULL while the ledger does not reach the end of its period."""
    return F.when(end <= last_day, value)


def spend_horizons(bought: DataFrame, spec: CohortSpec) -> DataFrame:
    """One row per customer: converted_on and the spend up to each horizon, both days included."""
    last_day = bought.agg(F.max("day")).scalar()
    daily = bought.groupBy("customer_id", "day").agg(F.sum("amount").alias("amount"))
    daily = daily.withColumn("converted_on", F.min("day").over(Window.partitionBy("customer_id")))
    spent = [F.sum(F.when(F.col("day") <= F.date_add("converted_on", n), F.col("amount"))).alias(f"spend_d{n}")
             for n in spec.spend_horizons]
    totals = daily.groupBy("customer_id", "converted_on").agg(*spent)
    return totals.select("customer_id", "converted_on", *[
        until_known(F.date_add("converted_on", n), last_day, F.coalesce(F.col(f"spend_d{n}"), F.lit(0.0))).alias(f"spend_d{n}")
        for n in spec.spend_horizons])


def debt_months(bought: DataFrame, paid: DataFrame, late_days: dict[int, int]) -> DataFrame:
    """One row per customer: what is unpaid at the end of each month on book, and the overdue part of it.

    ``late_days`` gives, per month, after how many days a purchase is overdue.
    Payments settle the oldest purchases first and an excess settles later ones.
    So what is unpaid of the purchases up to any day is their sum less all payments
    made by the month's end, and never below zero.
    """
    last_day = bought.agg(F.max("day")).scalar()
    spent = bought.groupBy("customer_id", "day").agg(F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("bought"))
    settled = paid.groupBy("customer_id", "day").agg(F.sum("amount").alias("paid"))
    nothing = F.lit(None).cast("double")
    ledger = spent.select("*", nothing.alias("paid"), F.col("day").alias("purchase_day")).unionByName(
        settled.select("*", nothing.alias("bought"), F.lit(None).cast("date").alias("purchase_day")))
    ledger = ledger.withColumn("converted_on", F.min("purchase_day").over(Window.partitionBy("customer_id")))
    # Customers who only paid have no conversion.
    ledger = ledger.where("day >= converted_on")

    def total(amount: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(amount))), F.lit(0.0))

    sums, columns = [], []
    for month, late in late_days.items():
        end, day = F.add_months("converted_on", month), F.col("day")
        debt, overdue = f"debt_mob{month}", f"overdue{late}_mob{month}"
        settled_by_then = total("paid", day <= end)
        sums += [F.greatest(total("bought", day <= end) - settled_by_then, F.lit(0.0)).alias(debt),
                 F.greatest(total("bought", day < F.date_sub(end, late)) - settled_by_then, F.lit(0.0)).alias(overdue)]
        columns += [until_known(end, last_day, F.col(c)).alias(c) for c in (debt, overdue)]
    return ledger.groupBy("customer_id", "converted_on").agg(*sums).select("customer_id", "converted_on", *columns)
