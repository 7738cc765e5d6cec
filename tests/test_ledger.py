"""Debt and spend built from purchases and payments, against a plain simulation of every purchase."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vintagelab import jobs


def month_end(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    for last in (day.day, 30, 29, 28):
        try:
            return dt.date(year, month + 1, min(last, day.day))
        except ValueError:
            continue


def unpaid_by_purchase(bought, paid, start, end):
    """What is left of every purchase up to ``end`` once payments settled the oldest ones first."""
    money, out = sum(a for d, a in paid if start <= d <= end), []
    for day, amount in sorted(b for b in bought if b[0] <= end):
        settled = min(money, amount)
        money -= settled
        out.append((day, amount - settled))
    return out


def test_debt_months_equal_a_simulation(spark, tmp_path):
    draw = random.Random(4)
    start = dt.datetime(2024, 1, 25)
    orders, items = [], []
    for key in range(400):
        at = start + dt.timedelta(hours=draw.randrange(24 * 150))
        orders.append((key, draw.choice([*range(12), None]), draw.choice([None, -5.0, 0.0, *range(1, 90)]), draw.choice([None, at, at, at, at])))
        items += [(key, draw.choice([None, -1.0, *range(1, 60)]), draw.choice([None, at + dt.timedelta(days=draw.randrange(-10, 60))])) for _ in range(draw.randrange(4))]
    orders = [(k, c, None if a is None else float(a), d) for k, c, a, d in orders]
    items = [(k, None if a is None else float(a), d) for k, a, d in items]
    items += items[:20]
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz").write.parquet(f"{tmp_path}/orders.parquet")
    spark.createDataFrame(items, "l_orderkey long, l_extendedprice double, l_shipdate timestamp_ntz").write.parquet(f"{tmp_path}/lineitem.parquet")

    customer = {k: c for k, c, _, _ in orders}
    last_day = max(d.date() for _, c, _, d in orders if c is not None and d)
    expected = {}
    for c in {c for _, c, _, d in orders if c is not None and d}:
        first = min(d.date() for _, who, _, d in orders if who == c and d)
        bought = [(d.date(), a) for _, who, a, d in orders if who == c and d and (a or 0) > 0]
        paid = [(d.date(), a) for k, a, d in items if customer[k] == c and d and (a or 0) > 0]
        row = [first]
        for month, late in jobs.LATE_DAYS.items():
            end = month_end(first, month)
            left = unpaid_by_purchase(bought, paid, first, end)
            known = end <= last_day
            row += [sum(a for _, a in left) if known else None, sum(a for d, a in left if (end - d).days > late) if known else None]
        expected[c] = tuple(row)
    got = jobs.build_debt_months(spark, str(tmp_path))
    assert {r.customer_id: tuple(r)[1:] for r in got.collect()} == expected
    horizons = jobs.build_spend_horizons(spark, str(tmp_path))
    assert {r.customer_id: r.converted_on for r in horizons.collect()} == {c: row[0] for c, row in expected.items()}


def test_a_purchase_on_the_last_day_of_a_horizon_counts_whole(spark, tmp_path):
    day = dt.datetime(2024, 3, 1, 18)
    rows = [(1, 1, 10.0, day), (2, 1, 5.0, day + dt.timedelta(days=3, hours=5)), (3, 1, 1.0, day + dt.timedelta(days=4)), (4, 2, None, day + dt.timedelta(days=4))]
    spark.createDataFrame(rows, "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz").write.parquet(f"{tmp_path}/orders.parquet")
    got = {r.customer_id: (r.spend_d0, r.spend_d3, r.spend_d7) for r in jobs.build_spend_horizons(spark, str(tmp_path)).collect()}
    assert got == {1: (10.0, 15.0, None), 2: (0.0, None, None)}
