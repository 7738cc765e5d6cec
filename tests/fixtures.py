"""Small hand-built tables with known answers (all values are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from vintagelab.sources.tables import ACQUISITION_TOUCHES, CARD_ACCOUNTS, POLICY_RULES

RULES = [
    # matcher_id, rule_set, rule_order, label, matcher, pattern
    (1, "segment", 1, "micro", "equals", "STD-"),
    (2, "segment", 1, "micro", "like_upper", "%BUILD%"),
    (3, "policy", 1, "std", "equals", "STD-"),
    (4, "policy", 2, "priority_building", "like", "1-URGENT-BUILD%"),
    (5, "policy", 2, "priority_building", "like", "2-HIGH-BUILD%"),
    (6, "policy", 3, "nine_q", "word", "9Q"),
    (7, "policy", 4, "medium_household", "like", "3-MEDIUM-%HOLD%"),
    (8, "policy", 5, "unspecified", "like_upper", "4-NOT_SPECIFIED%"),
    (9, "policy", 6, "low", "like", "5-LOW%"),
]


def D(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def account(i, day, label, limit, s0, s30, i30, d3, o3, customer=None, loaded=None, **extra):
    row = {f.name: None for f in CARD_ACCOUNTS.fields}
    row.update(
        account_id=i, customer_id=customer or i, converted_at=dt.datetime.combine(day, dt.time(12, 0)),
        raw_group=label, credit_limit=D(limit), spend_d0=D(s0), spend_d30=D(s30), instant_d30=D(i30),
        debt_mob3=D(d3), overdue30_mob3=D(o3), loaded_at=loaded or dt.datetime.combine(day, dt.time(23, 0)),
    )
    row.update({k: D(v) if k.startswith(("spend", "instant", "debt", "overdue")) else v for k, v in extra.items()})
    return tuple(row[f.name] for f in CARD_ACCOUNTS.fields)


d = dt.date
ACCOUNTS = [
    account(1, d(2025, 4, 1), "STD-", 100, 80, 120, 60, 100, 10),
    account(2, d(2025, 4, 15), "STD-", 1000, 100, 200, None, 300, None),
    account(3, d(2025, 4, 30), "STD-", 500, None, None, None, None, None),
    account(4, d(2025, 4, 10), None, 50.10, 40.08, 40.08, 0, 0, 0),
    account(5, d(2025, 5, 2), "1-URGENT-BUILDING 9Q", 200, 0, 0, 0, 50, None),
    account(6, d(2025, 5, 3), "5-LOW-FURNITURE 19Q", 400, 25, 400, 100, 300, 100),
    account(7, d(2025, 3, 31), "STD-", 100, 50, 50, 0, 0, 0),
    account(8, d(2025, 4, 5), "STD-", 0, 50, 50, 0, 0, 0),
    account(9, d(2025, 4, 5), "STD-", None, 50, 50, 0, 0, 0),
]


def touch(n, customer, day, at, channel):
    return (f"{n:032x}", customer, day, at, channel, dt.datetime.combine(day, dt.time(23, 30)))


ts = dt.datetime
TOUCHES = [
    touch(1, 1, d(2025, 4, 1), ts(2025, 4, 1, 9), "email"),
    touch(2, 1, d(2025, 4, 1), ts(2025, 4, 1, 10), "push"),
    touch(3, 2, d(2025, 4, 15), ts(2025, 4, 15, 9), "email"),
    touch(4, 2, d(2025, 4, 15), ts(2025, 4, 15, 10), None),
    touch(5, 3, d(2025, 4, 29), ts(2025, 4, 29, 9), "web"),
    touch(6, 4, d(2025, 4, 10), ts(2025, 4, 10, 9), "web"),
    touch(7, 4, d(2025, 4, 10), ts(2025, 4, 10, 9), "app"),
    touch(8, 5, d(2025, 5, 2), None, "email"),
    touch(9, 5, d(2025, 5, 2), ts(2025, 5, 2, 8), "web"),
]


def frames(spark):
    return (
        spark.createDataFrame(ACCOUNTS, CARD_ACCOUNTS),
        spark.createDataFrame(TOUCHES, ACQUISITION_TOUCHES),
        spark.createDataFrame(RULES, POLICY_RULES),
    )


def write_tables(spark, folder):
    accounts, touches, rules = frames(spark)
    accounts.write.parquet(f"{folder}/card_accounts.parquet")
    touches.write.parquet(f"{folder}/acquisition_touches.parquet")
    rules.write.parquet(f"{folder}/policy_rules.parquet")
    return folder
