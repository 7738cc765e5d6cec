"""Profiles of excess overdue debt against a plain search over the rows."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from vintagelab import jobs
from vintagelab.plans.risky_profiles import profile_cells, risky_profiles

ATTRIBUTES = ["segment", "channel", "rating", "tier"]
SCHEMA = ", ".join(f"{a} string" for a in ATTRIBUTES) + ", overdue30_mob3 decimal(18,2), debt_mob3 decimal(18,2)"


def plain_search(rows, most=10):
    rows = [r for r in rows if r[-1] is not None and r[-2] is not None]
    debt = sum(r[-1] for r in rows)
    ratio = Fraction(sum(r[-2] for r in rows)) / Fraction(debt) if debt else None
    out = []
    while len(out) < most and debt:
        best = None
        for size in (1, 2, 3):
            for chosen in combinations(range(len(ATTRIBUTES)), size):
                for values in {tuple(r[i] for i in chosen) for r in rows}:
                    held = [r for r in rows if tuple(r[i] for i in chosen) == values]
                    excess = Fraction(sum(r[-2] for r in held)) - ratio * Fraction(sum(r[-1] for r in held))
                    rank = (-excess, size, [(ATTRIBUTES[i], v) for i, v in zip(chosen, values)])
                    if excess > 0 and (best is None or rank < best[0]):
                        best = rank, held
        if best is None:
            break
        (excess, _, profile), held = best
        rows = [r for r in rows if r not in held]
        flat = [v for c in profile for v in c]
        owed = sum(r[-1] for r in held)
        out.append((len(out) + 1, *flat, *[None] * (6 - len(flat)), len(held), float(100 * Fraction(sum(r[-2] for r in held)) / Fraction(owed)) if owed else None, float(-excess)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_profiles_equal_a_plain_search(spark, seed):
    draw = random.Random(seed)
    rows = []
    for _ in range(120):
        debt = draw.choice([None, 0, 10, 20, 30])
        overdue = draw.choice([None, 0, 0, debt, 5])
        rows.append((draw.choice(["full", "micro"]), draw.choice(["web", "web ", "App"]), draw.choice("RS"), draw.choice(["T1", "T2", "N/D"]), *(None if v is None else Decimal(v) for v in (overdue, debt))))
    found = risky_profiles(profile_cells(spark.createDataFrame(rows, SCHEMA).repartition(3), ATTRIBUTES), ATTRIBUTES)
    assert [tuple(r) for r in found.collect()] == plain_search(rows)


@pytest.mark.parametrize("debts", [[], [None], [0, 0], [10, 10]])
def test_no_excess_gives_no_profiles(spark, debts):
    rows = [("full", "web", "R", "T1", Decimal(0), d if d is None else Decimal(d)) for d in debts]
    assert risky_profiles(profile_cells(spark.createDataFrame(rows, SCHEMA), ATTRIBUTES), ATTRIBUTES).collect() == []


def test_profiles_of_the_portfolio(spark, odd):
    found = jobs.risky_profiles(spark, odd).collect()
    assert [r.position for r in found] == list(range(1, len(found) + 1))
    excesses = [r.excess_overdue for r in found]
    assert excesses == sorted(excesses, reverse=True) and all(e > 0 for e in excesses)
