"""The customer profiles behind the portfolio's excess overdue debt.

A profile fixes the values of one to three attributes. Its excess is the overdue
debt beyond what its total debt would carry at the portfolio's overdue ratio. The
profile with the largest excess comes first and its rows are taken out, so that
each further profile explains what the ones before it don't.

Rows are reduced once to sums per combination of all attributes. Their number is
bounded by the attributes' values, so the search costs the same however many
accounts there are.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERDUE, DEBT = "overdue30_mob3", "debt_mob3"
MOST_CONDITIONS = 3


def profile_cells(rows: DataFrame, attributes: list[str]) -> DataFrame:
    """Number of rows, overdue debt and total debt, in cents, where both are known."""
    known = rows.where(F.col(OVERDUE).isNotNull() & F.col(DEBT).isNotNull())
    cents = [F.sum((F.col(c) * 100).cast("decimal(19,0)")).cast("decimal(19,0)").alias(name) for c, name in ((OVERDUE, "overdue"), (DEBT, "debt"))]
    return known.groupBy(*attributes).agg(F.count("*").alias("n"), *cents)


def profiles_of(attributes: list[str], most: int = MOST_CONDITIONS) -> Column:
    """All profiles that a row belongs to: arrays of (name, value), in attribute order."""
    condition = {a: F.struct(F.lit(a).alias("name"), F.col(a).alias("value")) for a in attributes}
    return F.array(*[F.array(*[condition[a] for a in chosen]) for size in range(1, most + 1) for chosen in combinations(attributes, size)])


def largest_excess(cells: DataFrame, attributes: list[str], overdue: int, debt: int):
    """The profile with the largest excess at the ratio ``overdue / debt``, or None if no excess is above 0.

    The excess is compared exactly, multiplied by ``debt``. Of equal ones, the
    profile with fewer conditions wins, then the one whose conditions sort first.
    """
    sums = [F.sum(c).cast("decimal(19,0)").alias(c) for c in ("overdue", "debt")]
    found = cells.select(F.explode(profiles_of(attributes)).alias("profile"), "n", "overdue", "debt").groupBy("profile").agg(F.sum("n").alias("n"), *sums)
    whole_overdue, whole_debt = (F.lit(str(v)).cast("decimal(19,0)") for v in (overdue, debt))
    excess = F.col("overdue") * whole_debt - F.col("debt") * whole_overdue
    return found.withColumn("excess", excess).where("excess > 0").orderBy(F.desc("excess"), F.size("profile"), "profile").first()


def risky_profiles(cells: DataFrame, attributes: list[str], most: int = 10) -> DataFrame:
    """Up to ``most`` profiles by excess overdue debt, each over the rows that earlier ones left.

    ``cells`` comes from :func:`profile_cells` and is read once per profile, so it
    should be stored. Attribute values must not be null.
    """
    overdue, debt = cells.agg(F.sum("overdue"), F.sum("debt")).first()
    taken: list[Column] = []
    rows = []
    while len(rows) < most and debt:
        top = largest_excess(reduce(DataFrame.where, [~t for t in taken], cells), attributes, int(overdue), int(debt))
        if top is None:
            break
        taken.append(reduce(Column.__and__, [F.col(c.name) == F.lit(c.value) for c in top.profile]))
        conditions = [v for c in top.profile for v in (c.name, c.value)] + [None] * 2 * (MOST_CONDITIONS - len(top.profile))
        ratio = float(Fraction(100 * int(top.overdue), int(top.debt))) if top.debt else None
        excess = float((int(top.overdue) - Fraction(int(overdue), int(debt)) * int(top.debt)) / 100)
        rows.append((len(rows) + 1, *conditions, top.n, ratio, excess))
    attrs = ", ".join(f"attr{k}_name string, attr{k}_value string" for k in range(1, MOST_CONDITIONS + 1))
    return cells.sparkSession.createDataFrame(rows, f"position int, {attrs}, n_accounts long, overdue30 double, excess_overdue double")
