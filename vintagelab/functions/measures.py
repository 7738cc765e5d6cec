"""Cohort measures as mergeable partial states.

Every reported measure is algebraic: it is a function of a few sums that
combine by addition. Account rows are first reduced to these *states* at a
fine grain (the "cells"); any coarser breakdown is a sum of cells followed by
:func:`finalize`. One scan and one shuffle of the accounts can therefore feed
every mart, and fan-outs (one row per dimension, per pair, per grouping set)
run over cells instead of accounts.

Measures and their states:

* ``n_accounts``  rows; state ``n``.
* ``util_dN``     mean, over rows with a known spend_dN, of spend_dN / limit x 100,
                  rounded to 1 decimal; states ``util_dN__sum`` (decimal) and
                  ``util_dN__cnt``.
* ``high_dN``     percent of all rows with spend_dN x 100 >= limit x threshold
                  (exact decimal comparison, NULL spend is a miss), 1 decimal;
                  state ``high_dN__hits``.
* ``instant_dN``  100 x sum(instant_dN) / sum(spend_dN), 1 decimal.
* ``overdueX``    100 x sum(overdue balance) / sum(balance), 2 decimals.

Sums skip NULLs independently; an all-NULL sum or a zero denominator gives
NULL. Percentages of counts and money are rounded half away from zero with
exact decimal arithmetic, so they do not depend on summation order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagelab.spec import CohortSpec

# Measure lists of the reports.
POLICY_MEASURES = (
    "n_accounts", "util_d0", "util_d3", "util_d7", "util_d14", "util_d30",
    "high_d0", "high_d7", "high_d30", "instant_d0", "instant_d30",
    "overdue6", "overdue15", "overdue30",
)
STANDARD_MEASURES = (
    "n_accounts", "util_d0", "util_d7", "util_d30", "high_d0", "high_d30",
    "overdue6", "overdue15", "overdue30",
)
MACRO_MEASURES = (
    "n_accounts", "util_d0", "util_d3", "util_d7", "util_d14", "util_d30",
    "high_d0", "high_d7", "high_d30", "overdue30",
)
WEEKLY_MEASURES = (
    "n_accounts", "util_d0", "util_d7", "util_d30", "high_d0", "high_d30", "overdue30",
)
CUBE_MEASURES = ("n_accounts", "util_d30", "high_d30", "overdue30")

_HORIZON = re.compile(r"^(util|high|instant)_d(\d+)$")


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pct_rounded_sql(num: str, den: str, digits: int) -> str:
    """SQL text of ``round(100 * num / den, digits)``, half away from zero, exact.

    ``num`` and ``den`` are SQL expressions of integer or decimal type. NULL
    when either is NULL or ``den`` is zero. The quotient is an exact integer
    division (``div``), so no floating point is involved before the final value.
    Adding zero at the end turns a negative zero into a plain one.
    """
    scale = 10 ** digits
    a = f"abs(CAST({num} AS DECIMAL(38,4)))"
    b = f"abs(CAST({den} AS DECIMAL(38,4)))"
    whole = f"(({a} * {200 * scale} + {b}) div ({b} * 2))"
    sign = f"CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1.0D ELSE 1.0D END"
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL OR {den} = 0 THEN CAST(NULL AS DOUBLE) "
            f"ELSE {sign} * CAST({whole} AS DOUBLE) / {float(scale)}D + 0.0D END")


def pct_rounded(num: str, den: str, digits: int) -> Column:
    """Column form of :func:`pct_rounded_sql` over two named columns."""
    return F.expr(pct_rounded_sql(quote(num), quote(den), digits))


# Per-row utilization is kept as a decimal with 18 fractional digits: sums and
# means are then exact, and a mean that is exactly halfway (e.g. 102.95) rounds
# the right way instead of depending on binary floating point.
UTIL_TYPE = "decimal(38,18)"


def utilization(spend: Column, limit: Column) -> Column:
    """Per-row utilization in percent, spend / limit x 100 (decimal, not capped).

    NULL when spend is NULL or the limit is zero.
    """
    scaled = (spend * F.lit(100)).cast("decimal(20,2)")
    return F.try_divide(scaled, limit).cast(UTIL_TYPE)


def reaches(spend: Column, limit: Column, threshold_pct: int) -> Column:
    """1 when spend x 100 >= limit x threshold, compared exactly; NULL spend gives 0."""
    return F.when(spend * F.lit(100) >= limit * F.lit(threshold_pct), F.lit(1)).otherwise(F.lit(0))


def _overdue_columns(spec: CohortSpec, name: str) -> tuple[str, str]:
    for measure, overdue_col, debt_col in spec.overdue:
        if measure == name:
            return overdue_col, debt_col
    raise ValueError(f"unknown measure {name!r}")


def state_names(measures, spec: CohortSpec) -> list[str]:
    """Names of the state columns the given measures need."""
    names = ["n"]
    for m in measures:
        if m == "n_accounts":
            continue
        hm = _HORIZON.match(m)
        if hm and hm.group(1) == "util":
            names += [f"{m}__sum", f"{m}__cnt"]
        elif hm and hm.group(1) == "high":
            names.append(f"{m}__hits")
        else:
            if not hm:
                _overdue_columns(spec, m)
            names += [f"{m}__num", f"{m}__den"]
    return names


def row_states(measures, spec: CohortSpec) -> list[Column]:
    """Aggregate expressions that reduce account rows to states.

    Expects the row columns produced by :func:`vintagelab.operators.prepare.account_rows`:
    ``pct_dN`` (utilization), ``hit_dN`` (0/1) and the raw money columns.
    """
    out = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        if m == "n_accounts":
            continue
        hm = _HORIZON.match(m)
        if hm:
            kind, h = hm.group(1), hm.group(2)
            if kind == "util":
                out += [F.sum(f"pct_d{h}").alias(f"{m}__sum"), F.count(f"pct_d{h}").alias(f"{m}__cnt")]
            elif kind == "high":
                out.append(F.sum(f"hit_d{h}").cast("long").alias(f"{m}__hits"))
            else:
                out += [F.sum(f"instant_d{h}").alias(f"{m}__num"), F.sum(f"spend_d{h}").alias(f"{m}__den")]
        else:
            overdue_col, debt_col = _overdue_columns(spec, m)
            out += [F.sum(overdue_col).alias(f"{m}__num"), F.sum(debt_col).alias(f"{m}__den")]
    return out


def merge_states(measures, spec: CohortSpec) -> list[Column]:
    """Aggregate expressions that combine states of finer groups."""
    return [F.sum(s).alias(s) for s in state_names(measures, spec)]


def finalize_sql(measures, spec: CohortSpec) -> list[str]:
    """SQL expressions (with aliases) that turn state columns into measures."""
    out = []
    for m in measures:
        if m == "n_accounts":
            out.append("CAST(n AS BIGINT) AS n_accounts")
            continue
        hm = _HORIZON.match(m)
        kind = hm.group(1) if hm else "overdue"
        if kind == "util":
            s_, c = quote(f"{m}__sum"), quote(f"{m}__cnt")
            out.append(f"CASE WHEN {c} > 0 THEN CAST(round({s_} / CAST({c} AS DECIMAL(20,0)), 1) AS DOUBLE) "
                       f"END AS {m}")
        elif kind == "high":
            out.append(f"{pct_rounded_sql(quote(m + '__hits'), 'n', 1)} AS {m}")
        else:
            digits = 1 if kind == "instant" else 2
            out.append(f"{pct_rounded_sql(quote(m + '__num'), quote(m + '__den'), digits)} AS {m}")
    return out


def finalize(measures, spec: CohortSpec) -> list[Column]:
    """Turn state columns into the reported measure columns."""
    return [F.expr(e) for e in finalize_sql(measures, spec)]
