"""The seven cohort marts, all derived from one table of partial states.

``build_cells`` reduces account rows to mergeable measure states at a fine
grain (cohort, segment, policy, channel and the five filled dimensions, or any
subset of these). Each mart is a roll-up of cells:

==================== ============================================= ============
mart                 keys                                          population
==================== ============================================= ============
mart_policy          cohort, segment, policy                       classified
mart_policy_dims     ... policy, dim_name, dim_value               classified
mart_policy_pairs    ... policy, dim1_name/value, dim2_name/value  classified
mart_policy_channel  ... policy, channel                           classified
mart_channel_dims    cohort, segment, channel, dim_name, dim_value all eligible
mart_channel_pairs   ... channel, dim1/dim2 name and value         all eligible
mart_macro           cohort, segment                               all eligible
==================== ============================================= ============

The dimension and pair fan-outs expand cells, not accounts: the number of
cells is bounded by the number of distinct key combinations, which at scale is
orders of magnitude below the number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.functions.measures import (
    MACRO_MEASURES, POLICY_MEASURES, STANDARD_MEASURES, finalize, merge_states, row_states,
    state_names,
)
from vintagelab.operators.breakdown import unpivot_dims, unpivot_pairs
from vintagelab.spec import CohortSpec

DIM_KEYS = ["dim_name", "dim_value"]
PAIR_KEYS = ["dim1_name", "dim1_value", "dim2_name", "dim2_value"]

MART_KEYS = {
    "mart_policy": ["cohort", "segment", "policy"],
    "mart_policy_dims": ["cohort", "segment", "policy", *DIM_KEYS],
    "mart_policy_pairs": ["cohort", "segment", "policy", *PAIR_KEYS],
    "mart_policy_channel": ["cohort", "segment", "policy", "channel"],
    "mart_channel_dims": ["cohort", "segment", "channel", *DIM_KEYS],
    "mart_channel_pairs": ["cohort", "segment", "channel", *PAIR_KEYS],
    "mart_macro": ["cohort", "segment"],
}

MART_MEASURES = {
    "mart_policy": POLICY_MEASURES,
    "mart_policy_dims": STANDARD_MEASURES,
    "mart_policy_pairs": STANDARD_MEASURES,
    "mart_policy_channel": STANDARD_MEASURES,
    "mart_channel_dims": STANDARD_MEASURES,
    "mart_channel_pairs": STANDARD_MEASURES,
    "mart_macro": MACRO_MEASURES,
}

MART_NAMES = tuple(MART_KEYS)


def build_cells(rows: DataFrame, grain, measures=POLICY_MEASURES, spec: CohortSpec | None = None) -> DataFrame:
    """Reduce account rows to measure states per ``grain`` (partial + final hash aggregation)."""
    spec = spec or CohortSpec()
    return rows.groupBy(*grain).agg(*row_states(measures, spec))


def rollup(cells: DataFrame, keys, measures, spec: CohortSpec) -> DataFrame:
    """Sum cell states up to ``keys`` and finalize the measures."""
    merged = cells.groupBy(*keys).agg(*merge_states(measures, spec))
    return merged.select(*keys, *finalize(measures, spec))


def _narrow(cells: DataFrame, cols, measures, spec: CohortSpec) -> DataFrame:
    return cells.select(*cols, *state_names(measures, spec))


def classified(cells: DataFrame) -> DataFrame:
    """Cells with a policy.

    The predicate is phrased over an aggregated column so that Catalyst keeps
    it above the cell aggregation: pushed down to the rows it would be
    rewritten into the whole rule expression and every row would be
    classified twice (once in the filter, once in the projection).
    """
    return cells.where(F.when(F.col("n") > 0, F.col("policy").isNotNull()))


def mart_policy(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    keys = MART_KEYS["mart_policy"]
    return rollup(classified(cells), keys, POLICY_MEASURES, spec)


def mart_macro(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    return rollup(cells, MART_KEYS["mart_macro"], MACRO_MEASURES, spec)


def mart_policy_channel(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    keys = MART_KEYS["mart_policy_channel"]
    return rollup(classified(cells), keys, STANDARD_MEASURES, spec)


def _dims_mart(cells: DataFrame, head, spec: CohortSpec) -> DataFrame:
    narrow = _narrow(cells, [*head, *spec.dimension_names], STANDARD_MEASURES, spec)
    long = unpivot_dims(narrow, spec.dimension_names)
    return rollup(long, [*head, *DIM_KEYS], STANDARD_MEASURES, spec)


def _pairs_mart(cells: DataFrame, head, order, spec: CohortSpec) -> DataFrame:
    narrow = _narrow(cells, [*head, *order], STANDARD_MEASURES, spec)
    long = unpivot_pairs(narrow, order)
    return rollup(long, [*head, *PAIR_KEYS], STANDARD_MEASURES, spec)


def mart_policy_dims(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    return _dims_mart(classified(cells), ["cohort", "segment", "policy"], spec)


def mart_policy_pairs(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    return _pairs_mart(classified(cells), ["cohort", "segment", "policy"],
                       spec.policy_pair_order, spec)


def mart_channel_dims(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    return _dims_mart(cells, ["cohort", "segment", "channel"], spec)


def mart_channel_pairs(cells: DataFrame, spec: CohortSpec) -> DataFrame:
    return _pairs_mart(cells, ["cohort", "segment", "channel"], spec.channel_pair_order, spec)


MART_BUILDERS = {
    "mart_policy": mart_policy,
    "mart_policy_dims": mart_policy_dims,
    "mart_policy_pairs": mart_policy_pairs,
    "mart_policy_channel": mart_policy_channel,
    "mart_channel_dims": mart_channel_dims,
    "mart_channel_pairs": mart_channel_pairs,
    "mart_macro": mart_macro,
}

# Finest grain each mart needs from the cells.
NEEDS_CHANNEL = {"mart_policy_channel", "mart_channel_dims", "mart_channel_pairs"}
NEEDS_POLICY = {"mart_policy", "mart_policy_dims", "mart_policy_pairs", "mart_policy_channel"}
NEEDS_DIMS = {"mart_policy_dims", "mart_policy_pairs", "mart_channel_dims", "mart_channel_pairs"}


def cell_grain(marts, spec: CohortSpec) -> list[str]:
    grain = ["cohort", "segment"]
    if any(m in NEEDS_POLICY for m in marts):
        grain.append("policy")
    if any(m in NEEDS_CHANNEL for m in marts):
        grain.append("channel")
    if any(m in NEEDS_DIMS for m in marts):
        grain += list(spec.dimension_names)
    return grain


def ordered(df: DataFrame, keys) -> DataFrame:
    """Presentation order of a mart: ascending by its keys."""
    return df.orderBy(*keys)
