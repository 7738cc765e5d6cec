"""The macro mart kept current as card conversions stream in.

Eligible rows are reduced to the mergeable measure states per (cohort,
segment) in the state store; there is no watermark, so a late row updates its
own (old) cohort whenever it arrives. Each micro-batch publishes the updated
cohorts with their finalized measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vintagelab.functions.measures import MACRO_MEASURES, finalize, row_states
from vintagelab.operators.prepare import Labeler, account_rows
from vintagelab.spec import CohortSpec

MACRO_KEYS = ["cohort", "segment"]


def macro_stream(accounts: DataFrame, labeler: Labeler, spec: CohortSpec) -> DataFrame:
    rows = account_rows(accounts, labeler, spec)
    states = rows.groupBy(*MACRO_KEYS).agg(*row_states(MACRO_MEASURES, spec))
    return states.select(*MACRO_KEYS, *finalize(MACRO_MEASURES, spec))
