"""Job context: the three sources of one run, read once with their declared schemas."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelab.operators.attribution import attribute, latest_touch_per_day
from vintagelab.operators.prepare import Labeler, account_rows
from vintagelab.sources import tables
from vintagelab.spec import DEFAULT_SPEC, CohortSpec


class Sources:
    """Card conversions, acquisition touches and rules found in one folder.

    With ``known_at``, only the conversions and touches that had reached the tables by then.
    """

    def __init__(self, spark: SparkSession, source_dir: str, spec: CohortSpec = DEFAULT_SPEC,
                 known_at: dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.spec = spec
        self.known_at = known_at

    def _known(self, df: DataFrame, arrived: str) -> DataFrame:
        return df if self.known_at is None else df.where(F.col(arrived) <= F.lit(self.known_at).cast("timestamp_ntz"))

    @cached_property
    def accounts(self) -> DataFrame:
        return self._known(tables.accounts(self.spark, self.source_dir), "loaded_at")

    @cached_property
    def touches(self) -> DataFrame:
        return self._known(tables.touches(self.spark, self.source_dir), "ingested_at")

    @cached_property
    def rules(self) -> DataFrame:
        return tables.rules(self.spark, self.source_dir)

    @cached_property
    def labeler(self) -> Labeler:
        return Labeler(self.rules, self.spec)

    def latest_touches(self, since_start: bool = True) -> DataFrame:
        """Winning touch per customer and day; touches before the start day
        cannot match an eligible conversion, so they are dropped first."""
        since = self.spec.start if since_start else None
        return latest_touch_per_day(self.touches, self.spec.channel_sentinel, since=since)

    def rows(self, with_channel: bool = False, keep_match_flag: bool = False) -> DataFrame:
        """Eligible conversion rows (repeats kept), optionally with their channel."""
        rows = account_rows(self.accounts, self.labeler, self.spec)
        if with_channel:
            rows = attribute(rows, self.latest_touches(), self.spec.channel_sentinel,
                             keep_match_flag=keep_match_flag)
        return rows
