"""Nested dashboard sections built from the marts, one row per outer key.

Each section is a distributed aggregation: cells are grouped per (outer key,
dimension), sorted inside the group, then gathered into a map per outer key.
A group holds one dimension's values for one key, bounded by the number of
distinct values of that dimension, never by the number of accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelab.functions.calendar import is_partial_calendar
from vintagelab.functions.measures import MACRO_MEASURES, STANDARD_MEASURES
from vintagelab.operators.breakdown import mirror_pairs

CELL_MEASURES = STANDARD_MEASURES
POLICY_KEY = ["segment", "policy", "cohort"]
CHANNEL_KEY = ["channel", "cohort", "segment"]


def _cell(value_cols: dict) -> F.Column:
    return F.struct(*[F.col(src).alias(dst) for dst, src in value_cols.items()],
                    *[F.col(m).alias(m) for m in CELL_MEASURES])


def nest_policy(policy_mart: DataFrame, as_of: dt.date, grace_day: int = 15) -> DataFrame:
    """Policy mart records with a flag for cohorts still incomplete on ``as_of``."""
    return policy_mart.select("*", is_partial_calendar(F.col("cohort"), as_of, grace_day).alias("is_partial"))


def nest_cells(mart: DataFrame, key, value_col: str = "channel") -> DataFrame:
    """Per key, the array of cells (value plus measures) sorted by value."""
    cells = mart.groupBy(*key).agg(F.sort_array(F.collect_list(_cell({"value": value_col}))).alias("cells"))
    return cells


def nest_dims(mart: DataFrame, key) -> DataFrame:
    """Per key, a map from dimension name to its cells sorted by value."""
    per_dim = mart.groupBy(*key, "dim_name").agg(
        F.sort_array(F.collect_list(_cell({"value": "dim_value"}))).alias("cells"))
    return per_dim.groupBy(*key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("dim_name", "cells")))).alias("dims"))


def nest_pairs(mart: DataFrame, key) -> DataFrame:
    """Per key, a map from ordered pair 'A||B' to its pair cells sorted by (value1, value2).

    Both orientations of every pair are present.
    """
    both = mirror_pairs(mart).withColumn("pair", F.concat_ws("||", "dim1_name", "dim2_name"))
    per_pair = both.groupBy(*key, "pair").agg(
        F.sort_array(F.collect_list(_cell({"value1": "dim1_value", "value2": "dim2_value"}))).alias("cells"))
    return per_pair.groupBy(*key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("pair", "cells")))).alias("pairs"))


def nest_macro(macro: DataFrame) -> DataFrame:
    """Per segment, a map from cohort to its portfolio measures."""
    measures = F.struct(*[F.col(m) for m in MACRO_MEASURES])
    return macro.groupBy("segment").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("cohort", measures)))).alias("cohorts"))


def nest_policy_dims(mart: DataFrame) -> DataFrame:
    return nest_dims(mart, POLICY_KEY)


def nest_policy_pairs(mart: DataFrame) -> DataFrame:
    return nest_pairs(mart, POLICY_KEY)


def nest_policy_channel(mart: DataFrame) -> DataFrame:
    return nest_cells(mart, POLICY_KEY, "channel")


def nest_channel_dims(mart: DataFrame) -> DataFrame:
    return nest_dims(mart, CHANNEL_KEY)


def nest_channel_pairs(mart: DataFrame) -> DataFrame:
    return nest_pairs(mart, CHANNEL_KEY)


def distinct_cohorts(policy_mart: DataFrame) -> DataFrame:
    """Distinct cohorts of the policy mart with their 1-based position in text order.

    The cohort list is tiny (one row per month) once made distinct, so the
    ranking window runs over a handful of rows.
    """
    c = policy_mart.select("cohort").distinct()
    return c.select("cohort", F.row_number().over(Window.orderBy("cohort")).cast("int").alias("ordinal"))
