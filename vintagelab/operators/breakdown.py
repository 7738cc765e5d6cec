"""Lateral breakdowns: one row per dimension, one row per dimension pair.

These are per-row expansions (``Expand`` / ``Generate`` in the physical plan),
never joins. Pairs are the ten unordered combinations of five dimensions,
oriented by a given order; mirroring emits the other orientation after
aggregation, where it is cheapest.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_dims(df: DataFrame, dims, name_col: str = "dim_name", value_col: str = "dim_value") -> DataFrame:
    """Each row becomes one row per dimension: (name, value) plus the other columns."""
    ids = [c for c in df.columns if c not in dims]
    return df.unpivot(ids, list(dims), name_col, value_col)


def dim_pairs(order) -> list[tuple[str, str]]:
    return list(combinations(order, 2))


def unpivot_pairs(df: DataFrame, order) -> DataFrame:
    """Each row becomes one row per unordered dimension pair, dim1 earlier in ``order``."""
    ids = [c for c in df.columns if c not in order]
    pairs = F.array(*[
        F.struct(
            F.lit(a).alias("dim1_name"), F.col(a).alias("dim1_value"),
            F.lit(b).alias("dim2_name"), F.col(b).alias("dim2_value"),
        )
        for a, b in dim_pairs(order)
    ])
    return df.select(*ids, F.inline(pairs))


PAIR_SWAP = {
    "dim1_name": "dim2_name", "dim1_value": "dim2_value",
    "dim2_name": "dim1_name", "dim2_value": "dim1_value",
}


def mirror_pairs(df: DataFrame) -> DataFrame:
    """Emit each pair row as (A, B) and (B, A); other columns unchanged.

    A union-all in a single pass: each row generates its two orientations.
    """
    others = [c for c in df.columns if c not in PAIR_SWAP]
    forward = F.struct(*[F.col(c).alias(c) for c in PAIR_SWAP])
    reverse = F.struct(*[F.col(PAIR_SWAP[c]).alias(c) for c in PAIR_SWAP])
    out = df.select(*others, F.inline(F.array(forward, reverse)))
    return out.select(*df.columns)


def add_dimension(dims_df: DataFrame, other: DataFrame, name: str, value_col: str) -> DataFrame:
    """Add another breakdown (e.g. channel) to a long dimension table as one more dimension.

    Rows of ``dims_df`` already named ``name`` are replaced; keys present only
    in ``other`` get rows too.
    """
    kept = dims_df.where(F.col("dim_name") != F.lit(name))
    extra = other.select(
        *[F.col(c) for c in other.columns if c != value_col],
        F.lit(name).alias("dim_name"),
        F.col(value_col).alias("dim_value"),
    )
    return kept.unionByName(extra.select(*dims_df.columns))
