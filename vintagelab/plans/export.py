"""Dashboard export: the seven nested sections as UTF-8 JSON documents.

Each section row becomes one document keyed by its outer key joined with
'||'. Documents keep NULL fields, leave non-ASCII text unescaped and render
maps as objects. The export is written as a new committed version with one
folder per section, so a rerun replaces the previous export whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.operators import nest as N
from vintagelab.sources import store

JSON_OPTIONS = {"ignoreNullFields": "false"}

SECTION_KEYS = {
    "policy": N.POLICY_KEY,
    "policy_dims": N.POLICY_KEY,
    "policy_pairs": N.POLICY_KEY,
    "policy_channel": N.POLICY_KEY,
    "channel_dims": N.CHANNEL_KEY,
    "channel_pairs": N.CHANNEL_KEY,
    "macro": ["segment"],
}


def nested_sections(marts: dict[str, DataFrame], as_of: dt.date, grace_day: int = 15) -> dict[str, DataFrame]:
    return {
        "policy": N.nest_policy(marts["mart_policy"], as_of, grace_day),
        "policy_dims": N.nest_policy_dims(marts["mart_policy_dims"]),
        "policy_pairs": N.nest_policy_pairs(marts["mart_policy_pairs"]),
        "policy_channel": N.nest_policy_channel(marts["mart_policy_channel"]),
        "channel_dims": N.nest_channel_dims(marts["mart_channel_dims"]),
        "channel_pairs": N.nest_channel_pairs(marts["mart_channel_pairs"]),
        "macro": N.nest_macro(marts["mart_macro"]),
    }


def section_documents(sections: dict[str, DataFrame]) -> DataFrame:
    """(section, key, json, line) for every row of every section.

    ``json`` holds the row's non-key columns; ``line`` is the stored document
    ``{"key": ..., "value": {...}}``.
    """
    parts = []
    for name, df in sections.items():
        keys = SECTION_KEYS[name]
        value = F.struct(*[F.col(c) for c in df.columns if c not in keys])
        key = F.concat_ws("||", *[F.col(k) for k in keys])
        parts.append(df.select(
            F.lit(name).alias("section"),
            key.alias("key"),
            F.to_json(value, JSON_OPTIONS).alias("json"),
            F.to_json(F.struct(key.alias("key"), value.alias("value")), JSON_OPTIONS).alias("line"),
        ))
    return reduce(DataFrame.unionByName, parts)


def export_json(documents: DataFrame, root: str, version: str | None = None) -> str:
    """Write one folder of JSON lines per section; returns the committed folder."""
    lines = documents.select("section", F.col("line").alias("value"))
    version = version or store.new_version()
    path = f"{root.rstrip('/')}/dashboard_json/{version}"
    lines.write.mode("overwrite").option("encoding", "UTF-8").partitionBy("section").text(path)
    return path
