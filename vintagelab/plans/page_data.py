"""The data of the dashboard page: nested sections under the page's own field names, in reading order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagelab.functions.calendar import is_partial_listed
from vintagelab.operators import nest as N
from vintagelab.operators.breakdown import add_dimension
from vintagelab.plans.export import JSON_OPTIONS, SECTION_KEYS
from vintagelab.spec import CohortSpec

# The page's short names of columns and measures, and those that differ in one section.
PAGE_NAMES = {
    "segment": "s", "policy": "p", "cohort": "sf", "is_partial": "parcial", "value": "val", "n_accounts": "cl",
    "util_d0": "d0", "util_d3": "d3", "util_d7": "d7", "util_d14": "d14", "util_d30": "d30",
    "high_d0": "u0", "high_d7": "u7", "high_d30": "u30", "instant_d0": "pix0", "instant_d30": "pix30",
    "overdue6": "over6", "overdue15": "over15", "overdue30": "over30",
}
SECTION_NAMES = {
    "policy": {"overdue6": "o6", "overdue15": "o15"},
    "macro": {"high_d0": "u80d0", "high_d7": "u80d7", "high_d30": "u80d30"},
}


def renamed(kind: T.DataType, names: Mapping[str, str]) -> T.DataType:
    """The type with the fields of all nested structs renamed; casting to it changes only the names."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(names.get(f.name, f.name), renamed(f.dataType, names)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(renamed(kind.elementType, names))
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, renamed(kind.valueType, names))
    return kind


def as_list(cell: Column, fields: list[str]) -> Column:
    """A struct as a plain array of its values, whatever their types."""
    return F.array(*[cell[f].cast("variant") for f in fields])


def accounts_in(cells: Column) -> Column:
    return F.aggregate(cells, F.lit(0).cast("long"), lambda total, cell: total + cell["n_accounts"])


def page_sections(marts: dict[str, DataFrame], partial_cohorts, spec: CohortSpec) -> dict[str, tuple[DataFrame, Column, Column]]:
    """Per section: its rows, their content and the number of accounts in it."""
    policy = marts["mart_policy"].withColumn("is_partial", is_partial_listed(F.col("cohort"), partial_cohorts))
    with_channel = add_dimension(marts["mart_policy_dims"], marts["mart_policy_channel"], spec.channel_dimension, "channel")
    pair_fields = ["value1", "value2", *N.CELL_MEASURES]
    lists = F.transform_values("pairs", lambda _, cells: F.transform(cells, lambda cell: as_list(cell, pair_fields)))

    def all_cells(nested: str) -> Column:
        return accounts_in(F.flatten(F.map_values(nested)))

    dims, pairs, cells = (F.col("dims"), all_cells("dims")), (lists, all_cells("pairs")), (F.col("cells"), accounts_in(F.col("cells")))
    return {
        "policy": (policy, F.struct(*policy.columns), F.col("n_accounts")),
        "policy_dims": (N.nest_policy_dims(with_channel), *dims),
        "policy_pairs": (N.nest_policy_pairs(marts["mart_policy_pairs"]), *pairs),
        "policy_channel": (N.nest_policy_channel(marts["mart_policy_channel"]), *cells),
        "channel_dims": (N.nest_channel_dims(marts["mart_channel_dims"]), *dims),
        "channel_pairs": (N.nest_channel_pairs(marts["mart_channel_pairs"]), *pairs),
        "macro": (N.nest_macro(marts["mart_macro"]), F.col("cohorts"), accounts_in(F.map_values("cohorts"))),
    }


def page_documents(marts: dict[str, DataFrame], partial_cohorts, spec: CohortSpec,
                   names: Mapping[str, str] = PAGE_NAMES, section_names: Mapping[str, Mapping[str, str]] = SECTION_NAMES) -> DataFrame:
    """(section, key, json, n_accounts) and the columns that the page reads by: cohort, segment, and policy or channel."""
    parts = []
    for section, (rows, content, n_accounts) in page_sections(marts, partial_cohorts, spec).items():
        keys = SECTION_KEYS[section]
        kind = rows.select(content.alias("c")).schema["c"].dataType
        named = content.cast(renamed(kind, {**names, **section_names.get(section, {})}))
        order = [next((F.col(c) for c in choice if c in keys), F.lit(None).cast("string")).alias(f"by_{choice[0]}")
                 for choice in (("cohort",), ("segment",), ("policy", "channel"))]
        parts.append(rows.select(F.lit(section).alias("section"), F.concat_ws("||", *keys).alias("key"),
                                 F.to_json(named, JSON_OPTIONS).alias("json"), n_accounts.alias("n_accounts"), *order))
    return reduce(DataFrame.unionByName, parts)


READING_ORDER = ["by_cohort", "by_segment", "by_policy"]


def exported_lines(documents: DataFrame) -> DataFrame:
    """One JSON object per document; its content is inserted as it is."""
    head = F.to_json(F.struct("key", "position"))
    return documents.select("section", F.concat(F.substr(head, F.lit(1), F.length(head) - 1), F.lit(',"value":'), "json", F.lit("}")).alias("line"))
