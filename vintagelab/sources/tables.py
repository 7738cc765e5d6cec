"""Source tables with declared schemas.

``read_source`` reads a Parquet table and checks it against the declared
schema before any job uses it: a missing column or a column of another type
fails at once, before anything is written. Only the declared columns are
returned, so Catalyst prunes everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CARD_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("converted_at", T.TimestampNTZType()),
    T.StructField("raw_group", T.StringType()),
    T.StructField("credit_limit", MONEY),
    *[T.StructField(f"spend_d{h}", MONEY) for h in (0, 3, 7, 14, 30)],
    T.StructField("instant_d0", MONEY),
    T.StructField("instant_d30", MONEY),
    T.StructField("debt_mob1", MONEY),
    T.StructField("overdue6_mob1", MONEY),
    T.StructField("debt_mob2", MONEY),
    T.StructField("overdue15_mob2", MONEY),
    T.StructField("debt_mob3", MONEY),
    T.StructField("overdue30_mob3", MONEY),
    T.StructField("bureau_band", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("app_active", T.StringType()),
    T.StructField("is_seller", T.StringType()),
    T.StructField("socio_tier", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

ACQUISITION_TOUCHES = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("acquired_on", T.DateType()),
    T.StructField("touched_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

POLICY_RULES = T.StructType([
    T.StructField("matcher_id", T.IntegerType()),
    T.StructField("rule_set", T.StringType()),
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("matcher", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

SCHEMAS = {
    "card_accounts": CARD_ACCOUNTS,
    "acquisition_touches": ACQUISITION_TOUCHES,
    "policy_rules": POLICY_RULES,
}


class SchemaMismatch(ValueError):
    """A source table does not carry its declared columns and types."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_source(spark: SparkSession, location: str, declared: T.StructType | None = None,
                name: str | None = None) -> DataFrame:
    """Read a Parquet source and enforce its declared schema."""
    df = spark.read.parquet(location)
    if declared is None:
        return df
    return check_schema(df, declared, name or location)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the three source tables from a folder holding ``<name>.parquet``."""
    return read_source(spark, table_path(source_dir, name), SCHEMAS[name], name)


def accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_named(spark, source_dir, "card_accounts")


def touches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_named(spark, source_dir, "acquisition_touches")


def rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_named(spark, source_dir, "policy_rules")
