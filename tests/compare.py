"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

import math

import duckdb

TABLES = ("card_accounts", "acquisition_touches", "policy_rules", "orders", "lineitem")


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import pandas as pd
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(pdf, columns, date_columns=()):
    out = []
    for rec in pdf[columns].itertuples(index=False):
        row = [_norm(x) for x in rec]
        for i, c in enumerate(columns):
            if c in date_columns and row[i] is not None and hasattr(row[i], "date"):
                row[i] = row[i].date()
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else str(v) if not isinstance(v, (int, float)) else v) for v in row)


def assert_same(spark_df, expected_pdf, rel=1e-9, abs_tol=1e-9):
    from pyspark.sql.types import DateType
    columns = spark_df.columns
    dates = {f.name for f in spark_df.schema.fields if isinstance(f.dataType, DateType)}
    got = rows_of(spark_df.toPandas(), columns, dates)
    exp = rows_of(expected_pdf, columns, dates)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for name, a, b in zip(columns, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{name}: {g} vs {e}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), f"{name}: {g} vs {e}"
            else:
                assert a == b, f"{name}: {g} vs {e}"
