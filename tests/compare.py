"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("card_member", "member_score", "score_updates", "postcodes", "card_transactions",
          "transaction_stream")


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and v.is_integer() and abs(v) < 2 ** 53:
        return int(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    def one(v):
        if v is None:
            return (2, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (0, round(float(v), 6), "")
        return (1, 0.0, str(v))
    return tuple(one(v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date" and field.name in expected.columns:
            expected[field.name] = pd.to_datetime(expected[field.name]).dt.date
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a = sorted(_rows(got, columns), key=_sort_key)
    b = sorted(_rows(expected, columns), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, va, vb in zip(columns, ra, rb):
            if isinstance(va, (float, int)) and isinstance(vb, (float, int)) \
                    and not isinstance(va, bool) and not isinstance(vb, bool):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), (c, ra, rb)
            else:
                assert va == vb, (c, ra, rb)
