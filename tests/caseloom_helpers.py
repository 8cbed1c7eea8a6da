"""Small input tables, comparing Spark results with DuckDB, and where the sample tables are."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from caseloom.sources import schemas

TABLES = ("organizations", "organization_contracts", "referral_routes", "stage_types",
          "staff_users", "service_referrals", "timeline_stages", "visit_reports",
          "incident_reports", "incident_parties", "assessment_cases", "cansforms")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    """Collect with timestamps as UTC-naive datetimes, whatever the local zone."""
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql):
    got = normalized(spark_rows(df))
    res = con.execute(sql)
    want = normalized(res.fetchall())
    names = [d[0] for d in res.description]
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def frame(spark, table, rows):
    """A DataFrame with the declared raw schema of ``table``; unspecified columns are NULL."""
    schema = schemas.RAW_TABLES[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
