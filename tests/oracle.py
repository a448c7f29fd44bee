"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "provider_registry", "location_snapshots", "location_feed", "dashboard_messages", "incident_log",
    "home_daily_reports", "care_plans", "activity_participation", "home_attributes",
    "compliance_audits", "risk_assessments", "rating_predictions",
)


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{os.environ.get('ORACLE_TIME_ZONE', 'UTC')}'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str):
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return "0"
        return f"{v:.9g}"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist")):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return str(v)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, tables_dir: str, sql: str, columns=None, max_show: int = 5):
    """Assert the Spark frame and the SQL return the same multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = run_sql(tables_dir, sql)
    cols = columns or s_cols
    assert set(cols) <= set(d_cols), f"SQL lacks columns {set(cols) - set(d_cols)}"
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    a = collections.Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    b = collections.Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:max_show]
        only_d = list((b - a).elements())[:max_show]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}\n"
            f"columns {cols}\nonly spark: {only_s}\nonly sql: {only_d}")
    return sum(a.values())
