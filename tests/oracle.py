"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["users", "wallets", "occasions", "gifts", "payments", "sender_profiles", "webhook_deliveries",
          "request_log", "otp_log", "gateway_replies", "rendered_cards", "gift_requests", "profile_changes", "occasion_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, places))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return ("s", str(v))


def _key(t):
    return repr(t)


def spark_rows(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_matches(df, con, sql, columns=None, limit_report: int = 5):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:limit_report]
        missing = [r for r in want if r not in gs][:limit_report]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}")
