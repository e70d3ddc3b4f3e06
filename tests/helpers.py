"""Helpers for comparing Spark results with DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("card_events", "customer_profiles", "customer_updates", "merchants", "fraud_alerts",
          "chargebacks", "account_balances", "risk_scores", "loan_payments", "reward_events",
          "assistant_requests", "job_runs", "documents", "benchmark")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df):
    return rows([r.asDict(recursive=True) for r in df.collect()], df.columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return rows([dict(zip(names, r)) for r in res.fetchall()], columns)
