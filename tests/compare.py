"""Result comparison helpers: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["nodes", "ways", "way_nodes", "relations", "relation_members", "deleted_entries", "changes",
          "catalog", "dictionary", "build_state", "search_requests"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows(seq) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=repr)


def duck(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return rows(con.execute(sql).fetchall())


def spark_rows(df) -> list:
    return rows(df.collect())
