"""Run a statement in DuckDB over the tables of a folder and compare results as multisets."""

from __future__ import annotations

import collections
import math

import duckdb


def duckdb_rows(folder: str, sql: str, tables=("arrivals", "airports", "demographics", "temperatures", "events", "pages")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def normalise(rows):
    def cell(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        return v

    return collections.Counter(tuple(cell(v) for v in r) for r in rows)
