"""Relational building blocks shared by the enrichment, the reports and the audits.

All of them are declarative DataFrame expressions; Catalyst pushes the
filters into the scans and plans each ``groupBy`` as a partial (map-side)
aggregate followed by one shuffle of the partial results.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# A lookup joined by broadcast is shipped whole to every executor.  Lookups
# are broadcast only after counting at most this many rows; beyond it the
# join is left to the planner (sort-merge with adaptive skew splitting).
BROADCAST_ROW_LIMIT = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the session's checkpoint folder, if one is set.

    Used for derived lookups that are both size-checked and joined: an
    eager checkpoint computes and writes them in one job, so their inputs
    are read once instead of once per use.  The checkpoint also cuts their
    lineage: a lost executor re-reads them rather than recomputing them.
    Without a checkpoint folder (``spark.checkpoint.dir``) ``df`` is
    returned as is.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join if it holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the lookup turns out to be large.  A lookup above the bound is
    returned unchanged and joined by shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL, or NaN for floating columns."""
    return df.dropna(how="any", subset=list(subset))


def year_bounds(year: int) -> tuple[_dt.date, _dt.date]:
    """First day of ``year`` and first day of the next year."""
    return _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keep rows whose date or timestamp ``column`` falls in calendar ``year``.

    Written as a half-open range over the bare column so that Parquet and
    CSV scans receive it as pushed filters.
    """
    low, high = year_bounds(year)
    c = F.col(column)
    return df.where((c >= F.lit(low)) & (c < F.lit(high)))


def filter_date_range(df: DataFrame, column: str, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """Keep rows whose date ``column`` lies between ``first`` and ``last``, both inclusive."""
    first = _dt.date.fromisoformat(first) if isinstance(first, str) else first
    last = _dt.date.fromisoformat(last) if isinstance(last, str) else last
    return df.where(F.col(column).between(F.lit(first), F.lit(last)))


def filter_codes(
    df: DataFrame,
    country_column: str = "origin_country",
    excluded_country: str = "United States",
    visa_column: str = "visa_code",
    visa: float | None = None,
) -> DataFrame:
    """Keep foreign rows, and with ``visa`` given only that visa code.

    Both tests are plain SQL comparisons, so a NULL country or visa code
    fails them.
    """
    cond = F.col(country_column) != F.lit(excluded_country)
    if visa is not None:
        cond = cond & (F.col(visa_column) == F.lit(float(visa)))
    return df.where(cond)


def group_count(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Count rows per key combination; NULL keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """One-row table counting the rows of ``df`` that satisfy ``predicate``."""
    return df.agg(F.count_if(predicate).alias(name))


def _tie_order(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, count_column: str, tie_keys: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest ``count_column``, ties broken by ``tie_keys``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``:
    each task keeps its own top ``k`` and only those reach the final merge.
    """
    return df.orderBy(F.col(count_column).desc(), *_tie_order(tie_keys)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    count_column: str,
    tie_keys: Sequence[str],
    k: int = 5,
    rank_name: str = "top_rank",
) -> DataFrame:
    """Within each group, number rows 1..k by descending count and keep those.

    Meant for aggregated input, whose groups are bounded by the number of
    distinct keys rather than by the raw row count.
    """
    w = Window.partitionBy(*group_keys).orderBy(F.col(count_column).desc(), *_tie_order(tie_keys))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def group_avg_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Plain mean of every numeric non-key column per key combination, named ``avg_<column>``.

    NULLs are skipped; a group with only NULLs gives NULL.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keys]
    return df.groupBy(*keys).agg(*[F.avg(F.col(f"`{c}`")).alias(f"avg_{c}") for c in numeric])


def union_all(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Append tables by column name after projecting each to ``columns``; duplicates stay.

    Tables may order their columns differently or carry extra ones.
    """
    if not tables:
        raise ValueError("no tables to append")
    projected = [t.select(*columns) for t in tables]
    return reduce(DataFrame.unionByName, projected)
