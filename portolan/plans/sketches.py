"""Approximate heavy keys, in memory that does not grow with the data.

Used to spot skew before joins at scale: a port or state holding a large
share of the rows decides whether a join needs salting or a broadcast.
Bounds are deterministic; see ``portolan.operators.heavy_hitters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators.heavy_hitters import heavy_hitters
from portolan.plans.analytic import enriched_arrivals
from portolan.sources.tables import read_table

# Keys above SUPPORT of all rows are reported, estimates are within EPS of all rows.
SUPPORT = 0.01
EPS = 0.001


def approx_top_states(spark: SparkSession, folder: str) -> DataFrame:
    """Stay states holding more than 1% of the analytic rows, with estimated row counts."""
    return heavy_hitters(enriched_arrivals(spark, folder), "stay_state", "visits_estimate", SUPPORT, EPS)


def approx_top_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Port codes holding more than 1% of the raw arrival records, with estimated counts."""
    return heavy_hitters(read_table(spark, folder, "arrivals"), "i94port", "rows_estimate", SUPPORT, EPS)


def heavy_keys(df: DataFrame, key: str, support: float = SUPPORT, eps: float = EPS) -> DataFrame:
    """Heavy keys of any table, as ``(key, rows_estimate)``."""
    return heavy_hitters(df, key, "rows_estimate", support, eps)
