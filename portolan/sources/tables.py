"""Reading the landed tables of one lake folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Spark prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARRIVALS = "arrivals"
AIRPORTS = "airports"
DEMOGRAPHICS = "demographics"
TEMPERATURES = "temperatures"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Arrivals, airports, demographics and temperatures of ``folder``."""
    return tuple(read_table(spark, folder, n) for n in (ARRIVALS, AIRPORTS, DEMOGRAPHICS, TEMPERATURES))
