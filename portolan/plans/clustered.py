"""The analytic table in files that questions about a port, a state or a date can mostly skip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators.clustering import files_to_read, write_clustered
from portolan.plans.analytic import enriched_arrivals
from portolan.sources.lake import scratch_path

CLUSTERED_BY = ["origin_airport_code", "stay_state", "arrival_date"]


def clustered_analytic_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the analytic table clustered by port, state and date, and tell which share of its files each value needs."""
    path = scratch_path(spark, "clustered")
    write_clustered(enriched_arrivals(spark, folder), path, CLUSTERED_BY)
    return files_to_read(spark.read.parquet(path), CLUSTERED_BY)
