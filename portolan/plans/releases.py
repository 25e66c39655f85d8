"""The analytic table published in releases that readers see only once they have passed their audit."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.operators.enrich import enrich_with
from portolan.operators.quality import check_not_null
from portolan.plans.analytic import enriched_with_received_at_sql
from portolan.plans.publish import REQUIRED_COLUMNS
from portolan.sources.lake import scratch_path
from portolan.sources.tables import read_inputs
from portolan.sources.versions import commit_version, version_path, versions, write_version
from portolan.streaming.enrich_stream import prepared_lookups


def half_years(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every 30 June and 31 December from ``first`` on, up to the first that isn't before ``last``."""
    days = []
    for year in range(first.year, last.year + 1):
        for day in (dt.date(year, 6, 30), dt.date(year, 12, 31)):
            if day >= first and (not days or days[-1] < last):
                days.append(day)
    return days


def publish_release(spark: SparkSession, table: DataFrame, root: str, day: dt.date) -> bool:
    """Write ``table`` as the release of ``day``, audit it as written and make it current.

    False if that day's release is there already.  NULLs in a required
    column fail the run; readers keep the release before.
    """
    if any(held.label == day.isoformat() for held in versions(spark, root)):
        return False
    written = write_version(table, root, day.isoformat())
    check_not_null(spark.read.parquet(version_path(root, written)), REQUIRED_COLUMNS)
    commit_version(spark, root, written)
    return True


def release_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each release per month of arrival, and by how many they differ from the release before."""
    month = F.trunc("arrival_date", "month").alias("month")
    counts = [
        spark.read.parquet(version_path(root, held)).groupBy(month).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(held.label).cast("date").alias("release_day"), F.lit(held.number).alias("_number"), "month", "row_count")
        for held in versions(spark, root)
    ]
    if not counts:
        raise ValueError(f"no release was published under {root}")
    # A month that the release before lacks had no rows there.
    before = Window.partitionBy("month").orderBy("_number").rangeBetween(-1, -1)
    revision = F.col("row_count") - F.coalesce(F.max("row_count").over(before), F.lit(0))
    return reduce(DataFrame.unionByName, counts).withColumn("revision", revision).drop("_number")


def audited_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Half-yearly releases of the analytic table, each from the rows received by its day, and the months they revised."""
    arrivals, *lookups = read_inputs(spark, folder)
    climate, profile = prepared_lookups(*lookups)
    root = scratch_path(spark, "releases")
    first, last = arrivals.agg(F.min("received_at").cast("date"), F.max("received_at").cast("date")).first()
    for day in half_years(first, last):
        received = arrivals.where(F.col("received_at") < F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz"))
        publish_release(spark, enrich_with(received, climate, profile, broadcast_rows=None), root, day)
    return release_revisions(spark, root)


# Rows received by each half-year's end, by month; a release's revision is what came in since the one before.
AUDITED_RELEASES_SQL = f"""
WITH enriched AS ({enriched_with_received_at_sql()}),
received AS (
    SELECT date_trunc('month', arrival_date) AS month, CAST(received_at AS DATE) AS day FROM enriched
),
days AS (
    SELECT CAST(last_day(start + INTERVAL 5 MONTHS) AS DATE) AS release_day
    FROM (SELECT unnest(generate_series(date_trunc('year', min(received_at)), max(received_at), INTERVAL 6 MONTHS)) AS start, min(received_at) AS first
          FROM arrivals)
    WHERE release_day >= CAST(first AS DATE)
)
SELECT release_day, CAST(month AS DATE) AS month, count(*) AS row_count,
       count(*) FILTER (WHERE day > coalesce((SELECT max(d.release_day) FROM days d WHERE d.release_day < days.release_day), DATE '0001-01-01')) AS revision
FROM days JOIN received ON day <= release_day GROUP BY release_day, month
"""
