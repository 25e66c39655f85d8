"""Scheduled incremental enrichment: each run enriches only files not processed before.

A file's landing time is its modification time, when its last record
arrived.  A run for cutoff day ``D`` takes the files under the landing
prefix that finished landing before the end of ``D`` (UTC) and that no committed
run took, enriches their rows and writes them as a new attempt partition
``run_day=D/attempt=<id>``; then it commits by writing the list of files it
took to the ledger under the same partition.

* Nothing is overwritten or deleted: every attempt writes fresh paths.
* A failed run leaves no visible output: its attempt, if written, is not in
  the ledger, and readers only see ledger-committed attempts.  Its files
  stay unprocessed, so the next run of any day takes them.
* Repeating a committed run finds no new files and writes nothing.

File listing is a Spark job over file metadata (``binaryFile`` without its
content column); only the paths of the run's new files reach the driver,
as for any file read.
"""

from __future__ import annotations

import calendar
import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.enrich import ANALYTIC_COLUMNS, enrich_with
from portolan.operators.relational import bounded_broadcast
from portolan.sources.landing import ARRIVAL_SOURCE_SCHEMA, LANDING_PREFIX, prefix_glob

LEDGER_SCHEMA = "path string, run_day date, attempt string"


def landed_files(spark: SparkSession, landing_root: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """``(path, landed_at)`` of every file under the prefix; file contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(prefix_glob(landing_root, prefix))
        .select("path", F.col("modificationTime").alias("landed_at"))
    )


def read_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    """Files taken by committed runs, with the day of the run that took them."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def run_day(
    spark: SparkSession,
    day: _dt.date,
    landing_root: str,
    climate: DataFrame,
    profile: DataFrame,
    table_root: str,
    ledger_root: str,
    prefix: str = LANDING_PREFIX,
) -> int:
    """Run the enrichment for cutoff ``day``; returns the number of new files taken.

    ``climate`` and ``profile`` are the prepared lookups
    (``portolan.streaming.enrich_stream.prepared_lookups``), built once
    for all runs of a year.
    """
    # End of the cutoff day in UTC, as epoch seconds, whatever the session time zone.
    end_of_day = calendar.timegm((day + _dt.timedelta(days=1)).timetuple())
    candidates = landed_files(spark, landing_root, prefix).where(F.col("landed_at").cast("long") < F.lit(end_of_day))
    new = candidates.join(read_ledger(spark, ledger_root).select("path"), "path", "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    if not paths:
        return 0
    arrivals = spark.read.schema(ARRIVAL_SOURCE_SCHEMA).parquet(*paths)
    enriched = enrich_with(arrivals, climate, profile, broadcast_rows=None)
    partition = f"run_day={day.isoformat()}/attempt=a{uuid.uuid4().hex}"
    enriched.write.parquet(f"{table_root.rstrip('/')}/{partition}")
    taken = spark.createDataFrame([(p,) for p in paths], "path string")
    # One file, so that the entry appears whole or not at all.
    taken.coalesce(1).write.parquet(f"{ledger_root.rstrip('/')}/{partition}")
    return len(paths)


def read_incremental_table(spark: SparkSession, table_root: str, ledger_root: str) -> DataFrame:
    """The analytic rows of every committed run attempt.

    Committed attempts grow with the runs, not the data; they are broadcast
    after the usual size check.
    """
    committed = read_ledger(spark, ledger_root).select("run_day", "attempt").distinct()
    table = spark.read.parquet(table_root)
    return table.join(bounded_broadcast(committed), ["run_day", "attempt"], "left_semi").select(*ANALYTIC_COLUMNS)
