"""A kept summary that tells how many distinct visitors each state received in any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.distinct_visitors import daily_sketches, merge_sketches, visitors_between
from portolan.sources.lake import scratch_path
from portolan.sources.tables import read_table
from portolan.sources.versions import commit_version, read_current, write_version

# Winter, April, summer and the whole year.
RANGES_2016 = [
    (dt.date(2016, 1, 1), dt.date(2016, 3, 20)),
    (dt.date(2016, 4, 1), dt.date(2016, 4, 30)),
    (dt.date(2016, 6, 21), dt.date(2016, 9, 22)),
    (dt.date(2016, 1, 1), dt.date(2016, 12, 31)),
]


def add_landed(spark: SparkSession, landed: DataFrame, root: str) -> None:
    """Add landed arrival rows to the summary under ``root``; rows added before change nothing."""
    held, added = read_current(spark, root), daily_sketches(landed)
    commit_version(spark, root, write_version(added if held is None else merge_sketches(held, added), root))


def distinct_visitors_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors per state in four ranges of 2016, from a summary to which each half-year's files were added."""
    arrivals = read_table(spark, folder, "arrivals")
    root = scratch_path(spark, "visitor-sketches")
    half = F.struct(F.year("received_at").alias("year"), (F.quarter("received_at") > 2).alias("later"))
    for (received,) in sorted(arrivals.select(half).distinct().collect()):
        add_landed(spark, arrivals.where((F.year("received_at") == received.year) & ((F.quarter("received_at") > 2) == received.later)), root)
    return visitors_between(read_current(spark, root), RANGES_2016)
