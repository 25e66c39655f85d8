"""Distinct visitors of any range of days, from one small sketch per state and day.

A visitor who comes on several days, or whose record is delivered again, is
one visitor, so daily counts can't be added up.  HyperLogLog sketches can be
merged instead: over days to answer a range, and with the sketches of newly
landed rows, in any order and as often as one likes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.enrich import decode_arrivals

# 2^14 registers: a standard error of 0.8% in at most 16 KB per state and day.
LOG2_REGISTERS = 14


def daily_sketches(arrivals: DataFrame) -> DataFrame:
    """``stay_state``, ``day`` and the sketch of their ``visitors``; rows without a state or an arrival date don't count."""
    dated = decode_arrivals(arrivals.select("cicid", "i94addr", "arrdate", "depdate")).where("i94addr IS NOT NULL AND arrival_date IS NOT NULL")
    return dated.groupBy(F.col("i94addr").alias("stay_state"), F.col("arrival_date").alias("day")).agg(
        F.hll_sketch_agg("cicid", F.lit(LOG2_REGISTERS)).alias("visitors")
    )


def merge_sketches(held: DataFrame, added: DataFrame) -> DataFrame:
    """Two summaries as one."""
    return held.unionByName(added).groupBy("stay_state", "day").agg(F.hll_union_agg("visitors").alias("visitors"))


def visitors_between(summary: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Distinct visitors of each state in each range of days, both ends included; states without any are left out."""
    asked = F.array(*[F.struct(F.lit(first).alias("first_day"), F.lit(last).alias("last_day")) for first, last in ranges])
    within = F.filter(asked, lambda r: F.col("day").between(r["first_day"], r["last_day"]))
    merged = summary.select(F.inline(within), "stay_state", "visitors").groupBy("first_day", "last_day", "stay_state").agg(
        F.hll_union_agg("visitors").alias("visitors")
    )
    # A sketch that never met another one also remembers the order of its values; merged with itself it doesn't.
    return merged.select("first_day", "last_day", "stay_state", F.hll_sketch_estimate(F.hll_union("visitors", "visitors")).alias("visitors_estimate"))
