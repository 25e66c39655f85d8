"""What a corrected lookup changes in the analytic table, without building the table again.

A row of the table comes from an arrival, a climate match of its port and
month, and a profile row of its state.  If the matches ``C`` become ``C'``
and the profiles ``P`` become ``P'``, the table changes by::

    arrivals x (C' - C) x P   +   arrivals x C' x (P' - P)

where a difference lists rows with how many more of them there are.  Both
differences hold only what the correction touched, so the arrivals are read
twice, joined to small broadcast tables and otherwise left where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.operators.enrich import ANALYTIC_COLUMNS, PROFILE_MEANS, enrich_with, enrichment_lookups
from portolan.operators.relational import materialize

MEANS = tuple(PROFILE_MEANS.values())


def row_identity(columns: Sequence[str]) -> list[Column]:
    """``columns`` as they identify a row: means in single precision, so that the order of summing doesn't matter."""
    return [F.col(c).cast("float").alias(c) if c in MEANS else F.col(c) for c in columns]


def net_changes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with their ``change`` added up over equal rows, without those that cancel out."""
    held = rows.select(*row_identity(columns), F.struct(*MEANS).alias("means"), "change")
    total = held.groupBy(*columns).agg(F.sum("change").alias("change"), F.max("means").alias("means")).where(F.col("change") != 0)
    return total.select(*[F.col(f"means.{c}") if c in MEANS else F.col(c) for c in columns], "change")


def _profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Profile rows gained and lost per state; a state without any has one row of NULLs."""
    columns = ["state_code", *MEANS]
    codes = before.select("state_code", F.lit(1).alias("old"), F.lit(0).alias("new"))
    codes = codes.unionByName(after.select("state_code", F.lit(0).alias("old"), F.lit(1).alias("new")))
    codes = codes.groupBy("state_code").agg(F.max("old").alias("old"), F.max("new").alias("new")).where("old != new")
    unknown = codes.select("state_code", *[F.lit(None).cast("double").alias(c) for c in MEANS], (F.col("old") - F.col("new")).alias("change"))
    gained, lost = after.select(*columns, F.lit(1).alias("change")), before.select(*columns, F.lit(-1).alias("change"))
    return net_changes(gained.unionByName(lost).unionByName(unknown), columns)


def enrichment_changes(arrivals: DataFrame, before: Sequence[DataFrame], after: Sequence[DataFrame]) -> DataFrame:
    """The analytic columns and ``change``: rows the table gains (positive) and loses (negative).

    ``before`` and ``after`` are the airports, demographics and temperatures
    as they were and as they are.  Exchanging them turns the signs.  Copies
    of arrivals count each.
    """
    (climate, profile), (new_climate, new_profile) = (tuple(map(materialize, enrichment_lookups(*lookups))) for lookups in (before, after))
    gained = new_climate.exceptAll(climate).withColumn("change", F.lit(1))
    moved = gained.unionByName(climate.exceptAll(new_climate).withColumn("change", F.lit(-1)))
    by_climate = enrich_with(arrivals, moved, profile, extra_columns=["change"])
    by_profile = enrich_with(arrivals, new_climate, _profile_changes(profile, new_profile), extra_columns=["change"])
    return net_changes(by_climate.unionByName(by_profile.where(F.col("change").isNotNull())), ANALYTIC_COLUMNS)
