"""How long visitors stay when some haven't left yet: the product-limit estimate over censored stays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.enrich import decode_arrivals
from portolan.operators.visitors import latest_admissions


def observed_stays(arrivals: DataFrame) -> DataFrame:
    """``visa_code``, ``days`` and ``ended`` of each admission record, as known on the day of the latest receipt.

    A visitor without a departure by that day is still present: the stay has
    lasted at least until then.  Records that depart before they arrive, or
    arrive later than that day, say nothing about a stay and are left out.
    """
    as_of = F.lit(arrivals.agg(F.max("received_at").cast("date")).first()[0]).cast("date")
    records = latest_admissions(arrivals.select("cicid", "i94visa", "arrdate", "depdate", "received_at", "source_file"))
    dated = decode_arrivals(records).where(F.col("arrival_date") <= as_of)
    ended = F.coalesce(F.col("departure_date") <= as_of, F.lit(False))
    days = F.date_diff(F.when(ended, F.col("departure_date")).otherwise(as_of), "arrival_date")
    return dated.where(F.coalesce(F.col("departure_date") >= F.col("arrival_date"), F.lit(True))).select(
        F.col("i94visa").alias("visa_code"), days.alias("days"), ended.alias("ended")
    )


def product_limit(stays: DataFrame, groups: Sequence[str], length: str = "days", ended: str = "ended") -> DataFrame:
    """The share of each group that stays beyond each length at which someone left.

    ``at_risk`` counts the stays, ended or not, of at least that length and
    ``departed`` those that ended at it.  ``share_staying`` multiplies what
    remains at this and all shorter lengths, so a stay that is still going
    on counts for as long as it was observed and no longer.

    Only one row per group and length is shuffled and ordered, however many
    stays there are.
    """
    ends = F.sum(F.col(ended).cast("bigint"))
    lengths = stays.groupBy(*groups, length).agg(F.count(F.lit(1)).alias("stays"), ends.alias("departed"))
    longer = Window.partitionBy(*groups).orderBy(F.desc(length))
    left = lengths.withColumn("at_risk", F.sum("stays").over(longer)).where(F.col("departed") > 0)
    shorter = Window.partitionBy(*groups).orderBy(length)
    remaining = F.product(1 - F.col("departed") / F.col("at_risk")).over(shorter)
    return left.select(*groups, length, "at_risk", "departed", remaining.alias("share_staying"))
