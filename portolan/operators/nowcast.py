"""Final monthly counts estimated while records still come in late.

Records of one arrival month are received over several months.  Laid out by
arrival month and delay, the counts known at some month's end form a
triangle: the later the arrival month, the fewer delays are known.  How much
the count of past months grew from one delay to the next (the chain-ladder
factors) says how much a recent month is still going to grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.enrich import decode_arrivals


def month_number(day: Column) -> Column:
    """Months since the year 0, so that they can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def first_day(month: Column) -> Column:
    """The first day of a numbered month."""
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))


def first_receipts(arrivals: DataFrame) -> DataFrame:
    """``month``, ``delay`` and ``n``: records by arrival month and months until they were first received.

    A record is dated by its earliest-received row (then smallest
    ``source_file``), so sending it again changes nothing.  Records received
    before they arrive have no delay; those without an arrival date are left out.
    """
    first = F.min(F.struct("received_at", "source_file", "arrdate")).alias("first")
    records = arrivals.groupBy("cicid").agg(first).select("first.received_at", "first.arrdate", F.lit(None).cast("double").alias("depdate"))
    dated = decode_arrivals(records).where(F.col("arrival_date").isNotNull())
    month = month_number(F.col("arrival_date"))
    delay = F.greatest(month_number(F.col("received_at")) - month, F.lit(0))
    return dated.groupBy(month.alias("month"), delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))


def chain_ladder(receipts: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """``as_of``, ``month``, ``received``, ``estimate`` at the end of each month from ``first_month`` to ``last_month``.

    ``receipts`` is as ``first_receipts`` returns it.  From here on there is
    one row per month, delay and month's end, whatever the number of records.
    """
    delays = F.explode(F.sequence(F.lit(0), last_month - F.col("month"))).alias("delay")
    grid = receipts.where(F.col("month") <= last_month).select("month").distinct().select("month", delays)
    by_delay = Window.partitionBy("month").orderBy("delay")
    grid = grid.join(receipts, ["month", "delay"], "left").withColumn("known", F.sum(F.coalesce("n", F.lit(0))).over(by_delay))
    grid = grid.withColumn("next_known", F.lead("known").over(by_delay))

    # A step from one delay to the next is known at every month's end from the one on in which the next delay falls.
    seen_from = F.greatest(F.col("month") + F.col("delay") + 1, F.lit(first_month))
    steps = grid.where(F.col("next_known").isNotNull()).withColumn("as_of", F.explode(F.sequence(seen_from, F.lit(last_month))))
    sums = steps.groupBy("as_of", "delay").agg(F.sum("known").alias("before"), F.sum("next_known").alias("after"))
    factor = F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0)
    still_to_come = F.product(factor).over(Window.partitionBy("as_of").orderBy(F.desc("delay")))
    growth = sums.select("as_of", "delay", still_to_come.alias("growth"))

    known = grid.withColumn("as_of", F.col("month") + F.col("delay")).where((F.col("as_of") >= first_month) & (F.col("known") > 0))
    return known.join(growth, ["as_of", "delay"], "left").select(
        "as_of", "month", F.col("known").alias("received"), (F.col("known") * F.coalesce("growth", F.lit(1.0))).alias("estimate")
    )


def arrival_nowcast(arrivals: DataFrame) -> DataFrame:
    """``as_of_month``, ``arrival_month``, ``received``, ``estimate``: each month's arrivals as estimated at every month's end.

    Estimates are made for the months in which anything was received.  Only
    what was received by then counts.
    """
    first, last = arrivals.agg(*[F.coalesce(month_number(f("received_at")), F.lit(0)) for f in (F.min, F.max)]).first()
    found = chain_ladder(first_receipts(arrivals), first, last)
    return found.select(first_day(F.col("as_of")).alias("as_of_month"), first_day(F.col("month")).alias("arrival_month"), "received", "estimate")
