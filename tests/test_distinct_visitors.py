"""Distinct visitors from merged sketches against exact sets."""

import datetime as dt
from itertools import permutations

from pyspark.sql import functions as F

from portolan.operators.distinct_visitors import visitors_between
from portolan.plans.distinct_visitors import RANGES_2016, add_landed, distinct_visitors_any_period
from portolan.sources.tables import read_table
from portolan.sources.versions import read_current


def exact(arrivals, ranges):
    seen = {}
    for r in arrivals.where("i94addr IS NOT NULL AND NOT isnan(arrdate)").select("cicid", "i94addr", "arrdate").collect():
        if r.arrdate is not None:
            day = dt.date(1960, 1, 1) + dt.timedelta(days=int(r.arrdate))
            for first, last in ranges:
                if first <= day <= last:
                    seen.setdefault((first, last, r.i94addr), set()).add(r.cicid)
    return {key: len(visitors) for key, visitors in seen.items()}


def test_estimates_are_near_the_exact_numbers(spark, sf01):
    want = exact(read_table(spark, sf01, "arrivals"), RANGES_2016)
    found = {tuple(r)[:3]: r.visitors_estimate for r in distinct_visitors_any_period(spark, sf01).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[key] - n) <= max(1, 0.05 * n) for key, n in want.items())


def test_order_and_repeats_of_additions_do_not_matter(spark, scratch):
    # Made-up arrivals of 60,000 visitors in overlapping files; day 20454 is 2016-01-01.
    arrivals = spark.range(90_000).select(
        (F.col("id") % 60_000).alias("cicid"), F.lit("NY").alias("i94addr"), (20454 + F.col("id") % 3).cast("double").alias("arrdate"),
        F.lit(None).cast("double").alias("depdate"), (F.col("id") % 2).alias("file"),
    )
    files = [arrivals.where(F.col("file") == i) for i in (0, 1)]
    found = set()
    for name, order in enumerate([*permutations(files), [*files, files[0]], [arrivals]]):
        for landed in order:
            add_landed(spark, landed, f"{scratch}/{name}")
        summary = read_current(spark, f"{scratch}/{name}")
        assert summary.count() == 3
        found.add(visitors_between(summary, [(dt.date(2016, 1, 1), dt.date(2016, 1, 2))]).first().visitors_estimate)
    assert len(found) == 1 and abs(found.pop() - 40_000) < 2_000
