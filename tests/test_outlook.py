"""Stays and late records on a few made-up records with results worked out by hand."""

import datetime as dt

import pytest

from portolan.operators.nowcast import arrival_nowcast
from portolan.operators.stays import observed_stays, product_limit

JANUARY = 20454.0  # the SAS day number of 2016-01-01


def test_share_staying_with_visitors_still_present(spark):
    # Seen until 11 January: two leave after 2 days, one after 5; one is seen for 4 days only, one leaves later.
    rows = [
        (1, 0.0, 2.0), (2, 1.0, 3.0), (3, 0.0, 5.0), (4, 6.0, None), (5, 0.0, 400.0),
        (6, 5.0, 4.0),  # leaves before it arrives
        (7, 30.0, None),  # arrives later
        (8, None, 3.0),
    ]
    rows = [(i, 2.0, None if a is None else JANUARY + a, None if d is None else JANUARY + d, "f", dt.datetime(2016, 1, 11)) for i, a, d in rows]
    rows.append((1, 2.0, JANUARY, None, "e", dt.datetime(2016, 1, 3)))  # an earlier delivery of the first
    schema = "cicid bigint, i94visa double, arrdate double, depdate double, source_file string, received_at timestamp_ntz"
    stays = observed_stays(spark.createDataFrame(rows, schema))
    assert sorted((r.days, r.ended) for r in stays.collect()) == [(2, True), (2, True), (4, False), (5, True), (10, False)]
    found = [tuple(r) for r in product_limit(stays, ["visa_code"]).orderBy("days").collect()]
    assert found == [(2.0, 2, 5, 2, pytest.approx(3 / 5)), (2.0, 5, 2, 1, pytest.approx(3 / 5 * 1 / 2))]


def test_estimates_grow_by_what_past_months_gained(spark):
    # Received by month: of January's 6 records 4 at once, 2 a month late; of February's 6 so far at once; one of March.
    months = [(1, 1)] * 4 + [(1, 2)] * 2 + [(2, 2)] * 6 + [(2, 3)] * 3 + [(3, 3)]
    rows = [(i, JANUARY + (0, 31, 60)[a - 1], "f", dt.datetime(2016, r, 28)) for i, (a, r) in enumerate(months)]
    rows += [(0, JANUARY + 60, "g", dt.datetime(2016, 3, 29)), (99, None, "g", dt.datetime(2016, 3, 29))]  # sent again; undated
    arrivals = spark.createDataFrame(rows, "cicid bigint, arrdate double, source_file string, received_at timestamp_ntz")
    found = {(r.as_of_month.month, r.arrival_month.month): (r.received, round(r.estimate, 9)) for r in arrival_nowcast(arrivals).collect()}
    assert found == {
        (1, 1): (4, 4.0),
        (2, 1): (6, 6.0), (2, 2): (6, 9.0),
        (3, 1): (6, 6.0), (3, 2): (9, 9.0), (3, 3): (1, 1.5),
    }
    assert arrival_nowcast(arrivals.limit(0)).count() == 0
