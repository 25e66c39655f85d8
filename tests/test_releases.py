"""Releases that readers see only once audited."""

import datetime as dt

import pytest

from portolan.operators.quality import DataQualityError
from portolan.plans.releases import half_years, publish_release, release_revisions
from portolan.sources.versions import read_current

DAY = dt.date(2016, 6, 30)
SCHEMA = "arrival_date date, origin_airport_code string, stay_state string"


def rows(spark, *days, state="NY"):
    return spark.createDataFrame([(dt.date(2016, *day), "JFK", state) for day in days], SCHEMA)


def test_release_days_cover_all_receipts():
    assert half_years(dt.date(2016, 1, 5), dt.date(2017, 2, 1)) == [DAY, dt.date(2016, 12, 31), dt.date(2017, 6, 30)]
    assert half_years(dt.date(2016, 7, 1), dt.date(2016, 12, 31)) == [dt.date(2016, 12, 31)]
    assert half_years(DAY, DAY) == [DAY]


def test_failed_and_repeated_runs_change_nothing(spark, scratch):
    with pytest.raises(ValueError):
        release_revisions(spark, scratch)
    assert publish_release(spark, rows(spark, (1, 3), (1, 9), (2, 1)), scratch, DAY)
    assert not publish_release(spark, rows(spark, (5, 5)), scratch, DAY)
    # A row without a state fails the audit, and the release before stays current.
    with pytest.raises(DataQualityError, match="stay_state"):
        publish_release(spark, rows(spark, (1, 3), state=None), scratch, dt.date(2016, 12, 31))
    assert read_current(spark, scratch).count() == 3
    assert publish_release(spark, rows(spark, (1, 3), (1, 9), (2, 1), (2, 2), (7, 7)), scratch, dt.date(2016, 12, 31))
    found = {(r.release_day.month, r.month.month): (r.row_count, r.revision) for r in release_revisions(spark, scratch).collect()}
    assert found == {(6, 1): (2, 2), (6, 2): (1, 1), (12, 1): (2, 0), (12, 2): (2, 1), (12, 7): (1, 1)}
