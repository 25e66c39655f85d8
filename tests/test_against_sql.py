"""Each query of one lake folder against its SQL statement, run in DuckDB."""

import os

import pytest

from portolan.plans import analytic, explore, reports, rollups

from duckdb_sql import normalise

ORDERED = {"report_origin_temperature", "report_top_states", "report_winter_tourists", "report_summer_students"}


def test_preview_rows_come_from_the_table(spark, sf01):
    table = normalise(analytic.enriched_arrivals(spark, sf01).collect())
    preview = normalise(explore.preview(spark, sf01).collect())
    assert sum(preview.values()) == 5
    assert all(table[row] >= n for row, n in preview.items())


def test_april_rows_of_the_monthly_report_equal_the_april_report(spark, sf01):
    monthly = [(r.count_country, r.origin_country, r.origin_avg_temperature)
               for r in rollups.monthly_origin_temperature_top(spark, sf01).where("month = 4").orderBy("top_rank").collect()]
    assert monthly == [tuple(r) for r in reports.report_origin_temperature(spark, sf01).collect()]
