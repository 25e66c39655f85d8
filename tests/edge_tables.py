"""Hand-sized lookup and arrival tables that exercise every enrichment rule.

All values are made up for the tests.  ``EXPECTED_ROWS`` is the number of
analytic rows each arrival must produce.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ARRIVALS_DDL = (
    "cicid bigint, arrdate double, depdate double, i94mon double, i94visa double, "
    "i94port string, i94addr string, biryear double, gender string, source_file string"
)

# (arrdate, depdate, i94mon, i94visa, i94port, i94addr, expected rows, why)
ARRIVALS = [
    (20545.0, 20550.0, 4.0, 2.0, "AAA", "CA", 1, "plain match on 2016-04-01"),
    (20545.0, 20550.0, 4.0, 2.0, "AAA", "CA", 1, "duplicate visit is kept"),
    (20574.0, None, 4.0, 3.0, "BBB", "NY", 2, "city name in two countries; 2016-04-30; no departure"),
    (20545.0, 20546.0, 4.0, 1.0, "AAA", "ZZ", 1, "unknown state gets NULL averages"),
    (20545.0, 20547.0, 4.0, 1.0, "AAA", None, 0, "NULL state"),
    (20545.0, 20548.0, 4.0, 1.0, "ZZZ", "CA", 0, "unknown port"),
    (20545.0, 20549.0, 4.0, 1.0, "CCC", "CA", 0, "airport without a municipality"),
    (20545.0, 20551.0, 4.0, 1.0, None, "CA", 0, "NULL port does not match a NULL code"),
    (20575.0, 20580.0, 5.0, 1.0, "AAA", "CA", 0, "May reading is missing"),
    (None, 20552.0, 4.0, 1.0, "AAA", "CA", 0, "NULL arrival date"),
    (20533.0, 20540.0, 3.0, 2.0, "AAA", "CA", 1, "last day of winter"),
    (20534.0, 20540.0, 3.0, 2.0, "AAA", "CA", 1, "day after winter"),
    (20626.0, 20700.0, 6.0, 3.0, "AAA", "CA", 1, "first day of summer"),
    (20719.0, 20730.0, 9.0, 3.0, "AAA", "CA", 1, "last day of summer"),
    (20720.0, 20730.0, 9.0, 3.0, "AAA", "CA", 1, "day after summer"),
]
EXPECTED_ROWS = sum(r[6] for r in ARRIVALS)

DEMOGRAPHICS_DDL = (
    "city string, state string, state_code string, median_age double, "
    "total_population bigint, foreign_born bigint, average_household_size double"
)
DEMOGRAPHICS = [
    ("One", "California", "CA", 30.0, 100, 10, 2.0),
    ("One", "California", "CA", 30.0, 100, 10, 2.0),
    ("Two", "California", "CA", 36.0, 400, None, 3.5),
    ("Three", "New York", "NY", 40.0, 500, 50, 2.5),
]

AIRPORTS_DDL = "iata_code string, municipality string"
AIRPORTS = [("AAA", "Alpha"), ("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", None), (None, "Alpha")]

TEMPERATURES_DDL = "dt date, average_temperature double, city string, country string"
TEMPERATURES = [
    (dt.date(2011, 4, 1), 99.0, "Alpha", "France"),
    (dt.date(2012, 3, 1), 8.0, "Alpha", "France"),
    (dt.date(2012, 4, 1), 10.0, "Alpha", "France"),
    (dt.date(2012, 4, 1), 10.0, "Alpha", "France"),
    (dt.date(2012, 5, 1), None, "Alpha", "France"),
    (dt.date(2012, 6, 1), 20.0, "Alpha", "France"),
    (dt.date(2012, 9, 1), 16.0, "Alpha", "France"),
    (dt.date(2013, 4, 1), 98.0, "Alpha", "France"),
    (dt.date(2012, 4, 1), 12.0, "Beta", "United States"),
    (dt.date(2012, 4, 1), 7.0, "Beta", "Canada"),
]


def edge_inputs(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    arrivals = spark.createDataFrame(
        [(i + 1, *r[:6], 1980.0, "F", "i94/2016/04/i94_201604_sub0_p000.sas7bdat") for i, r in enumerate(ARRIVALS)],
        ARRIVALS_DDL,
    )
    return (
        arrivals,
        spark.createDataFrame(AIRPORTS, AIRPORTS_DDL),
        spark.createDataFrame(DEMOGRAPHICS, DEMOGRAPHICS_DDL),
        spark.createDataFrame(TEMPERATURES, TEMPERATURES_DDL),
    )
