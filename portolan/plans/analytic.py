"""The analytic table as a job over one lake folder, and its SQL statement for tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.enrich import enrich_arrivals
from portolan.sources.tables import read_inputs

_SAS_EPOCH = _dt.date(1960, 1, 1)


def _decoded(day: str) -> str:
    """The date of a SAS day number; outside years 1 to 9999 (and for NaN) there is none."""
    return f"if({day} >= -715509 AND {day} < 2936550, DATE '1960-01-01' + floor({day})::INT, NULL)"


def _statement(carried: str = "") -> str:
    return f"""
WITH state_means AS (
    SELECT state_code, avg(total_population) AS avg_population, avg(foreign_born) AS avg_foreign_born,
           avg(average_household_size) AS avg_household_size, avg(median_age) AS avg_median_age
    FROM demographics GROUP BY state, state_code
),
port_weather AS (
    SELECT DISTINCT iata_code, month(dt) AS in_month, city, country, average_temperature AS degrees
    FROM airports JOIN temperatures ON city = municipality
    WHERE year(dt) = 2012 AND country IS NOT NULL AND degrees IS NOT NULL AND NOT isnan(degrees)
),
landed AS (
    SELECT *, {_decoded("arrdate")} AS arrived, {_decoded("depdate")} AS departed FROM arrivals
)
SELECT arrived AS arrival_date, departed AS departure_date, i94mon AS arrival_month, i94port AS origin_airport_code,
       i94visa AS visa_code, i94addr AS stay_state, city AS origin_city, country AS origin_country,
       avg_population, avg_foreign_born, avg_household_size, avg_median_age, degrees AS origin_avg_temperature{carried}
FROM landed
JOIN port_weather ON iata_code = i94port AND in_month = month(arrived)
LEFT JOIN state_means ON state_code = i94addr
WHERE i94addr IS NOT NULL
"""


# The analytic table over views arrivals, airports, demographics, temperatures (DuckDB dialect).
ENRICHED_ARRIVALS_SQL = _statement()


def enriched_with_birth_year_sql() -> str:
    """``ENRICHED_ARRIVALS_SQL`` with the arrival's ``biryear`` carried as a last column."""
    return _statement(", biryear")


def enriched_with_received_at_sql() -> str:
    """``ENRICHED_ARRIVALS_SQL`` with the arrival's ``received_at`` carried as a last column."""
    return _statement(", received_at")


def enriched_with(body: str) -> str:
    """SQL text that runs ``body`` over the analytic table named ``enriched``."""
    return f"WITH enriched AS ({ENRICHED_ARRIVALS_SQL})\n{body}"


def enriched_arrivals(spark: SparkSession, folder: str, window: tuple[str, str] | None = None) -> DataFrame:
    """The analytic table built from the four tables of ``folder``.

    With ``window``, two ISO dates, only arrivals from the first to the last
    day are built; the bounds are SAS day numbers, which the scan can use to
    skip what lies outside.
    """
    arrivals, *lookups = read_inputs(spark, folder)
    if window:
        first, last = ((_dt.date.fromisoformat(day) - _SAS_EPOCH).days for day in window)
        arrivals = arrivals.where((F.col("arrdate") >= float(first)) & (F.col("arrdate") < float(last + 1)))
    return enrich_arrivals(arrivals, *lookups)
