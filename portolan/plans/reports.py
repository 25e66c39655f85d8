"""Questions answered over the analytic table.

Each report counts enriched rows (not distinct visitors: an arrival matched
to cities in two countries counts once per country) and keeps the largest
groups.  Ties are broken by the group keys, ascending, NULLs last, so every
result is deterministic.

Plan shape of every report: a scan (or the enrichment) with the filters
pushed down, a partial aggregate per task, one shuffle of the partial
counts, the final aggregate, and a top-k that each task prunes locally.
The shuffle carries one row per group per task, bounded by the number of
distinct keys, not by the number of arrivals.

Each ``*_SQL`` constant states the same result over a table named
``enriched`` (DuckDB dialect; see ``portolan.plans.analytic.enriched_with``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from portolan.plans.analytic import enriched_arrivals
from portolan.operators.relational import (
    filter_codes,
    filter_date_range,
    group_count,
    top_k,
)

HOME_COUNTRY = "United States"
TOURISM = 2.0
STUDENT = 3.0

# Report windows: April 2016; winter (1 January to 20 March 2016); summer
# (21 June to 22 September 2016).  Both ends are inclusive.
APRIL = ("2016-04-01", "2016-04-30")
WINTER = ("2016-01-01", "2016-03-20")
SUMMER = ("2016-06-21", "2016-09-22")


def origin_temperature_report(
    enriched: DataFrame,
    first: str | _dt.date = APRIL[0],
    last: str | _dt.date = APRIL[1],
    k: int = 5,
) -> DataFrame:
    """Largest (origin_country, origin_avg_temperature) groups of foreign rows in a date window.

    The temperature is a group key, not averaged, so a country can appear
    more than once.
    """
    rows = filter_date_range(filter_codes(enriched, excluded_country=HOME_COUNTRY), "arrival_date", first, last)
    counts = group_count(rows, ["origin_country", "origin_avg_temperature"], "count_country")
    return top_k(counts, "count_country", ["origin_country", "origin_avg_temperature"], k).select(
        "count_country", "origin_country", "origin_avg_temperature"
    )


def top_states_report(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Largest (stay_state, avg_foreign_born) groups over all rows."""
    counts = group_count(enriched, ["stay_state", "avg_foreign_born"], "count_state")
    return top_k(counts, "count_state", ["stay_state", "avg_foreign_born"], k).select(
        "count_state", "stay_state", "avg_foreign_born"
    )


def foreign_country_report(
    enriched: DataFrame,
    visa: float,
    first: str | _dt.date,
    last: str | _dt.date,
    k: int = 5,
) -> DataFrame:
    """Largest origin countries of foreign rows with visa code ``visa`` in a date window."""
    rows = filter_date_range(filter_codes(enriched, excluded_country=HOME_COUNTRY, visa=visa), "arrival_date", first, last)
    counts = group_count(rows, ["origin_country"], "count_country")
    return top_k(counts, "count_country", ["origin_country"], k).select("count_country", "origin_country")


def winter_tourists_report(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Largest origin countries of tourists (visa 2) in winter 2016."""
    return foreign_country_report(enriched, TOURISM, *WINTER, k=k)


def summer_students_report(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Largest origin countries of students (visa 3) in summer 2016."""
    return foreign_country_report(enriched, STUDENT, *SUMMER, k=k)


def reports_over_table(spark: SparkSession, table_path: str) -> dict[str, DataFrame]:
    """The four reports over a published analytic table.

    Each report scans only the columns it groups or filters on, so after
    one publish the reports cost a pruned scan each instead of an
    enrichment each.
    """
    table = spark.read.parquet(table_path)
    return {
        "origin_temperature": origin_temperature_report(table),
        "top_states": top_states_report(table),
        "winter_tourists": winter_tourists_report(table),
        "summer_students": summer_students_report(table),
    }


def report_origin_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Top five foreign (country, temperature) groups among April 2016 arrivals."""
    return origin_temperature_report(enriched_arrivals(spark, folder, APRIL))


def report_top_states(spark: SparkSession, folder: str) -> DataFrame:
    """Top five states of stay, each with its average foreign-born figure."""
    return top_states_report(enriched_arrivals(spark, folder))


def report_winter_tourists(spark: SparkSession, folder: str) -> DataFrame:
    """Top five foreign origin countries of winter tourists."""
    return winter_tourists_report(enriched_arrivals(spark, folder, WINTER))


def report_summer_students(spark: SparkSession, folder: str) -> DataFrame:
    """Top five foreign origin countries of summer students."""
    return summer_students_report(enriched_arrivals(spark, folder, SUMMER))


# Top five foreign (country, temperature) groups of April 2016.
ORIGIN_TEMPERATURE_SQL = """
SELECT count(*) AS count_country, origin_country, origin_avg_temperature
FROM enriched
WHERE origin_country <> 'United States'
  AND arrival_date BETWEEN DATE '2016-04-01' AND DATE '2016-04-30'
GROUP BY origin_country, origin_avg_temperature
ORDER BY count_country DESC, origin_country ASC NULLS LAST, origin_avg_temperature ASC NULLS LAST
LIMIT 5
"""

# Top five (state, foreign-born mean) groups.
TOP_STATES_SQL = """
SELECT count(*) AS count_state, stay_state, avg_foreign_born
FROM enriched
GROUP BY stay_state, avg_foreign_born
ORDER BY count_state DESC, stay_state ASC NULLS LAST, avg_foreign_born ASC NULLS LAST
LIMIT 5
"""

# Top five foreign countries of tourists, 2016-01-01 to 2016-03-20.
WINTER_TOURISTS_SQL = """
SELECT count(*) AS count_country, origin_country
FROM enriched
WHERE origin_country <> 'United States' AND visa_code = 2
  AND arrival_date BETWEEN DATE '2016-01-01' AND DATE '2016-03-20'
GROUP BY origin_country
ORDER BY count_country DESC, origin_country ASC NULLS LAST
LIMIT 5
"""

# Top five foreign countries of students, 2016-06-21 to 2016-09-22.
SUMMER_STUDENTS_SQL = """
SELECT count(*) AS count_country, origin_country
FROM enriched
WHERE origin_country <> 'United States' AND visa_code = 3
  AND arrival_date BETWEEN DATE '2016-06-21' AND DATE '2016-09-22'
GROUP BY origin_country
ORDER BY count_country DESC, origin_country ASC NULLS LAST
LIMIT 5
"""
