"""Build the flat analytic table of arrivals.

Plan, in one pass over the arrivals::

    climate  = distinct (port, month, city, country, temperature) of the year,
               from airports joined with temperatures on the city name
    profile  = plain means of the demographics per (state, state_code)
    enriched = arrivals with a state and an arrival date
               join broadcast climate      on (port, month of arrival date)
               left join broadcast profile on state code

An arrival depends on the airport and temperature lookups only through its
port and arrival month, so the climate lookup is built from the lookups
alone and is bounded by ports x months x same-named cities, never by the
number of arrivals.  The profile is bounded by the number of states.  Both
are size-checked and broadcast, so the fact table is read once, never
shuffled, and a port holding a large share of all rows costs nothing extra.
The climate lookup is materialized once in the checkpoint folder (when the
session has one), so the temperatures are scanned once for both the size
check and the join.

Semantics kept on purpose:

* rows multiply: an arrival yields one row per climate match of its port
  and month, times one row per state name listed under its state code;
* keys match exactly, without trimming, case folding or Unicode
  normalisation;
* copies of arrivals stay, copies of lookup rows collapse;
* the temperature year (2012 by default) is not the arrival year; only the
  month is compared, and it comes from the decoded arrival date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.functions.dates import month_of_year, sas_date
from portolan.operators.relational import (
    BROADCAST_ROW_LIMIT,
    bounded_broadcast,
    drop_missing,
    filter_year,
    materialize,
)

# The temperature year the enrichment reads.
CLIMATE_YEAR = 2012

# The eight arrival columns the enrichment reads from landed files.
ARRIVAL_SOURCE_COLUMNS = ["arrdate", "depdate", "i94mon", "i94visa", "i94port", "i94addr", "biryear", "gender"]

# Output columns of the analytic table, in order.
ANALYTIC_COLUMNS = [
    "arrival_date",
    "departure_date",
    "arrival_month",
    "origin_airport_code",
    "visa_code",
    "stay_state",
    "origin_city",
    "origin_country",
    "avg_population",
    "avg_foreign_born",
    "avg_household_size",
    "avg_median_age",
    "origin_avg_temperature",
]

# Demographic figure -> name of its state mean in the analytic table.
PROFILE_MEANS = {
    "total_population": "avg_population",
    "foreign_born": "avg_foreign_born",
    "average_household_size": "avg_household_size",
    "median_age": "avg_median_age",
}


def decode_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add ``arrival_date``, ``departure_date`` and ``arrival_moy`` to arrival records.

    The month of arrival is computed from the decoded date, not taken from
    the coded ``i94mon``, which is sometimes wrong.
    """
    return arrivals.withColumns(
        {
            "arrival_date": sas_date("arrdate"),
            "departure_date": sas_date("depdate"),
        }
    ).withColumn("arrival_moy", month_of_year("arrival_date"))


def state_profile(demographics: DataFrame) -> DataFrame:
    """One row per distinct (state, state_code) with the plain means of its city rows.

    Every population-group row and every copy counts again, so the means
    are not state totals.  NULLs are skipped.  Two spellings of one state's
    name are two rows with the same code.
    """
    return demographics.groupBy("state", "state_code").agg(
        *[F.avg(src).alias(dst) for src, dst in PROFILE_MEANS.items()]
    )


def airport_cities(airports: DataFrame) -> DataFrame:
    """Distinct (port, city) pairs of airports with a code and a municipality."""
    return (
        airports.where(F.col("iata_code").isNotNull() & F.col("municipality").isNotNull())
        .select(F.col("iata_code").alias("port"), F.col("municipality").alias("city"))
        .distinct()
    )


def port_climate(
    airports: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Distinct (port, month, city, country, avg_temperature) matches of ``year``.

    A port's city is its airport municipality; any temperature row of that
    exact city name counts, whatever its country, so same-named cities in
    several countries all match.  Readings without a temperature (NULL or
    NaN) or a country are skipped.  The year filter reaches the
    temperature scan.  The join strategy is left to the planner, whose
    size statistics broadcast the small airport side; the temperatures,
    which grow with the data, are never broadcast.
    """
    cities = airport_cities(airports)
    readings = (
        drop_missing(filter_year(temperatures, "dt", year), ["average_temperature", "country"])
        .select(
            "city",
            month_of_year("dt").alias("month"),
            "country",
            F.col("average_temperature").alias("avg_temperature"),
        )
    )
    return (
        cities.join(readings, "city", "inner")
        .select("port", "month", "city", "country", "avg_temperature")
        .distinct()
    )


def arrivals_with_state(arrivals: DataFrame) -> DataFrame:
    """Decoded arrivals that name a stay state; copies stay."""
    return decode_arrivals(arrivals).where(F.col("i94addr").isNotNull())


def enrichment_lookups(
    airports: DataFrame,
    demographics: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """The climate and state-profile lookups the enrichment joins to arrivals.

    Both depend on the lookups alone, so jobs that enrich many batches of
    arrivals (streams, daily runs) build them once and reuse them.
    """
    return port_climate(airports, temperatures, year, broadcast_rows), state_profile(demographics)


def enrich_with(
    arrivals: DataFrame,
    climate: DataFrame,
    profile: DataFrame,
    broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join arrivals to prepared climate and profile lookups; see ``enrich_arrivals``.

    ``extra_columns`` are arrival columns carried through after the
    analytic columns, for questions the analytic table does not answer.
    With ``broadcast_rows=None`` the lookups are taken as already
    size-checked and hinted (see
    ``portolan.streaming.enrich_stream.prepared_lookups``).
    """
    facts = arrivals_with_state(arrivals).where(
        F.col("arrival_date").isNotNull() & F.col("i94port").isNotNull()
    )
    if broadcast_rows is not None:
        climate = bounded_broadcast(climate, broadcast_rows)
        profile = bounded_broadcast(profile, broadcast_rows)
    joined = join_state_profile(join_climate(facts, climate), profile)
    return joined.select(
        F.col("arrival_date"),
        F.col("departure_date"),
        F.col("i94mon").alias("arrival_month"),
        F.col("i94port").alias("origin_airport_code"),
        F.col("i94visa").alias("visa_code"),
        F.col("i94addr").alias("stay_state"),
        F.col("city").alias("origin_city"),
        F.col("country").alias("origin_country"),
        *[F.col(name) for name in PROFILE_MEANS.values()],
        F.col("avg_temperature").alias("origin_avg_temperature"),
        *[F.col(name) for name in extra_columns],
    )


def join_climate(facts: DataFrame, climate: DataFrame) -> DataFrame:
    """Decoded arrivals joined to their climate matches on (port, month of arrival date).

    An inner join: an arrival without a match yields no row, one with
    several matches yields one row per match.
    """
    on = (facts["i94port"] == climate["port"]) & (facts["arrival_moy"] == climate["month"])
    return facts.join(climate, on, "inner")


def join_state_profile(facts: DataFrame, profile: DataFrame) -> DataFrame:
    """Arrivals joined to the profile rows of their stay state; unknown states keep NULL means."""
    return facts.join(profile, facts["i94addr"] == profile["state_code"], "left")


def enrich_arrivals(
    arrivals: DataFrame,
    airports: DataFrame,
    demographics: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """The analytic table: one row per arrival, profile row and climate match.

    An arrival without a stay state, an arrival date, or a climate match for
    its port and month is dropped.  An unknown state keeps the row with NULL
    means.  The columns are ``ANALYTIC_COLUMNS``, then ``extra_columns``.
    """
    climate, profile = enrichment_lookups(airports, demographics, temperatures, year, broadcast_rows)
    climate = bounded_broadcast(materialize(climate), broadcast_rows)
    profile = bounded_broadcast(profile, broadcast_rows)
    return enrich_with(arrivals, climate, profile, broadcast_rows=None, extra_columns=extra_columns)
