"""Rollups of the analytic table: seasonality, visa mix, flows and traffic.

Every rollup is one aggregation over enriched rows.  The partial aggregate
runs in each scan task, so the only shuffle carries one row per group per
task; groups are bounded by states x months, ports x cities x countries or
visa codes x countries, never by the number of arrivals.  Per-group top-k
ranks the aggregated rows, not raw ones.

Each ``*_SQL`` constant states the same result over a table named
``enriched`` (DuckDB dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.dates import month_of_year
from portolan.operators.enrich import enrich_arrivals
from portolan.operators.relational import filter_codes, top_k_per_group
from portolan.plans.analytic import enriched_arrivals
from portolan.plans.reports import HOME_COUNTRY, TOURISM
from portolan.sources.tables import read_inputs


def state_month_counts(enriched: DataFrame) -> DataFrame:
    """Rows and tourist rows per (stay_state, calendar month of arrival_date)."""
    return (
        enriched.groupBy("stay_state", month_of_year("arrival_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("visa_code") == F.lit(TOURISM)).alias("tourists"),
        )
    )


def missing_departures(enriched: DataFrame) -> DataFrame:
    """Per visa_code: rows, rows without a departure date, and their share."""
    return (
        enriched.groupBy("visa_code")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("departure_date").isNull()).alias("missing_departure"),
        )
        .withColumn("missing_share", F.col("missing_departure") / F.col("visits"))
    )


def month_country_counts(enriched: DataFrame) -> DataFrame:
    """Rows per (calendar month of arrival_date, origin_country), home country included."""
    return enriched.groupBy(month_of_year("arrival_date").alias("month"), "origin_country").agg(
        F.count(F.lit(1)).alias("visits")
    )


def state_visa_mix(enriched: DataFrame) -> DataFrame:
    """Rows per (stay_state, visa_code)."""
    return enriched.groupBy("stay_state", "visa_code").agg(F.count(F.lit(1)).alias("visits"))


def port_traffic_shares(enriched: DataFrame) -> DataFrame:
    """Rows per (port, city, country) and each group's share of all rows.

    The total is a scalar subquery over the aggregated groups, so the
    enrichment is not run a second time to count it.
    """
    counts = enriched.groupBy("origin_airport_code", "origin_city", "origin_country").agg(
        F.count(F.lit(1)).alias("visits")
    )
    total = counts.select(F.sum("visits")).scalar()
    return counts.withColumn("share", F.col("visits") / total)


def top_countries_by_visa(enriched: DataFrame, k: int = 5) -> DataFrame:
    """For each visa code, the ``k`` foreign origin countries with the most rows."""
    rows = filter_codes(enriched, excluded_country=HOME_COUNTRY).where(F.col("visa_code").isNotNull())
    counts = rows.groupBy("visa_code", "origin_country").agg(F.count(F.lit(1)).alias("visits"))
    return top_k_per_group(counts, ["visa_code"], "visits", ["origin_country"], k).select(
        "visa_code", "top_rank", "origin_country", "visits"
    )


def monthly_origin_temperature(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The April (country, temperature) report for every month of arrival."""
    rows = filter_codes(enriched, excluded_country=HOME_COUNTRY)
    counts = rows.groupBy(
        month_of_year("arrival_date").alias("month"), "origin_country", "origin_avg_temperature"
    ).agg(F.count(F.lit(1)).alias("count_country"))
    return top_k_per_group(
        counts, ["month"], "count_country", ["origin_country", "origin_avg_temperature"], k
    ).select("month", "top_rank", "origin_country", "origin_avg_temperature", "count_country")


def port_month_shares(enriched: DataFrame) -> DataFrame:
    """Rows per (port, month of arrival) and each month's share of the port's year.

    The share is a window over the aggregated rows of a port, at most
    twelve, so a port holding a large part of all arrivals costs no more
    than any other.  A month missing for a port had no climate match.
    """
    counts = enriched.groupBy("origin_airport_code", month_of_year("arrival_date").alias("month")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    year = Window.partitionBy("origin_airport_code")
    return counts.withColumn("year_share", F.col("visits") / F.sum("visits").over(year))


def port_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Each port's enriched rows per month and the month's share of the port's year."""
    return port_month_shares(enriched_arrivals(spark, folder))


# Year the visitors' ages are counted at: the arrivals' year.
AGE_YEAR = 2016


def age_bands(enriched: DataFrame, year: int = AGE_YEAR) -> DataFrame:
    """Rows per (visa_code, ten-year age band) from the birth year carried with each row.

    The band is the age in ``year`` rounded down to a multiple of ten; a
    missing birth year (NULL or NaN) gives a NULL band of its own.
    """
    age = F.lit(year) - F.col("biryear")
    band = F.when(F.col("biryear").isNotNull() & ~F.isnan("biryear"), (F.floor(age / 10) * 10).cast("int"))
    return enriched.groupBy("visa_code", band.alias("age_band")).agg(F.count(F.lit(1)).alias("visits"))


def visitor_ages_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per visa category and ten-year age band of the visitor."""
    return age_bands(enrich_arrivals(*read_inputs(spark, folder), extra_columns=["biryear"]))


def stay_lengths(enriched: DataFrame) -> DataFrame:
    """Per visa_code: rows with a departure, their mean and longest stay in days, and departures before arrival.

    Stays are counted in whole days between the decoded dates; a departure
    dated before the arrival is a data error, counted apart and left out of
    the mean and the maximum.
    """
    days = F.datediff("departure_date", "arrival_date")
    valid = F.when(days >= 0, days)
    return enriched.groupBy("visa_code").agg(
        F.count("departure_date").alias("departed"),
        F.avg(valid).alias("avg_stay_days"),
        F.max(valid).alias("max_stay_days"),
        F.count_if(days < 0).alias("negative_stays"),
    )


def stay_length_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """How long visitors of each visa category stayed, among enriched rows with a departure."""
    return stay_lengths(enriched_arrivals(spark, folder))


def arrivals_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's enriched rows and tourist rows per month of arrival."""
    return state_month_counts(enriched_arrivals(spark, folder))


def missing_departures_by_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Per visa category, enriched rows without a recorded departure."""
    return missing_departures(enriched_arrivals(spark, folder))


def monthly_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per month of arrival and origin country."""
    return month_country_counts(enriched_arrivals(spark, folder))


def state_visa_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per stay state and visa category."""
    return state_visa_mix(enriched_arrivals(spark, folder))


def port_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows per port, city and country, with shares of the whole table."""
    return port_traffic_shares(enriched_arrivals(spark, folder))


def top_countries_per_visa(spark: SparkSession, folder: str) -> DataFrame:
    """Top five foreign origin countries of each visa category over the year."""
    return top_countries_by_visa(enriched_arrivals(spark, folder))


def monthly_origin_temperature_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top five foreign (country, temperature) groups of every month."""
    return monthly_origin_temperature(enriched_arrivals(spark, folder))


# Rows and tourist rows per state and month of arrival.
STATE_MONTH_SQL = """
SELECT stay_state, CAST(month(arrival_date) AS INTEGER) AS month,
       count(*) AS visits, count(*) FILTER (WHERE visa_code = 2) AS tourists
FROM enriched GROUP BY stay_state, month(arrival_date)
"""

# Rows per port and month with the month's share of the port's year.
PORT_SEASONALITY_SQL = """
SELECT origin_airport_code, CAST(month(arrival_date) AS INTEGER) AS month, count(*) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_airport_code) AS year_share
FROM enriched GROUP BY origin_airport_code, month(arrival_date)
"""

# Rows per visa code and ten-year age band, over the enriched rows with birth year.
AGE_BANDS_BODY_SQL = """
SELECT visa_code,
       CASE WHEN biryear IS NOT NULL AND NOT isnan(biryear)
            THEN CAST(floor((2016 - biryear) / 10) * 10 AS INTEGER) END AS age_band,
       count(*) AS visits
FROM enriched GROUP BY ALL
"""

# Stay lengths per visa code.
STAY_LENGTH_SQL = """
SELECT visa_code, count(departure_date) AS departed,
       avg(CASE WHEN departure_date - arrival_date >= 0 THEN departure_date - arrival_date END) AS avg_stay_days,
       CAST(max(CASE WHEN departure_date - arrival_date >= 0 THEN departure_date - arrival_date END) AS INTEGER) AS max_stay_days,
       count(*) FILTER (WHERE departure_date - arrival_date < 0) AS negative_stays
FROM enriched GROUP BY visa_code
"""

# Rows without a departure date per visa code.
MISSING_DEPARTURES_SQL = """
SELECT visa_code, count(*) AS visits,
       count(*) FILTER (WHERE departure_date IS NULL) AS missing_departure,
       (count(*) FILTER (WHERE departure_date IS NULL)) / count(*) AS missing_share
FROM enriched GROUP BY visa_code
"""

# Rows per month of arrival and origin country.
MONTH_COUNTRY_SQL = """
SELECT CAST(month(arrival_date) AS INTEGER) AS month, origin_country, count(*) AS visits
FROM enriched GROUP BY month(arrival_date), origin_country
"""

# Rows per state and visa code.
STATE_VISA_SQL = """
SELECT stay_state, visa_code, count(*) AS visits FROM enriched GROUP BY stay_state, visa_code
"""

# Rows per port, city and country with their share of all rows.
PORT_TRAFFIC_SQL = """
SELECT origin_airport_code, origin_city, origin_country, count(*) AS visits,
       count(*) / (SELECT count(*) FROM enriched) AS share
FROM enriched GROUP BY origin_airport_code, origin_city, origin_country
"""

# Top five foreign countries per visa code.
TOP_COUNTRIES_PER_VISA_SQL = """
SELECT visa_code, CAST(top_rank AS INTEGER) AS top_rank, origin_country, visits FROM (
    SELECT visa_code, origin_country, count(*) AS visits,
           row_number() OVER (PARTITION BY visa_code
                              ORDER BY count(*) DESC, origin_country ASC NULLS LAST) AS top_rank
    FROM enriched
    WHERE origin_country <> 'United States' AND visa_code IS NOT NULL
    GROUP BY visa_code, origin_country
) WHERE top_rank <= 5
"""

# Top five foreign (country, temperature) groups per month of arrival.
MONTHLY_ORIGIN_TEMPERATURE_SQL = """
SELECT month, CAST(top_rank AS INTEGER) AS top_rank, origin_country, origin_avg_temperature, count_country FROM (
    SELECT CAST(month(arrival_date) AS INTEGER) AS month, origin_country, origin_avg_temperature,
           count(*) AS count_country,
           row_number() OVER (PARTITION BY month(arrival_date)
                              ORDER BY count(*) DESC, origin_country ASC NULLS LAST,
                                       origin_avg_temperature ASC NULLS LAST) AS top_rank
    FROM enriched
    WHERE origin_country <> 'United States'
    GROUP BY month(arrival_date), origin_country, origin_avg_temperature
) WHERE top_rank <= 5
"""
