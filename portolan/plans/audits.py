"""Jobs that inspect the inputs and the analytic table of one lake folder.

They explain the shape of the analytic table: which lookups multiply rows,
which arrivals are dropped and why, what each landed file holds, and where
the table's NULLs are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators import diagnostics as D
from portolan.operators import quality as Q
from portolan.operators.enrich import decode_arrivals
from portolan.operators.enrich import port_climate as climate_matches
from portolan.operators.enrich import state_profile as profile_of
from portolan.plans.analytic import enriched_arrivals
from portolan.sources.tables import read_table, table_path

# Columns the arrival NULL gate checks, in order.
ARRIVAL_CHECK_COLUMNS = ["depdate", "i94addr", "gender"]
# Tables whose key columns the templated SQL check covers, in order.
KEYED_TABLES = ["events", "pages"]


def decoded_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival record with its decoded arrival and departure dates and month."""
    return decode_arrivals(read_table(spark, folder, "arrivals")).select(
        "cicid", "arrival_date", "departure_date", "arrival_moy"
    )


def state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One demographic profile per (state, state_code)."""
    return profile_of(read_table(spark, folder, "demographics"))


def port_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 2012 (port, month, city, country, temperature) matches."""
    return climate_matches(read_table(spark, folder, "airports"), read_table(spark, folder, "temperatures"))


def arrivals_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals with a state, one row per matching airport row."""
    return D.arrivals_with_city(read_table(spark, folder, "arrivals"), read_table(spark, folder, "airports"))


def unmatched_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival ports the airports cannot resolve to a city, with record counts."""
    return D.unmatched_ports(read_table(spark, folder, "arrivals"), read_table(spark, folder, "airports"))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, copies, late records and receipt times of each landed arrival file."""
    return D.landing_file_audit(read_table(spark, folder, "arrivals"))


def enrichment_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival rows the enrichment drops, each with its first failing reason."""
    return D.enrichment_rejects(
        read_table(spark, folder, "arrivals"),
        read_table(spark, folder, "airports"),
        read_table(spark, folder, "temperatures"),
    )


def port_month_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival rows and climate matches per port and month."""
    return D.port_month_fanout(
        read_table(spark, folder, "arrivals"),
        read_table(spark, folder, "airports"),
        read_table(spark, folder, "temperatures"),
    )


def landing_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How long after arrival the records of each arrival month landed."""
    return D.landing_lag(read_table(spark, folder, "arrivals"))


def resent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records each landed file delivers again after an earlier file, with the longest delay."""
    return D.resent_records(read_table(spark, folder, "arrivals"))


def state_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """State codes listed under more than one state name."""
    return D.state_code_conflicts(read_table(spark, folder, "demographics"))


def airport_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Port codes held by more than one airport row."""
    return D.airport_code_conflicts(read_table(spark, folder, "airports"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every column of the analytic table, without failing."""
    return Q.null_profile(enriched_arrivals(spark, folder))


def arrival_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the arrival columns the NULL gate checks.

    ``arrival_null_gate`` runs the same counts and raises naming the first
    column with NULLs; on landed arrivals that is ``depdate``.
    """
    return Q.null_counts(read_table(spark, folder, "arrivals"), ARRIVAL_CHECK_COLUMNS)


def arrival_null_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The NULL gate over the arrival columns; raises ``DataQualityError`` on NULLs."""
    return Q.check_not_null(read_table(spark, folder, "arrivals"), ARRIVAL_CHECK_COLUMNS)


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Expose tables of ``folder`` to SQL under their own names."""
    for name in names:
        spark.read.parquet(table_path(folder, name)).createOrReplaceTempView(name)


def keyed_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The templated NULL-key check over the events and pages tables.

    Raises ``DataQualityError`` naming the first table with violations.
    """
    register_views(spark, folder, KEYED_TABLES)
    return Q.check_tables_sql(spark, KEYED_TABLES)


# NULL counts of the checked arrival columns.
ARRIVAL_NULL_COUNTS_SQL = """
SELECT 'depdate' AS column_name, count(*) FILTER (WHERE depdate IS NULL) AS null_count FROM arrivals
UNION ALL SELECT 'i94addr', count(*) FILTER (WHERE i94addr IS NULL) FROM arrivals
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL) FROM arrivals
"""

# NULL keys of events and pages.
KEYED_TABLE_CHECKS_SQL = """
SELECT 'events' AS table_name, 'event_id' AS column_name,
       count(*) FILTER (WHERE event_id IS NULL) AS violations FROM events
UNION ALL
SELECT 'pages', 'page_id', count(*) FILTER (WHERE page_id IS NULL) FROM pages
"""

# Decoded dates and month of every arrival.
DECODED_ARRIVALS_SQL = """
SELECT cicid, arrival_date, departure_date, CAST(month(arrival_date) AS INTEGER) AS arrival_moy FROM (
    SELECT cicid,
        CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate >= -715509 AND arrdate < 2936550
             THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
        CASE WHEN depdate IS NOT NULL AND NOT isnan(depdate) AND depdate >= -715509 AND depdate < 2936550
             THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END AS departure_date
    FROM arrivals)
"""

# Means per (state, state_code).
STATE_PROFILE_SQL = """
SELECT state, state_code, avg(total_population) AS avg_population, avg(foreign_born) AS avg_foreign_born,
       avg(average_household_size) AS avg_household_size, avg(median_age) AS avg_median_age
FROM demographics GROUP BY state, state_code
"""

# Distinct 2012 climate matches per port and month.
PORT_CLIMATE_SQL = """
SELECT DISTINCT a.iata_code AS port, CAST(month(t.dt) AS INTEGER) AS month, a.municipality AS city,
       t.country, t.average_temperature AS avg_temperature
FROM airports a JOIN temperatures t ON t.city = a.municipality
WHERE a.iata_code IS NOT NULL AND a.municipality IS NOT NULL
  AND t.dt >= DATE '2012-01-01' AND t.dt < DATE '2013-01-01'
  AND t.average_temperature IS NOT NULL AND NOT isnan(t.average_temperature) AND t.country IS NOT NULL
"""

# Arrivals with a state, one row per matching airport row.
ARRIVALS_WITH_CITY_SQL = """
SELECT v.cicid, v.i94port, a.municipality
FROM arrivals v LEFT JOIN airports a ON v.i94port = a.iata_code
WHERE v.i94addr IS NOT NULL
"""

# Ports no airport resolves to a city.
UNMATCHED_PORTS_SQL = """
SELECT i94port, count(*) AS arrivals FROM arrivals v
WHERE NOT EXISTS (SELECT 1 FROM airports a
                  WHERE a.iata_code = v.i94port AND a.municipality IS NOT NULL)
GROUP BY i94port
"""

# Per landed file: rows, distinct rows, late rows, first and last receipt.
LANDING_FILE_AUDIT_SQL = """
WITH decoded AS (
    SELECT *,
        CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate >= -715509 AND arrdate < 2936550
             THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date,
        TRY_CAST(regexp_extract(source_file, '(\\d{4})/(\\d{2})/[^/]*$', 1) AS INTEGER) AS file_year,
        TRY_CAST(regexp_extract(source_file, '(\\d{4})/(\\d{2})/[^/]*$', 2) AS INTEGER) AS file_month
    FROM arrivals
),
per_file AS (
    SELECT source_file, count(*) AS row_count,
           count(*) FILTER (WHERE year(arrival_date) * 12 + month(arrival_date) < file_year * 12 + file_month) AS late_rows,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM decoded GROUP BY source_file
),
distinct_per_file AS (
    SELECT source_file, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * EXCLUDE (arrival_date, file_year, file_month) FROM decoded)
    GROUP BY source_file
)
SELECT p.source_file, p.row_count, d.distinct_rows, p.late_rows, p.first_received, p.last_received
FROM per_file p JOIN distinct_per_file d ON p.source_file IS NOT DISTINCT FROM d.source_file
"""

# First failing reason of each dropped arrival row.
ENRICHMENT_REJECTS_SQL = """
WITH decoded AS (
    SELECT cicid, source_file, i94addr, i94port,
        CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate >= -715509 AND arrdate < 2936550
             THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date
    FROM arrivals
),
readings AS (
    SELECT DISTINCT a.iata_code AS port, month(t.dt) AS month
    FROM airports a JOIN temperatures t ON t.city = a.municipality
    WHERE a.iata_code IS NOT NULL AND a.municipality IS NOT NULL
      AND t.dt >= DATE '2012-01-01' AND t.dt < DATE '2013-01-01'
      AND t.average_temperature IS NOT NULL AND NOT isnan(t.average_temperature) AND t.country IS NOT NULL
)
SELECT cicid, source_file, reason FROM (
    SELECT cicid, source_file,
        CASE WHEN i94addr IS NULL THEN 'no_state'
             WHEN arrival_date IS NULL THEN 'no_arrival_date'
             WHEN i94port IS NULL OR NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata_code = d.i94port) THEN 'no_port'
             WHEN NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata_code = d.i94port AND a.municipality IS NOT NULL) THEN 'no_city'
             WHEN NOT EXISTS (SELECT 1 FROM readings r WHERE r.port = d.i94port AND r.month = month(d.arrival_date)) THEN 'no_reading'
        END AS reason
    FROM decoded d
) WHERE reason IS NOT NULL
"""

# Arrival rows and climate matches per port and month.
PORT_MONTH_FANOUT_SQL = """
WITH facts AS (
    SELECT i94port,
        CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate >= -715509 AND arrdate < 2936550
             THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date
    FROM arrivals WHERE i94addr IS NOT NULL AND i94port IS NOT NULL
),
climate AS (
""" + PORT_CLIMATE_SQL + """
)
SELECT k.i94port, k.month, k.arrivals, coalesce(m.matches, 0) AS matches
FROM (SELECT i94port, CAST(month(arrival_date) AS INTEGER) AS month, count(*) AS arrivals
      FROM facts WHERE arrival_date IS NOT NULL GROUP BY ALL) k
LEFT JOIN (SELECT port, month, count(*) AS matches FROM climate GROUP BY ALL) m
  ON m.port = k.i94port AND m.month = k.month
"""

# Landing lag per arrival month.
LANDING_LAG_SQL = """
WITH decoded AS (
    SELECT received_at,
        CASE WHEN arrdate IS NOT NULL AND NOT isnan(arrdate) AND arrdate >= -715509 AND arrdate < 2936550
             THEN DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) END AS arrival_date
    FROM arrivals
)
SELECT CAST(year(arrival_date) AS INTEGER) AS year, CAST(month(arrival_date) AS INTEGER) AS month,
       count(*) AS records,
       avg(CAST(received_at AS DATE) - arrival_date) AS avg_lag_days,
       CAST(max(CAST(received_at AS DATE) - arrival_date) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > last_day(arrival_date)) AS after_month_end
FROM decoded WHERE arrival_date IS NOT NULL
GROUP BY year(arrival_date), month(arrival_date)
"""

# Records delivered again in a later file, per file.
RESENT_RECORDS_SQL = """
WITH per_file AS (
    SELECT cicid, source_file, min(received_at) AS received FROM arrivals GROUP BY cicid, source_file
),
seen AS (
    SELECT *, min(received) OVER (PARTITION BY cicid) AS first_received FROM per_file
)
SELECT source_file, count(*) AS resent_records,
       max(epoch_us(received) - epoch_us(first_received)) / 3.6e9 AS max_delay_hours
FROM seen WHERE received > first_received GROUP BY source_file
"""

# State codes under two or more state names.
STATE_CODE_CONFLICTS_SQL = """
SELECT state_code, count(DISTINCT state) AS state_names, count(*) AS demographic_rows
FROM demographics GROUP BY state_code HAVING count(DISTINCT state) >= 2
"""

# Port codes on two or more airport rows.
AIRPORT_CODE_CONFLICTS_SQL = """
SELECT iata_code, count(*) AS airport_rows, count(DISTINCT municipality) AS municipalities
FROM airports WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) >= 2
"""

# NULL counts of every analytic column.
NULL_PROFILE_SQL = """
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, null_count, row_count FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS ordinal, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM enriched"
    for i, c in enumerate(
        [
            "arrival_date", "departure_date", "arrival_month", "origin_airport_code", "visa_code",
            "stay_state", "origin_city", "origin_country", "avg_population", "avg_foreign_born",
            "avg_household_size", "avg_median_age", "origin_avg_temperature",
        ]
    )
) + "\n)"
