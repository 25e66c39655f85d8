"""Jobs that say what the records can't show yet: how long visitors will stay, and how many have really arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.operators import nowcast, stays
from portolan.plans.visitors import DATED_ADMISSIONS_SQL
from portolan.sources.tables import read_table


def stay_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per visa category, the share of visitors who stay beyond each number of days."""
    return stays.product_limit(stays.observed_stays(read_table(spark, folder, "arrivals")), ["visa_code"])


def arrival_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's final arrivals as estimated at every month's end."""
    return nowcast.arrival_nowcast(read_table(spark, folder, "arrivals"))


# Each length at which a stay ended, tested against all stays of the category; shares multiplied through logarithms.
STAY_SURVIVAL_SQL = f"""
WITH {DATED_ADMISSIONS_SQL},
known AS (SELECT *, (SELECT CAST(max(received_at) AS DATE) FROM arrivals) AS as_of FROM dated),
stays AS (
    SELECT i94visa AS visa_code, coalesce(departure_date <= as_of, false) AS ended,
           CAST(date_diff('day', arrival_date, least(coalesce(departure_date, as_of), as_of)) AS INTEGER) AS days
    FROM known WHERE arrival_date <= as_of AND (departure_date IS NULL OR departure_date >= arrival_date)
),
lengths AS (SELECT visa_code, days, count(*) AS departed FROM stays WHERE ended GROUP BY visa_code, days),
risks AS (
    SELECT l.visa_code, l.days, (SELECT count(*) FROM stays s WHERE s.visa_code = l.visa_code AND s.days >= l.days) AS at_risk, l.departed
    FROM lengths l
)
SELECT r.visa_code, r.days, r.at_risk, r.departed,
       (SELECT product(1 - q.departed / q.at_risk) FROM risks q WHERE q.visa_code = r.visa_code AND q.days <= r.days) AS share_staying
FROM risks r
"""

# Months are numbered; known(a, d) counts the records of month a with delay up to d.
ARRIVAL_NOWCAST_SQL = """
WITH firsts AS (
    SELECT received_at, arrdate FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY received_at, source_file) = 1
),
dated AS (
    SELECT received_at, DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS arrived
    FROM firsts WHERE NOT isnan(arrdate) AND arrdate >= -715509 AND arrdate < 2936550
),
records AS (
    SELECT year(arrived) * 12 + month(arrived) - 1 AS a, greatest(year(received_at) * 12 + month(received_at) - 1 - a, 0) AS delay FROM dated
),
ends AS (
    SELECT unnest(range(min(year(received_at) * 12 + month(received_at) - 1), max(year(received_at) * 12 + month(received_at)))) AS m FROM arrivals
),
delays AS (SELECT unnest(range(0, (SELECT max(m) FROM ends) - (SELECT min(a) FROM records) + 1)) AS d),
known AS (SELECT a, d, count(*) FILTER (WHERE delay <= d) AS n FROM records, delays GROUP BY a, d),
factors AS (
    SELECT m, k.d, CASE WHEN sum(k.n) > 0 THEN sum(later.n) / sum(k.n) ELSE 1 END AS f
    FROM ends JOIN known k ON k.a + k.d + 1 <= m JOIN known later ON later.a = k.a AND later.d = k.d + 1
    GROUP BY m, k.d
)
SELECT make_date(CAST(m // 12 AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1) AS as_of_month,
       make_date(CAST(a // 12 AS INTEGER), CAST(a % 12 + 1 AS INTEGER), 1) AS arrival_month, n AS received,
       n * coalesce((SELECT product(f) FROM factors x WHERE x.m = ends.m AND x.d >= ends.m - a), 1) AS estimate
FROM ends JOIN known ON a <= m AND d = m - a AND n > 0
"""
