"""portolan: batch and streaming analytics over visitor-arrival records on Spark.

The library turns landed arrival records (SAS7BDAT or Parquet) and three
lookups (airports, city demographics, city temperatures; CSV or Parquet) into one flat
analytic table, gates that table on data quality, and answers questions
about visitors by country, state, season and visa type.

Every operator is a plain function over DataFrames that leaves planning
and execution to Spark.  Actions run only in readers, writers, the raising
quality gates, and the size checks (and checkpoints) of lookups that are
about to be broadcast, which touch lookup-sized data only.
"""

from portolan.functions.dates import month_of_year, sas_date
from portolan.operators.enrich import (
    ANALYTIC_COLUMNS,
    decode_arrivals,
    enrich_arrivals,
    port_climate,
    state_profile,
)

__all__ = [
    "ANALYTIC_COLUMNS",
    "decode_arrivals",
    "enrich_arrivals",
    "month_of_year",
    "port_climate",
    "sas_date",
    "state_profile",
]
