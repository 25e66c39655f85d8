"""Ad hoc access to the analytic table: a SQL view and a quick preview."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from portolan.plans.analytic import enriched_arrivals

# Name under which the analytic table is exposed to SQL.
VIEW_NAME = "immigration_table"

# Rows and departed rows per stay state, asked through the SQL view.
STATE_DEPARTURES_SQL = (
    "SELECT stay_state, COUNT(*) AS n, COUNT(departure_date) AS departed "
    "FROM immigration_table GROUP BY stay_state"
)


def sql_over_view(df: DataFrame, statement: str, view_name: str = VIEW_NAME, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register ``df`` as a temporary view and run ``statement`` over it.

    Parameters are bound by Spark (``:name`` markers), never spliced into
    the text, so values cannot change the statement.
    """
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(statement, args=dict(args) if args else None)


def limit_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most ``n`` arbitrary rows, for a quick look; Spark stops reading once it has them."""
    return df.limit(n)


def state_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and departed rows per stay state, through the ``immigration_table`` view."""
    return sql_over_view(enriched_arrivals(spark, folder), STATE_DEPARTURES_SQL)


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of the analytic table."""
    return limit_preview(enriched_arrivals(spark, folder))


# The same statement over a table named enriched (DuckDB dialect).
STATE_DEPARTURES_OVER_ENRICHED_SQL = """
SELECT stay_state, count(*) AS n, count(departure_date) AS departed FROM enriched GROUP BY stay_state
"""
