"""Data-quality gates.

A gate computes its figures in one aggregate over the table (one scan for
all checked columns), turns them into a small table of results, and only
then raises if a figure is out of bounds.  The figures are returned as a
DataFrame so they can be logged or published whether or not the gate
passes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """A quality gate found a column or table out of bounds."""


def _col(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, null_count)`` for each listed column, in list order.

    NaN and empty strings are values, not NULLs.  All columns are counted in
    one aggregate, so the table is scanned once.
    """
    if not columns:
        raise ValueError("no columns to check")
    wide = df.agg(*[F.count_if(_col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("null_count"))
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*pairs)))


def first_failure(rows: Sequence, name_field: str, count_field: str) -> tuple[str, int] | None:
    """The first row, in order, whose count is above zero."""
    for row in rows:
        if row[count_field] is not None and row[count_field] > 0:
            return row[name_field], row[count_field]
    return None


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count NULLs in ``columns`` and raise naming the first column that has any.

    Returns the counts when every column passes.  An empty table passes.
    The table is scanned once: the returned counts are the collected ones,
    not a plan that would scan it again.
    """
    counts = null_counts(df, columns)
    rows = counts.collect()
    failed = first_failure(rows, "column_name", "null_count")
    if failed:
        column, n = failed
        raise DataQualityError(f"column {column!r} has {n} NULL values")
    return df.sparkSession.createDataFrame(rows, counts.schema)


def null_profile(df: DataFrame) -> DataFrame:
    """``(ordinal, column_name, null_count, row_count)`` for every column of ``df``.

    Never fails; meant for monitoring and the data dictionary.
    """
    columns = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
            F.col("rows").cast("bigint").alias("row_count"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*entries)))


# Default templated check: rows of a table whose key column is NULL.
# Names are bound as identifiers, never spliced into the text.
NULL_KEY_CHECK = "SELECT count(*) AS violations FROM IDENTIFIER(:table) WHERE IDENTIFIER(:column) IS NULL"


def default_key_column(table: str) -> str:
    """A table's key column: its name without the last letter, plus ``_id``."""
    return table[:-1] + "_id"


def table_checks(
    spark: SparkSession,
    tables: Sequence[str],
    sql_check: str = NULL_KEY_CHECK,
    key_columns: Mapping[str, str] | None = None,
    key_rule: Callable[[str], str] = default_key_column,
) -> DataFrame:
    """``(table_name, column_name, violations)`` per table, in list order.

    ``sql_check`` is run once per table with the named parameters ``:table``
    and ``:column``; ``violations`` is the first value of its first row.  A
    missing table or column fails when the check is analysed.
    """
    key_columns = dict(key_columns or {})
    parts = []
    for position, table in enumerate(tables):
        column = key_columns.get(table, key_rule(table))
        result = spark.sql(sql_check, args={"table": table, "column": column})
        first = result.columns[0]
        parts.append(
            result.limit(1).select(
                F.lit(position).alias("position"),
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                _col(first).cast("bigint").alias("violations"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("position").drop("position")


def check_tables_sql(
    spark: SparkSession,
    tables: Sequence[str],
    sql_check: str = NULL_KEY_CHECK,
    key_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``table_checks`` and raise naming the first table with violations."""
    results = table_checks(spark, tables, sql_check, key_columns)
    rows = results.collect()
    failed = first_failure(rows, "table_name", "violations")
    if failed:
        table, n = failed
        raise DataQualityError(f"the check of table {table!r} counts {n} violations")
    return spark.createDataFrame(rows, results.schema)
