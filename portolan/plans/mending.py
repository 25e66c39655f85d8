"""A kept analytic table that takes corrections as signed rows instead of being rebuilt.

Under the table's folder lie the table as first written, the changes of each
correction, and one small commit per correction.  Readers see a correction
whole once its commit is there: a run that fails before changes nothing, and
one that is repeated under its name is recognised.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.repairs import net_changes, row_identity
from portolan.sources.lake import write_table

_COMMIT = "correction string, part string"


def keep_table(table: DataFrame, root: str) -> None:
    """Write ``table`` as the first state of a kept table; an existing one is refused."""
    write_table(table, f"{root}/first")


def _commits(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    try:
        return [tuple(row) for row in spark.read.schema(_COMMIT).parquet(f"{root}/commits").distinct().collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def apply_changes(spark: SparkSession, changes: DataFrame, root: str, correction: str) -> bool:
    """Add the signed rows of one ``correction``; false if it was applied before.  One run at a time."""
    if any(name == correction for name, _ in _commits(spark, root)):
        return False
    part = uuid.uuid4().hex
    changes.write.parquet(f"{root}/changes/{part}")
    spark.createDataFrame([(correction, part)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return True


def read_kept(spark: SparkSession, root: str) -> DataFrame:
    """The table after all committed corrections.

    Rows that no correction touched are passed on as they are.  Of the
    others, equal rows are counted and come as often as the changes leave.
    """
    first = spark.read.parquet(f"{root}/first")
    parts = [f"{root}/changes/{part}" for _, part in _commits(spark, root)]
    if not parts:
        return first
    columns = first.columns
    changes = net_changes(spark.read.parquet(*parts), columns)
    same = [F.col(f"touched.{c}").eqNullSafe(F.col(f"held.{c}")) for c in columns]
    touched = changes.select(*row_identity(columns)).alias("touched")
    named = first.select(F.struct(*columns).alias("row"), *row_identity(columns)).alias("held")
    untouched = named.join(touched, same, "left_anti").select("row.*")
    counted = named.join(touched, same, "left_semi").select("row.*", F.lit(1).alias("change"))
    left = net_changes(counted.unionByName(changes), columns)
    return untouched.unionByName(left.select(*columns, F.explode(F.sequence(F.lit(1), F.col("change"))).alias("copy")).drop("copy"))
