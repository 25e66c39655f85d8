"""Writing and landing tables in the lake.

Tables are Parquet directories written by Spark's commit protocol: a
failed write job leaves no committed output, so readers never see half a
table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``df`` as an unpartitioned Parquet table at ``path``.

    Without ``replace`` an existing path is an error and stays untouched;
    with it, Spark's overwrite mode replaces the target whole.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet table at ``path``."""
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared folder a
    cluster names for job state, so every executor can reach it.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir or pass an explicit output path")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def land_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
    replace: bool = True,
) -> DataFrame:
    """Land the raw file (or directory of files) ``source`` as a Parquet table at ``target``.

    By default an existing target is replaced whole; with ``replace=False``
    an existing target is an error and stays untouched.  Returns the landed
    table, read back.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    write_table(reader.load(source), target, replace=replace)
    return read_table(spark, target)


def landing_summary(spark: SparkSession, landed: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, column_count)`` of each landed table, in order.

    Row counts are computed by Spark over the landed tables; nothing but
    the counts reaches the driver.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in landed.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
