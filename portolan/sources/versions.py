"""Tables kept in versions, of which readers see the last one committed.

A run writes its version beside the earlier ones and makes it current with
one small commit file.  A run that fails before leaves the table as it was,
and earlier versions stay readable.  One run at a time may commit.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_COMMIT = "number bigint, version string"


class Version(NamedTuple):
    number: int
    version: str

    @property
    def label(self) -> str:
        """What the run named its version."""
        return self.version.rpartition("-")[0]


def versions(spark: SparkSession, root: str) -> list[Version]:
    """The committed versions of the table under ``root``, oldest first."""
    try:
        commits = spark.read.schema(_COMMIT).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(Version(*row) for row in commits.collect())


def version_path(root: str, version: Version) -> str:
    return f"{root}/versions/{version.version}"


def write_version(table: DataFrame, root: str, label: str = "") -> Version:
    """Write ``table`` as a new version that nobody sees until it is committed."""
    held = versions(table.sparkSession, root)
    number = held[-1].number + 1 if held else 1
    new = Version(number, f"{label or format(number, '06d')}-{uuid.uuid4().hex}")
    table.write.parquet(version_path(root, new))
    return new


def commit_version(spark: SparkSession, root: str, version: Version) -> None:
    """Make a written version the current one."""
    spark.createDataFrame([tuple(version)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as last committed; None before the first commit."""
    held = versions(spark, root)
    return spark.read.parquet(version_path(root, held[-1])) if held else None
