"""SAS7BDAT files read on the cluster, one file per task.

Spark has no SAS7BDAT source, so the read is a Spark job over the file
list: a one-row-per-partition DataFrame of paths (``spark.range`` with one
partition per file, joined by broadcast to the paths, which keeps that
partitioning), and ``mapInArrow`` that opens each file on the executor and
decodes it in chunks with ``pandas.read_sas``.  Memory per task is one
chunk, never a whole file; rows leave as Arrow batches.

Numbers are SAS doubles; declared ``bigint`` columns are cast, and declared
``timestamp_ntz`` or ``date`` columns are decoded from SAS seconds or days.
Blank strings are missing values in SAS and arrive as NULL, as do SAS
missing numbers; trailing blanks are not stored.  Text is decoded with
``encoding`` (``"infer"`` takes the encoding named in the file header).
RLE- and RDC-compressed files are decoded as well as plain ones.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portolan.sources.landing import EmptyLandingError, prefix_glob

# The decoder runs on workers that may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows decoded per chunk on the executor.
CHUNK_ROWS = 50_000


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _to_arrow(frame, schema: pa.Schema) -> pa.RecordBatch:
    import numpy as np
    import pandas as pd

    arrays = []
    for field in schema:
        values = frame[field.name] if field.name in frame.columns else pd.Series([None] * len(frame))
        if pa.types.is_string(field.type):
            clean = values.where(values.notna(), None).astype(object)
            arrays.append(pa.array(clean.tolist(), pa.string()))
        elif pa.types.is_timestamp(field.type):
            seconds = pd.to_numeric(values, errors="coerce")
            stamps = pd.Timestamp("1960-01-01") + pd.to_timedelta(seconds, unit="s")
            arrays.append(pa.array(stamps, field.type, from_pandas=True))
        elif pa.types.is_date(field.type):
            days = pd.to_numeric(values, errors="coerce")
            dates = pd.Timestamp("1960-01-01") + pd.to_timedelta(np.floor(days), unit="D")
            arrays.append(pa.array(dates.dt.date, field.type, from_pandas=True))
        elif pa.types.is_integer(field.type):
            numbers = pd.to_numeric(values, errors="coerce")
            arrays.append(pa.array(numbers.round().astype("Int64"), field.type, from_pandas=True))
        else:
            arrays.append(pa.array(pd.to_numeric(values, errors="coerce"), field.type, from_pandas=True))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _decoder(schema: pa.Schema, path_column: str | None, encoding: str, chunk_rows: int):
    def decode(batches):
        from pandas.io.sas.sas7bdat import SAS7BDATReader

        data_schema = pa.schema([f for f in schema if f.name != path_column])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with _open(path) as handle:
                    # Dates stay SAS numbers here; declared types decode them.
                    reader = SAS7BDATReader(handle, encoding=encoding, chunksize=chunk_rows, convert_dates=False)
                    with reader:
                        for chunk in reader:
                            out = _to_arrow(chunk, data_schema)
                            if path_column:
                                out = out.append_column(path_column, pa.array([path] * out.num_rows, pa.string()))
                            yield out

    return decode


def sas_files(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Paths of the files under ``root`` whose relative path starts with ``prefix``.

    Listing is a Spark job over file metadata; file contents are not read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix_glob(root, prefix))
    paths = sorted(r.path for r in listing.select("path").collect())
    if not paths:
        raise EmptyLandingError(f"no file under {root!r} starts with {prefix!r}")
    return paths


def scan_sas7bdat(
    spark: SparkSession,
    paths: list[str],
    schema: StructType | str,
    path_column: str | None = None,
    encoding: str = "utf-8",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Rows of the SAS7BDAT files ``paths``, typed by ``schema``, one file per task.

    Columns of ``schema`` missing from a file are NULL; other file columns
    are dropped.  With ``path_column`` each row carries its file's path.
    """
    if not paths:
        raise ValueError("no SAS files to read")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    out_schema = schema if not path_column else StructType(schema.fields + StructType.fromDDL(f"{path_column} string").fields)
    listing = spark.createDataFrame(list(enumerate(paths)), "id long, path string")
    # One partition per file: a broadcast join keeps the range's partitioning.  The list, which the calling process
    # holds already, is broadcast at any length, since a shuffle would put many files into one task.
    tasks = spark.range(0, len(paths), 1, len(paths)).join(F.broadcast(listing), "id").select("path")
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType.simpleString())) for f in out_schema.fields])
    return tasks.mapInArrow(_decoder(arrow_schema, path_column, encoding, chunk_rows), out_schema)


def _arrow_type(spark_type: str) -> pa.DataType:
    return {
        "string": pa.string(),
        "double": pa.float64(),
        "float": pa.float32(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "timestamp_ntz": pa.timestamp("us"),
        "date": pa.date32(),
    }[spark_type]


def scan_sas_prefix(
    spark: SparkSession,
    root: str,
    prefix: str,
    schema: StructType | str,
    path_column: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Every SAS7BDAT file under ``root`` whose relative path starts with ``prefix``."""
    return scan_sas7bdat(spark, sas_files(spark, root, prefix), schema, path_column, encoding)

