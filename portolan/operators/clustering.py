"""Files laid out along a space-filling curve, so that a question about one of several columns skips most of them.

Sorting by one column helps only questions about that one.  Here every
column's values are dealt to places of about equally many rows, in order,
and the bits of a row's places are interleaved.  Rows near each other on
that curve are near in all columns, so a file that holds a stretch of it
has a narrow range of each.  Parquet keeps those ranges in its footers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.operators.relational import bounded_broadcast, materialize

PLACE_BITS = 10
MIN_FILES = 64
ROWS_PER_FILE = 5_000_000


def _places(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each value of each column its rows and its place on the curve, the share of rows before the middle of its own.

    Returns the column's number, the values as ``_value0``, ``_value1`` and so on, of which only the column's own is set, ``_rows`` and ``_place``.
    """
    values = [f"_value{i}" for i in range(len(columns))]
    named = df.select(*[F.col(c).alias(v) for c, v in zip(columns, values)])
    # A grouping id has a bit for each column that its rows are not grouped by, the last column's lowest.
    ids = [2 ** len(columns) - 1 - 2**i for i in reversed(range(len(columns)))]
    number = F.array_position(F.array(*[F.lit(i).cast("bigint") for i in ids]), F.col("_left_out")) - 1
    counts = named.groupingSets([[v] for v in values], *values).agg(F.count(F.lit(1)).alias("_rows"), F.grouping_id().alias("_left_out"))
    everything = Window.partitionBy("_left_out")
    middle = F.sum("_rows").over(everything.orderBy(*values)) - F.col("_rows") / 2
    return counts.select(*values, number.alias("_number"), "_rows", F.floor(middle / F.sum("_rows").over(everything) * 2**PLACE_BITS).alias("_place"))


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], files: int | None = None) -> None:
    """Write ``df`` at ``path``, an unused one, so that single values of any of ``columns`` are found in few files.

    The columns should have far fewer distinct values than ``df`` has rows:
    their values are counted and ranked.  NULLs come first.  Without
    ``files``, their number follows the rows.
    """
    places = materialize(_places(df, columns))
    files = files or max(MIN_FILES, -(-(places.where("_number = 0").agg(F.sum("_rows")).first()[0] or 0) // ROWS_PER_FILE))
    placed = df
    for i, column in enumerate(columns):
        own = places.where(F.col("_number") == i).select(f"_value{i}", F.col("_place").alias(f"_place{i}"))
        placed = placed.join(bounded_broadcast(own), F.col(column).eqNullSafe(F.col(f"_value{i}")))
    bits = [
        F.shiftleft(F.shiftright(f"_place{i}", bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
        for bit in range(PLACE_BITS)
        for i in range(len(columns))
    ]
    along = placed.select(*df.columns, reduce(lambda a, b: a + b, bits).alias("_curve"))
    # Rows at one point of the curve may still be parted, so that a frequent combination doesn't end in one file.
    along.repartitionByRange(files, "_curve", F.xxhash64(*df.columns)).sortWithinPartitions("_curve").drop("_curve").write.parquet(path)


def files_to_read(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each value of ``columns``, its rows and the files whose range of that column includes it.

    ``table`` is read from files.  Returns column_name, value (as text),
    row_count, files_read and files.  Files that hold NULLs have to be read
    for NULL.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    held = materialize(
        table.select(F.col("_metadata.file_path").alias("file"), F.inline(entries))
        .groupBy("file", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    ranges = held.groupBy("file", "column_name", F.isnull("value")).agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    # A range opens at its least value and is over after its greatest: running sums tell how many are open at a value.
    none = F.lit(0).cast("bigint")
    events = (
        held.select("column_name", "value", "row_count", none.alias("opens"), none.alias("closes"))
        .unionByName(ranges.select("column_name", F.col("least").alias("value"), none.alias("row_count"), F.lit(1).alias("opens"), none.alias("closes")))
        .unionByName(ranges.select("column_name", F.col("greatest").alias("value"), none.alias("row_count"), none.alias("opens"), F.lit(1).alias("closes")))
    )
    values = events.groupBy("column_name", "value").agg(*[F.sum(c).alias(c) for c in ("row_count", "opens", "closes")])
    so_far = Window.partitionBy("column_name").orderBy("value")
    files = held.agg(F.count_distinct("file").alias("files"))
    return values.select(
        "column_name",
        "value",
        "row_count",
        (F.sum("opens").over(so_far) - F.sum("closes").over(so_far) + F.col("closes")).alias("files_read"),
    ).crossJoin(F.broadcast(files))
