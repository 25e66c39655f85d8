"""The clustered layout: the same rows, and few files for any value."""

import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest

from portolan.operators.clustering import files_to_read, write_clustered
from portolan.plans.clustered import CLUSTERED_BY, clustered_analytic_table


@pytest.mark.parametrize("tables", ["sf001", "sf01"])
def test_any_value_skips_most_files(spark, request, tables):
    found = clustered_analytic_table(spark, request.getfixturevalue(tables)).collect()
    for column in CLUSTERED_BY:
        shares = [r.files_read / r.files for r in found if r.column_name == column]
        assert sum(shares) / len(shares) <= 0.5


def test_footers_hold_the_ranges_that_are_counted(spark, scratch):
    # Made-up rows with a frequent value, copies and NULLs.
    rows = [(None if i % 11 == 0 else "x" if i % 3 else f"k{i % 17}", i * i % 23) for i in range(2000)]
    df = spark.createDataFrame(rows, "name string, n int")
    write_clustered(df, f"{scratch}/table", ["name", "n"], files=8)
    table = spark.read.parquet(f"{scratch}/table")
    assert Counter(map(tuple, table.collect())) == Counter(rows)

    parts = [pq.ParquetFile(f) for f in glob.glob(f"{scratch}/table/*.parquet")]
    stats = [p.metadata.row_group(0).column(0).statistics for p in parts if p.metadata.num_rows]
    found = {r.value: r for r in files_to_read(table, ["name"]).collect()}
    assert {v: r.row_count for v, r in found.items()} == Counter(name for name, _ in rows)
    for value, row in found.items():
        if value is None:
            assert row.files_read == sum(s.null_count > 0 for s in stats)
        else:
            assert row.files_read == sum(s.has_min_max and s.min <= value <= s.max for s in stats)
        assert row.files == len(stats)
    assert found["k0"].files_read < len(stats)


def test_empty_table(spark, scratch):
    write_clustered(spark.createDataFrame([], "name string, n int"), f"{scratch}/table", ["name", "n"])
    assert files_to_read(spark.read.schema("name string, n int").parquet(f"{scratch}/table"), ["name"]).count() == 0
