import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from portolan.sources.delimited import scan_csv, write_csv
from portolan.sources.lake import land_dataset, read_table, write_table

SOURCE_COLUMNS = ["arrdate", "depdate", "i94mon", "i94visa", "i94port", "i94addr", "biryear", "gender"]


def _file(path, table):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def _arrivals(n, start):
    return pa.table(
        {
            "cicid": pa.array(range(start, start + n), pa.int64()),
            "arrdate": pa.array([20545.0 + i for i in range(n)]),
            "depdate": pa.array([None] + [float("nan")] + [20550.0] * (n - 2)),
            "i94mon": pa.array([4.0] * n),
            "i94visa": pa.array([2.0] * n),
            "i94port": pa.array(["NSC"] * n),
            "i94addr": pa.array(["CA", "ny "] + ["CA"] * (n - 2)),
            "biryear": pa.array([1980.0] * n),
            "gender": pa.array(["M", None] + ["F"] * (n - 2)),
        }
    )


def test_csv_round_trip_keeps_values(spark, scratch):
    # Made-up city rows with separators, quotes, blanks, decomposed accents and NULLs.
    rows = [
        ("Saint-Jean; Nord", "Québec", 30.5, 100, None),
        ('Ale "Big" Town', "Ohio ", None, 7, 1.25),
        (" Padded", "", 41.0, None, 2.0),
        ("München", "NFD", 39.0, 2147483647, 3.0),
        ("München", "NFD", 39.0, 2147483647, 3.0),
    ]
    df = spark.createDataFrame(rows, "city string, state string, median_age double, total_population int, household double")
    path = os.path.join(scratch, "demo.csv")
    write_csv(df, path, ";", single_file=True)
    back = scan_csv(spark, path, ";")
    assert back.dtypes == [("city", "string"), ("state", "string"), ("median_age", "double"),
                           ("total_population", "int"), ("household", "double")]
    # An empty string reads back as NULL; everything else is kept as written.
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)
    typed = scan_csv(spark, path, ";", "city string, state string, median_age double, total_population bigint, household double")
    assert typed.schema["total_population"].dataType.simpleString() == "bigint"


def test_write_refuses_existing_path_and_land_replaces(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    target = os.path.join(scratch, "t")
    write_table(df, target)
    with pytest.raises(Exception):
        write_table(df, target)
    assert read_table(spark, target).count() == 2
    src = os.path.join(scratch, "src.csv")
    write_csv(df, src)
    opts = {"header": "true", "inferSchema": "true"}
    landed = os.path.join(scratch, "landed")
    assert land_dataset(spark, src, landed, "csv", opts).count() == 2
    assert land_dataset(spark, src, landed, "csv", opts).count() == 2  # replaced, not doubled
    with pytest.raises(Exception):
        land_dataset(spark, src, landed, "csv", opts, replace=False)
    assert read_table(spark, landed).count() == 2
