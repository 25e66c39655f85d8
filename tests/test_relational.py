import datetime as dt

from pyspark.sql import functions as F

from portolan.operators.relational import (
    bounded_broadcast,
    count_where,
    drop_missing,
    filter_codes,
    filter_date_range,
    filter_year,
    group_avg_numeric,
    group_count,
    top_k,
    top_k_per_group,
    union_all,
)


def test_drop_missing_drops_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None), (3.0, "")], "t double, c string")
    assert sorted(r.t for r in drop_missing(df, ["t", "c"]).collect()) == [1.0, 3.0]


def test_filters(spark):
    df = spark.createDataFrame(
        [(dt.date(2011, 12, 31), "France", 2.0), (dt.date(2012, 1, 1), "United States", 2.0),
         (dt.date(2012, 12, 31), None, 2.0), (dt.date(2013, 1, 1), "Canada", None)],
        "d date, origin_country string, visa_code double",
    )
    assert filter_year(df, "d", 2012).count() == 2
    assert filter_date_range(df, "d", "2011-12-31", "2012-01-01").count() == 2
    assert [r.origin_country for r in filter_codes(df).collect()] == ["France", "Canada"]
    assert [r.origin_country for r in filter_codes(df, visa=2).collect()] == ["France"]


def test_group_count_and_top_k_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), ("b",), (None,), (None,)], "k string")
    counts = group_count(df, ["k"], "n")
    assert [tuple(r) for r in top_k(counts, "n", ["k"], 2).collect()] == [("a", 2), ("b", 2)]
    assert [tuple(r) for r in top_k(counts, "n", ["k"], 10).collect()] == [("a", 2), ("b", 2), (None, 2), ("c", 1)]
    ranked = top_k_per_group(counts.withColumn("g", F.lit(1)), ["g"], "n", ["k"], 2)
    assert [(r.k, r.top_rank) for r in ranked.orderBy("top_rank").collect()] == [("a", 1), ("b", 2)]


def test_count_where(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert count_where(df, F.col("x").isNull(), "n").first().n == 1


def test_group_avg_numeric(spark):
    df = spark.createDataFrame([("CA", "x", 1, 2.0), ("CA", "y", 3, None), ("NY", "z", None, None)],
                               "state string, city string, pop int, size double")
    got = {r.state: (r.avg_pop, r.avg_size) for r in group_avg_numeric(df, ["state"]).collect()}
    assert got == {"CA": (2.0, 2.0), "NY": (None, None)}


def test_union_all_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2, True), ("y", 2, True)], "v string, id int, extra boolean")
    out = union_all([a, b], ["id", "v"])
    assert out.columns == ["id", "v"] and out.count() == 3


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    left = spark.range(1000)
    plan = left.join(bounded_broadcast(big, max_rows=50), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    plan = left.join(bounded_broadcast(small, max_rows=50), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()
