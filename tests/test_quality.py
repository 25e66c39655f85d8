import math

import pytest

from portolan.operators.quality import (
    DataQualityError,
    check_not_null,
    check_tables_sql,
    default_key_column,
    null_counts,
    null_profile,
    table_checks,
)


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up arrival rows with NULL, NaN and empty values and one repeated row.
    rows = [
        (1, 20545.0, "CA", "M"),
        (2, None, "NY", None),
        (3, math.nan, None, ""),
        (3, math.nan, None, ""),
        (4, 20550.0, "", "F"),
    ]
    return spark.createDataFrame(rows, "cicid bigint, depdate double, i94addr string, gender string")


def test_null_counts_in_list_order(dirty):
    rows = [tuple(r) for r in null_counts(dirty, ["gender", "depdate", "i94addr"]).collect()]
    # NaN and empty strings are values; copies count twice.
    assert rows == [("gender", 1), ("depdate", 1), ("i94addr", 2)]


def test_gate_names_first_failing_column(dirty):
    with pytest.raises(DataQualityError, match="'depdate' has 1 NULL"):
        check_not_null(dirty, ["cicid", "depdate", "i94addr"])
    with pytest.raises(DataQualityError, match="'i94addr' has 2 NULL"):
        check_not_null(dirty, ["i94addr", "depdate"])


def test_gate_passes_clean_and_empty_tables(dirty):
    assert [tuple(r) for r in check_not_null(dirty, ["cicid"]).collect()] == [("cicid", 0)]
    empty = dirty.where("cicid < 0")
    assert [r.null_count for r in check_not_null(empty, ["depdate", "gender"]).collect()] == [0, 0]


def test_gate_scans_once(dirty):
    plan = null_counts(dirty, ["depdate", "i94addr", "gender"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1


def test_null_profile_covers_every_column(dirty):
    rows = null_profile(dirty).collect()
    assert [r.ordinal for r in rows] == [1, 2, 3, 4]
    assert {r.column_name: r.null_count for r in rows} == {"cicid": 0, "depdate": 1, "i94addr": 2, "gender": 1}
    assert {r.row_count for r in rows} == {5}


def test_key_column_rule():
    assert default_key_column("events") == "event_id"
    assert default_key_column("pages") == "page_id"


def test_table_checks_bind_names_and_fail_on_violations(spark):
    spark.createDataFrame([(1,), (2,)], "event_id bigint").createOrReplaceTempView("events")
    spark.createDataFrame([(1,), (None,), (None,)], "page_id bigint").createOrReplaceTempView("pages")
    rows = [tuple(r) for r in table_checks(spark, ["events", "pages"]).collect()]
    assert rows == [("events", "event_id", 0), ("pages", "page_id", 2)]
    with pytest.raises(DataQualityError, match="'pages' counts 2"):
        check_tables_sql(spark, ["events", "pages"])
    assert check_tables_sql(spark, ["events"]).first().violations == 0
    custom = check_tables_sql(spark, ["pages"], key_columns={"pages": "page_id"},
                              sql_check="SELECT count(*) FROM IDENTIFIER(:table) WHERE IDENTIFIER(:column) > 5")
    assert custom.first().violations == 0


def test_missing_table_or_column_is_an_error(spark):
    spark.createDataFrame([(1,)], "event_id bigint").createOrReplaceTempView("events")
    with pytest.raises(Exception):
        table_checks(spark, ["no_such_tables"]).collect()
    with pytest.raises(Exception):
        table_checks(spark, ["events"], key_columns={"events": "missing_id"}).collect()


def test_gate_names_the_departure_date_of_landed_arrivals(spark, sf001):
    from portolan.operators.quality import DataQualityError, check_not_null
    from portolan.sources.tables import read_table

    arrivals = read_table(spark, sf001, "arrivals")
    n = arrivals.where("depdate IS NULL").count()
    with pytest.raises(DataQualityError, match=f"'depdate' has {n} NULL"):
        check_not_null(arrivals, ["cicid", "depdate", "i94addr"])
