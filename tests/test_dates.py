import datetime as dt
import math

from pyspark.sql import functions as F

from portolan.functions.dates import month_of_year, sas_date

# (SAS day number, expected date)
VECTORS = [
    (0.0, dt.date(1960, 1, 1)),
    (0.9, dt.date(1960, 1, 1)),
    (-0.5, dt.date(1959, 12, 31)),
    (-1.0, dt.date(1959, 12, 31)),
    (3653.0, dt.date(1970, 1, 1)),
    (20454.0, dt.date(2016, 1, 1)),
    (20513.0, dt.date(2016, 2, 29)),
    (20819.0, dt.date(2016, 12, 31)),
    (-715509.0, dt.date(1, 1, 1)),
    (2936549.0, dt.date(9999, 12, 31)),
    (2936550.0, None),
    (-715510.0, None),
    (1e12, None),
    (math.nan, None),
    (None, None),
]


def test_sas_date_vectors(spark):
    df = spark.createDataFrame([(float(i), x) for i, (x, _) in enumerate(VECTORS)], "i double, x double")
    got = dict(df.select("i", sas_date("x").alias("d")).collect())
    for i, (x, want) in enumerate(VECTORS):
        assert got[float(i)] == want, (x, got[float(i)], want)


def test_month_of_year_follows_the_date(spark):
    df = spark.createDataFrame([(20513.0,), (None,)], "x double")
    rows = df.select(month_of_year(sas_date("x")).alias("m")).collect()
    assert [r.m for r in rows] == [2, None]


def test_decode_is_a_native_expression(spark):
    df = spark.createDataFrame([(1.0,)], "x double").select(sas_date("x").alias("d"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.schema["d"].dataType.simpleString() == "date"
    assert F.col("x") is not None


def test_sas_date_matches_python_date_arithmetic(spark):
    from hypothesis import given, settings, HealthCheck
    from hypothesis import strategies as st

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.one_of(st.floats(-716000, 2937000), st.just(math.nan)), min_size=1, max_size=50))
    def check(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
        got = dict(df.select("i", sas_date("x").alias("d")).collect())
        for i, x in enumerate(values):
            if math.isnan(x) or x < -715509 or x >= 2936550:
                want = None
            else:
                want = dt.date(1960, 1, 1) + dt.timedelta(days=math.floor(x))
            assert got[i] == want, (x, got[i], want)

    check()
