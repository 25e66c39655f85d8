import collections
import random

import pytest

from portolan.operators.heavy_hitters import heavy_hitters


def brute_force(keys):
    return collections.Counter(keys)


def check_bounds(got, exact, n, support, eps):
    must = {k for k, c in exact.items() if c > support * n}
    never = {k for k, c in exact.items() if c < (support - eps) * n}
    assert must <= set(got), must - set(got)
    assert not set(got) & never
    for key, estimate in got.items():
        assert exact[key] - eps * n <= estimate <= exact[key]


@pytest.mark.parametrize("fan_in", [2, 64])
def test_bounds_hold_on_skewed_keys(spark, fan_in):
    rng = random.Random(7)
    # One hot key with a third of the rows, a NULL key, a few warm keys and a long tail.
    keys = ["HOT"] * 3000 + [None] * 400 + [f"W{i}" for i in range(8) for _ in range(150)]
    keys += [f"T{rng.randrange(3000)}" for _ in range(4400)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(13)
    support, eps = 0.01, 0.002
    got = {r.k: r.n for r in heavy_hitters(df, "k", "n", support, eps, fan_in=fan_in).collect()}
    check_bounds(got, brute_force(keys), len(keys), support, eps)
    assert got["HOT"] >= 3000 - eps * len(keys) and None in got


def test_tight_summary_still_bounded(spark):
    rng = random.Random(11)
    keys = [f"k{int(rng.paretovariate(1.2))}" for _ in range(6000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(9)
    support, eps = 0.05, 0.02
    got = {r.k: r.n for r in heavy_hitters(df, "k", "n", support, eps, fan_in=3).collect()}
    check_bounds(got, brute_force(keys), len(keys), support, eps)


def test_empty_input_reports_nothing(spark):
    df = spark.createDataFrame([], "k string")
    assert heavy_hitters(df, "k", "n").collect() == []


def test_rejects_bad_parameters(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        heavy_hitters(df, "k", "n", support=0.01, eps=0.02)


def test_registered_sketches_meet_their_bounds_on_lake_tables(spark, sf01):
    from portolan.plans import analytic, sketches
    from portolan.sources.tables import read_table

    enriched = analytic.enriched_arrivals(spark, sf01)
    exact = {r.stay_state: r["count"] for r in enriched.groupBy("stay_state").count().collect()}
    got = {r.stay_state: r.visits_estimate for r in sketches.approx_top_states(spark, sf01).collect()}
    check_bounds(got, exact, sum(exact.values()), sketches.SUPPORT, sketches.EPS)
    arrivals = read_table(spark, sf01, "arrivals")
    exact = {r.i94port: r["count"] for r in arrivals.groupBy("i94port").count().collect()}
    got = {r.i94port: r.rows_estimate for r in sketches.approx_top_ports(spark, sf01).collect()}
    check_bounds(got, exact, sum(exact.values()), sketches.SUPPORT, sketches.EPS)


def test_bounds_hold_on_random_key_lists(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.sampled_from([f"k{i}" for i in range(40)]))

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(keys, min_size=1, max_size=400), st.integers(1, 7))
    def check(values, parts):
        df = spark.createDataFrame([(k,) for k in values], "k string").repartition(parts)
        support, eps = 0.1, 0.05
        got = {r.k: r.n for r in heavy_hitters(df, "k", "n", support, eps, fan_in=2).collect()}
        check_bounds(got, brute_force(values), len(values), support, eps)

    check()
