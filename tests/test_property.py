"""The one-pass enrichment agrees with its SQL statement on random small tables."""

import datetime as dt

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from portolan.operators.enrich import enrich_arrivals
from portolan.plans.analytic import ENRICHED_ARRIVALS_SQL

from duckdb_sql import normalise

PORTS = st.sampled_from(["AAA", "BBB", "CCC", None])
CITIES = st.sampled_from(["Alpha", "Beta", "Alpha ", None])
STATES = st.sampled_from(["CA", "NY", "ZZ", "ca", None])
DAYS = st.one_of(st.none(), st.integers(20454, 20819).map(float), st.just(20500.75), st.just(float("nan")), st.just(3e6))

SCHEMAS = {
    "arrivals": ("arrdate double, depdate double, i94mon double, i94visa double, i94port string, i94addr string",
                 st.tuples(DAYS, DAYS, st.sampled_from([1.0, 4.0, None]), st.sampled_from([1.0, 2.0, 3.0, None]), PORTS, STATES)),
    "airports": ("iata_code string, municipality string", st.tuples(PORTS, CITIES)),
    "demographics": ("state string, state_code string, median_age double, total_population bigint, foreign_born bigint, "
                     "average_household_size double",
                     st.tuples(st.sampled_from(["California", "Calif", "New York"]), STATES, st.sampled_from([30.0, None]),
                               st.sampled_from([100, 250, None]), st.sampled_from([5, None]), st.sampled_from([2.5, None]))),
    "temperatures": ("dt date, average_temperature double, city string, country string",
                     st.tuples(st.dates(dt.date(2011, 11, 1), dt.date(2013, 2, 1)).map(lambda d: d.replace(day=1)),
                               st.sampled_from([10.0, 12.5, -3.25, None]), CITIES, st.sampled_from(["France", "Canada", None]))),
}


def tables():
    return st.fixed_dictionaries({name: st.lists(rows, max_size=10) for name, (_, rows) in SCHEMAS.items()})


@settings(max_examples=20, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables())
def test_job_equals_its_statement(spark, data):
    dfs = {name: spark.createDataFrame(data[name], SCHEMAS[name][0]) for name in SCHEMAS}
    got = enrich_arrivals(dfs["arrivals"], dfs["airports"], dfs["demographics"], dfs["temperatures"]).collect()
    con = duckdb.connect()
    for name, df in dfs.items():
        arrow = pa.Table.from_pylist([r.asDict() for r in df.collect()], schema=df.toArrow().schema)
        con.register(f"{name}_rows", arrow)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_rows")
    want = con.execute(ENRICHED_ARRIVALS_SQL).fetchall()
    assert normalise(got) == normalise(want), data
