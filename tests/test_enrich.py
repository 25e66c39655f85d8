import collections
import datetime as dt

import pytest

from portolan.operators.enrich import ANALYTIC_COLUMNS, enrich_arrivals, port_climate, state_profile
from portolan.plans import reports

from edge_tables import ARRIVALS, EXPECTED_ROWS, edge_inputs


@pytest.fixture(scope="module")
def edge(spark):
    return edge_inputs(spark)


@pytest.fixture(scope="module")
def enriched(edge):
    return enrich_arrivals(*edge)


def test_state_profile_means(edge):
    _, _, demographics, _ = edge
    rows = {r.state_code: r for r in state_profile(demographics).collect()}
    ca = rows["CA"]
    assert (ca.avg_population, ca.avg_foreign_born, ca.avg_household_size, ca.avg_median_age) == (200.0, 10.0, 2.5, 32.0)
    assert rows["NY"].avg_population == 500.0


def test_row_count_and_columns(enriched):
    assert enriched.columns == ANALYTIC_COLUMNS
    assert enriched.count() == EXPECTED_ROWS == 10


def test_each_arrival_yields_its_rows(edge):
    arrivals, airports, demographics, temperatures = edge
    for i, row in enumerate(ARRIVALS):
        one = arrivals.where(f"cicid = {i + 1}")
        assert enrich_arrivals(one, airports, demographics, temperatures).count() == row[6], row[7]


def test_unknown_state_keeps_null_means(enriched):
    zz = enriched.where("stay_state = 'ZZ'").collect()
    assert len(zz) == 1 and zz[0].avg_population is None and zz[0].origin_city == "Alpha"


def test_city_in_two_countries_multiplies(enriched):
    ny = sorted((r.origin_country, r.origin_avg_temperature, r.departure_date) for r in enriched.where("stay_state = 'NY'").collect())
    assert ny == [("Canada", 7.0, None), ("United States", 12.0, None)]


def test_port_climate_collapses_copies(edge):
    _, airports, _, temperatures = edge
    rows = collections.Counter(tuple(r) for r in port_climate(airports, temperatures).collect())
    assert rows[("AAA", 4, "Alpha", "France", 10.0)] == 1
    assert all(v == 1 for v in rows.values())
    assert not any(r[0] == "AAA" and r[1] == 5 for r in rows)


def test_reports_on_edge_rows(enriched):
    r1 = [tuple(r) for r in reports.origin_temperature_report(enriched).collect()]
    assert r1 == [(3, "France", 10.0), (1, "Canada", 7.0)]
    r2 = [tuple(r) for r in reports.top_states_report(enriched).collect()]
    assert r2 == [(7, "CA", 10.0), (2, "NY", 50.0), (1, "ZZ", None)]
    assert [tuple(r) for r in reports.winter_tourists_report(enriched).collect()] == [(1, "France")]
    assert [tuple(r) for r in reports.summer_students_report(enriched).collect()] == [(2, "France")]


def test_enrichment_plan_keeps_the_fact_table_unshuffled(enriched):
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_dates_decode_in_output(enriched):
    first = enriched.where("stay_state = 'ZZ'").first()
    assert first.arrival_date == dt.date(2016, 4, 1) and first.departure_date == dt.date(2016, 4, 2)


def test_null_gate_on_the_analytic_table(enriched):
    from portolan.operators.quality import DataQualityError, check_not_null
    from portolan.plans.publish import REQUIRED_COLUMNS

    assert [r.null_count for r in check_not_null(enriched, REQUIRED_COLUMNS).collect()] == [0, 0, 0]
    with pytest.raises(DataQualityError, match="'departure_date' has 2 NULL"):
        check_not_null(enriched, ["departure_date", "avg_population"])


def test_extra_columns_ride_along_without_changing_rows(edge):
    carried = enrich_arrivals(*edge, extra_columns=["biryear", "gender"])
    assert carried.columns == ANALYTIC_COLUMNS + ["biryear", "gender"]
    assert collections.Counter(tuple(r)[:13] for r in carried.collect()) == collections.Counter(
        map(tuple, enrich_arrivals(*edge).collect())
    )
    assert {(r.biryear, r.gender) for r in carried.collect()} == {(1980.0, "F")}
