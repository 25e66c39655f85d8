"""Signed row changes of corrected lookups against both tables built in full."""

import pytest

from portolan.operators.enrich import enrich_arrivals
from portolan.operators.repairs import enrichment_changes
from portolan.plans.mending import apply_changes, keep_table, read_kept

import edge_tables as E
from duckdb_sql import normalise


@pytest.fixture(scope="module")
def tables(spark):
    """The hand-sized tables, and their lookups with a city renamed, one freed, a state gone, one new and one listed twice."""
    arrivals, airports, demographics, temperatures = E.edge_inputs(spark)
    moved = airports.selectExpr("iata_code", "CASE WHEN iata_code = 'BBB' THEN 'Alpha' WHEN iata_code = 'CCC' THEN 'Beta' ELSE municipality END AS municipality")
    states = demographics.where("state_code != 'NY'").selectExpr(
        "city", "CASE WHEN city = 'Two' THEN 'Kalifornia' ELSE state END AS state", "state_code", "median_age", "total_population", "foreign_born", "average_household_size"
    )
    new = states.limit(1).selectExpr("city", "'Zed' AS state", "'ZZ' AS state_code", "50D AS median_age", "7L AS total_population", "1L AS foreign_born", "1D AS average_household_size")
    return arrivals, [airports, demographics, temperatures], [moved, states.unionByName(new), temperatures]


def changes_of(df):
    return {tuple(r)[:-1]: r.change for r in df.collect()}


def test_changes_lead_from_one_table_to_the_other(spark, tables, scratch):
    arrivals, before, after = tables
    old, new = (normalise(enrich_arrivals(arrivals, *lookups).collect()) for lookups in (before, after))
    changes = enrichment_changes(arrivals, before, after)
    found = changes_of(changes)
    assert found == {row: new[row] - old[row] for row in old | new if new[row] != old[row]} and min(found.values()) < 0 < max(found.values())
    assert changes_of(enrichment_changes(arrivals, after, before)) == {row: -n for row, n in found.items()}
    assert changes_of(enrichment_changes(arrivals, before, before)) == {}

    root = f"{scratch}/kept"
    keep_table(enrich_arrivals(arrivals, *before), root)
    assert normalise(read_kept(spark, root).collect()) == old
    changes.write.parquet(f"{root}/changes/never-committed")
    assert normalise(read_kept(spark, root).collect()) == old
    assert apply_changes(spark, changes, root, "spelling")
    assert normalise(read_kept(spark, root).collect()) == new
    assert not apply_changes(spark, changes, root, "spelling")
    assert normalise(read_kept(spark, root).collect()) == new
    assert apply_changes(spark, enrichment_changes(arrivals, after, before), root, "back again")
    assert normalise(read_kept(spark, root).collect()) == old
