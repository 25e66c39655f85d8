import collections
import datetime as dt

import pytest

from portolan.operators import diagnostics as D
from portolan.operators.enrich import enrich_arrivals

from edge_tables import ARRIVALS, edge_inputs

# First failing reason of each edge arrival, by row; None where it is kept.
EXPECTED_REASONS = {
    5: "no_state",
    6: "no_port",
    7: "no_city",
    8: "no_port",
    9: "no_reading",
    10: "no_arrival_date",
}


@pytest.fixture(scope="module")
def edge(spark):
    return edge_inputs(spark)


def test_reject_reasons(edge):
    arrivals, airports, _, temperatures = edge
    got = {r.cicid: r.reason for r in D.enrichment_rejects(arrivals, airports, temperatures).collect()}
    assert got == EXPECTED_REASONS


def test_rejects_and_kept_rows_partition_the_arrivals(edge):
    arrivals, airports, demographics, temperatures = edge
    rejected = {r.cicid for r in D.enrichment_rejects(arrivals, airports, temperatures).collect()}
    kept = {i + 1 for i, row in enumerate(ARRIVALS) if row[6] > 0}
    assert rejected.isdisjoint(kept)
    assert rejected | kept == set(range(1, len(ARRIVALS) + 1))
    assert enrich_arrivals(arrivals, airports, demographics, temperatures).count() == sum(r[6] for r in ARRIVALS)


def test_arrivals_with_city_keeps_one_row_per_airport_row(edge):
    arrivals, airports, _, _ = edge
    rows = collections.Counter((r.cicid, r.municipality) for r in D.arrivals_with_city(arrivals, airports).collect())
    assert rows[(1, "Alpha")] == 2  # AAA is on two airport rows
    assert rows[(7, None)] == 1  # CCC has no municipality
    assert rows[(6, None)] == 1  # ZZZ is unknown
    assert not any(c == 5 for c, _ in rows)  # no state


def test_unmatched_ports_include_null(edge):
    arrivals, airports, _, _ = edge
    got = {r.i94port: r.arrivals for r in D.unmatched_ports(arrivals, airports).collect()}
    assert got == {"ZZZ": 1, "CCC": 1, None: 1}


def test_port_month_fanout(edge):
    arrivals, airports, _, temperatures = edge
    got = {(r.i94port, r.month): (r.arrivals, r.matches) for r in D.port_month_fanout(arrivals, airports, temperatures).collect()}
    assert got[("AAA", 4)] == (3, 1)
    assert got[("BBB", 4)] == (1, 2)
    assert got[("AAA", 5)] == (1, 0)
    assert got[("CCC", 4)] == (1, 0)


def test_code_conflicts(spark):
    demographics = spark.createDataFrame(
        [("A", "Texas", "TX"), ("B", "texas", "TX"), ("B", "texas", "TX"), ("C", "Ohio", "OH")],
        "city string, state string, state_code string",
    )
    assert [tuple(r) for r in D.state_code_conflicts(demographics).collect()] == [("TX", 2, 3)]
    # Made-up airport rows: one code on two rows with the same city spelled two ways.
    airports = spark.createDataFrame(
        [("AAA", "Alpha"), ("AAA", "Alpha "), ("BBB", "Beta"), (None, "x"), (None, "y")],
        "iata_code string, municipality string",
    )
    assert [tuple(r) for r in D.airport_code_conflicts(airports).collect()] == [("AAA", 2, 2)]


def test_landing_file_audit(spark):
    # Made-up landed records: a copy, a late record, a missing arrival date and a re-sent file.
    rows = [
        (1, 20545.0, "i94/2016/04/i94_201604_sub0_p000.sas7bdat", dt.datetime(2016, 5, 2, 10)),
        (1, 20545.0, "i94/2016/04/i94_201604_sub0_p000.sas7bdat", dt.datetime(2016, 5, 2, 10)),
        (2, 20514.0, "i94/2016/04/i94_201604_sub0_p000.sas7bdat", dt.datetime(2016, 5, 2, 11)),
        (3, None, "i94/2016/04/i94_201604_sub0_p000.sas7bdat", dt.datetime(2016, 5, 2, 12)),
        (2, 20514.0, "i94/2016/05/i94_201605_resend_p000.sas7bdat", dt.datetime(2016, 6, 9, 8)),
    ]
    df = spark.createDataFrame(rows, "cicid bigint, arrdate double, source_file string, received_at timestamp_ntz")
    got = {r.source_file: tuple(r)[1:] for r in D.landing_file_audit(df).collect()}
    assert got["i94/2016/04/i94_201604_sub0_p000.sas7bdat"] == (4, 3, 1, dt.datetime(2016, 5, 2, 10), dt.datetime(2016, 5, 2, 12))
    assert got["i94/2016/05/i94_201605_resend_p000.sas7bdat"] == (1, 1, 1, dt.datetime(2016, 6, 9, 8), dt.datetime(2016, 6, 9, 8))


def test_resent_records(spark):
    # Made-up records: record 1 is copied inside a file and delivered again in a later resend file.
    rows = [
        (1, "i94/2016/04/i94_201604_sub0_p000.sas7bdat", dt.datetime(2016, 5, 2, 10)),
        (1, "i94/2016/04/i94_201604_sub0_p000.sas7bdat", dt.datetime(2016, 5, 2, 10)),
        (2, "i94/2016/04/i94_201604_sub0_p000.sas7bdat", dt.datetime(2016, 5, 2, 11)),
        (1, "i94/2016/05/i94_201605_resend_p000.sas7bdat", dt.datetime(2016, 6, 2, 10, 30)),
        (1, "i94/2016/05/i94_201605_resend_p000.sas7bdat", dt.datetime(2016, 6, 2, 10, 30)),
        (3, "i94/2016/05/i94_201605_resend_p000.sas7bdat", dt.datetime(2016, 6, 2, 11)),
    ]
    df = spark.createDataFrame(rows, "cicid bigint, source_file string, received_at timestamp_ntz")
    got = [tuple(r) for r in D.resent_records(df).collect()]
    assert got == [("i94/2016/05/i94_201605_resend_p000.sas7bdat", 1, 31 * 24 + 0.5)]


def test_resent_records_are_dealt_into_a_given_number_of_parts(spark, capsys):
    rows = spark.createDataFrame([], "cicid bigint, source_file string, received_at timestamp_ntz")
    D.resent_records(rows).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
