import pytest

from portolan.plans import explore
from portolan.plans.analytic import enriched_arrivals


@pytest.fixture(scope="module")
def table(spark, sf01):
    return enriched_arrivals(spark, sf01)


def test_parameters_are_bound_not_spliced(table):
    # A made-up hostile value: bound as a literal, it matches no state and changes nothing else.
    hostile = "x' OR '1'='1"
    out = explore.sql_over_view(table, "SELECT count(*) AS n FROM immigration_table WHERE stay_state = :s", args={"s": hostile})
    assert out.first().n == 0


def test_preview_is_bounded(table):
    assert explore.limit_preview(table).count() == 5
    assert explore.limit_preview(table.limit(0)).count() == 0
