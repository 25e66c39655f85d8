"""Physical plans: filters reach the scans, columns are pruned, the fact table is not shuffled."""

import re

from portolan.plans import analytic, reports, rollups


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()



def test_enrichment_scans_arrivals_once_with_pushed_filters_and_pruned_columns(spark, sf01):
    plan = executed(analytic.enriched_arrivals(spark, sf01))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "arrivals.parquet" in line]
    assert len(scans) == 1
    scan = scans[0]
    assert "IsNotNull(i94addr)" in scan and "IsNotNull(i94port)" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert {f.split(":")[0] for f in read_schema.split(",")} == {"i94mon", "i94port", "arrdate", "i94addr", "depdate", "i94visa"}
    # The fact side reaches the joins without an exchange: only lookups are shuffled or broadcast.
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_temperature_year_reaches_the_scan(spark, sf01):
    from portolan.plans.audits import port_climate

    plan = executed(port_climate(spark, sf01))
    scan = next(line for line in plan.split("\n") if "temperatures.parquet" in line)
    assert "GreaterThanOrEqual(dt,2012-01-01)" in scan and "LessThan(dt,2013-01-01)" in scan


def test_reports_are_a_local_top_k_over_partial_aggregates(spark, sf01):
    plan = executed(reports.report_top_states(spark, sf01))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    plan = executed(rollups.top_countries_per_visa(spark, sf01))
    assert "WindowGroupLimit" in plan or "Window" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_window_reaches_the_scan(spark, sf001, capsys):
    from portolan.plans import reports

    reports.report_origin_temperature(spark, sf001).explain("formatted")
    assert "GreaterThanOrEqual(arrdate,20545.0), LessThan(arrdate,20575.0)" in capsys.readouterr().out
