import os

import pytest

from portolan.operators.quality import DataQualityError
from portolan.plans.analytic import enriched_arrivals
from portolan.plans.publish import (
    REQUIRED_COLUMNS,
    audit_published,
    build_analytic_table,
    land_lookup_tables,
    publish_and_audit,
    quarantine_path,
)
from portolan.sources.delimited import write_csv
from portolan.sources.lake import read_table, write_table
from portolan.sources.tables import read_table as read_lake_table

import pyarrow as pa
import pyarrow.parquet as pq


def test_publish_writes_audits_and_refuses_a_second_write(spark, sf001, scratch):
    out = os.path.join(scratch, "analytic")
    counts = publish_and_audit(spark, sf001, out)
    assert [tuple(r) for r in counts.collect()] == [(c, 0) for c in REQUIRED_COLUMNS]
    written = read_table(spark, out)
    assert written.count() > 0
    assert not os.path.exists(quarantine_path(out))
    with pytest.raises(Exception):
        publish_and_audit(spark, sf001, out)
    assert read_table(spark, out).count() == written.count()


def test_failed_audit_leaves_the_table(spark, scratch):
    out = os.path.join(scratch, "dirty")
    # Made-up analytic rows with a missing arrival date and a missing port.
    rows = [(None, "NSC", "CA"), ("2016-04-01", None, "CA")]
    write_table(spark.createDataFrame(rows, "arrival_date string, origin_airport_code string, stay_state string"), out)
    with pytest.raises(DataQualityError, match="'arrival_date' has 1 NULL"):
        audit_published(spark, out)
    assert read_table(spark, out).count() == 2


def test_batch_job_from_landing_zone(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    arrivals = read_lake_table(spark, sf001, "arrivals")
    # One landed file per source file, as the landing zone receives them.
    for i, part in enumerate(arrivals.toArrow().to_batches(max_chunksize=700)):
        path = f"{landing}/i94/2016/{i + 1:02d}/i94_2016{i + 1:02d}_sub0_p000.sas7bdat"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(pa.Table.from_batches([part]), path)
    files = {}
    for name, sep in [("airports", ","), ("demographics", ";"), ("temperatures", ",")]:
        files[name] = os.path.join(scratch, f"{name}.csv")
        write_csv(read_lake_table(spark, sf001, name), files[name], sep)
    out = os.path.join(scratch, "analytic")
    built = build_analytic_table(spark, landing, files, out)
    assert sorted(map(tuple, built.collect()), key=repr) == sorted(map(tuple, enriched_arrivals(spark, sf001).collect()), key=repr)
    with pytest.raises(Exception):
        build_analytic_table(spark, landing, files, out)
    summary = {r.table_name: (r.row_count, r.column_count) for r in land_lookup_tables(spark, files, os.path.join(scratch, "lake")).collect()}
    assert summary == {
        "airports": (5200, 12),
        "demographics": (read_lake_table(spark, sf001, "demographics").count(), 12),
        "temperatures": (read_lake_table(spark, sf001, "temperatures").count(), 7),
    }


def test_reports_over_the_published_table(spark, sf001, scratch):
    from portolan.plans import reports

    out = os.path.join(scratch, "analytic")
    publish_and_audit(spark, sf001, out)
    over_table = {name: [tuple(r) for r in df.collect()] for name, df in reports.reports_over_table(spark, out).items()}
    assert over_table["top_states"] == [tuple(r) for r in reports.report_top_states(spark, sf001).collect()]
    assert over_table["origin_temperature"] == [tuple(r) for r in reports.report_origin_temperature(spark, sf001).collect()]
    assert over_table["winter_tourists"] == [tuple(r) for r in reports.report_winter_tourists(spark, sf001).collect()]
    assert over_table["summer_students"] == [tuple(r) for r in reports.report_summer_students(spark, sf001).collect()]


def test_submitted_run_audits_what_it_wrote(spark, sf001, scratch):
    from portolan.plans.analytic import enriched_arrivals
    from portolan.plans.publish import main
    from portolan.sources.delimited import LOOKUP_SEPARATORS, write_csv
    from portolan.sources.tables import read_table as lake_table

    lake_table(spark, sf001, "arrivals").write.parquet(f"{scratch}/landing/i94/2016")
    paths = []
    for name, sep in LOOKUP_SEPARATORS.items():
        write_csv(lake_table(spark, sf001, name), f"{scratch}/{name}.csv", sep)
        paths += [f"--{name}", f"{scratch}/{name}.csv"]
    # A folder left behind by an earlier run doesn't stop the audit.
    spark.range(1).write.parquet(f"{scratch}/out_rejects")
    main([f"{scratch}/landing", f"{scratch}/out", *paths])
    assert spark.read.parquet(f"{scratch}/out").count() == enriched_arrivals(spark, sf001).count()


def test_line_breaks_in_quoted_values_survive(spark, scratch):
    from portolan.sources.delimited import AIRPORTS_SCHEMA, read_lookup, write_csv

    # A made-up airport whose name holds a line break, a quote and a comma.
    row = ("x1", "heliport", 'Two\nlines, "quoted"', 5, "NA", "US", "US-CA", "Alpha", None, "AAA", None, "1, 2")
    write_csv(spark.createDataFrame([row], AIRPORTS_SCHEMA), f"{scratch}/airports.csv")
    assert [tuple(r) for r in read_lookup(spark, "airports", f"{scratch}/airports.csv").collect()] == [row]
