"""Publishing the analytic table and gating what was written.

``build_analytic_table`` is the batch job from the landing zone: it lists
the arrival files under a prefix, reads the three lookup files with
declared types, enriches, and writes one Parquet table, refusing an
existing path.  ``publish_and_audit`` then reads back what was written and
gates it on NULLs in the required columns.  A failed build raises before
anything is committed, so nothing is checked; a failed check raises after
the write, so the table stays for inspection.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from portolan.operators.diagnostics import enrichment_rejects
from portolan.operators.enrich import enrich_arrivals
from portolan.operators.quality import check_not_null
from portolan.session import build_session
from portolan.sources.delimited import LOOKUP_SCHEMAS, LOOKUP_SEPARATORS, MULTILINE_LOOKUPS, csv_options, read_lookup
from portolan.sources.landing import LANDING_PREFIX, scan_prefix
from portolan.sources.lake import land_dataset, landing_summary, read_table, scratch_path, write_table
from portolan.sources.tables import read_inputs

# Columns the published table must never hold NULL in, in check order.
REQUIRED_COLUMNS = ["arrival_date", "origin_airport_code", "stay_state"]


def quarantine_path(analytic_path: str) -> str:
    """Where the rejected arrivals of the table at ``analytic_path`` are written."""
    return analytic_path.rstrip("/") + "_rejects"


def build_analytic_table(
    spark: SparkSession,
    landing_root: str,
    lookup_paths: Mapping[str, str],
    out_path: str,
    prefix: str = LANDING_PREFIX,
    fmt: str = "parquet",
) -> DataFrame:
    """Enrich every arrival file under ``prefix`` and write the analytic table at ``out_path``.

    ``lookup_paths`` maps ``airports``, ``demographics`` and ``temperatures``
    to their delimited files; ``fmt`` is the arrival files' format
    (``parquet`` or ``sas7bdat``).  Returns the written table, read back.
    """
    arrivals = scan_prefix(spark, landing_root, prefix, fmt=fmt)
    lookups = {name: read_lookup(spark, name, lookup_paths[name]) for name in ("airports", "demographics", "temperatures")}
    enriched = enrich_arrivals(arrivals, lookups["airports"], lookups["demographics"], lookups["temperatures"])
    write_table(enriched, out_path)
    return read_table(spark, out_path)


def audit_published(spark: SparkSession, out_path: str, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Read the table at ``out_path`` back and gate it on NULLs in ``required``."""
    return check_not_null(read_table(spark, out_path), required)


def publish_and_audit(
    spark: SparkSession,
    folder: str,
    out_path: str | None = None,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Build the analytic table from the lake tables of ``folder``, publish it and audit it.

    The table goes to ``out_path``, or a fresh path under the checkpoint
    folder when not given.  Returns ``(column_name, null_count)`` of the
    required columns as read back from the written table.
    """
    out_path = out_path or scratch_path(spark, "analytic")
    arrivals, airports, demographics, temperatures = read_inputs(spark, folder)
    write_table(enrich_arrivals(arrivals, airports, demographics, temperatures), out_path)
    return audit_published(spark, out_path, required)


def quarantined_rejects(spark: SparkSession, folder: str, analytic_path: str | None = None) -> DataFrame:
    """Write the arrivals the enrichment drops to the quarantine table and read it back."""
    analytic_path = analytic_path or scratch_path(spark, "analytic")
    arrivals, airports, _, temperatures = read_inputs(spark, folder)
    target = quarantine_path(analytic_path)
    write_table(enrichment_rejects(arrivals, airports, temperatures), target)
    return read_table(spark, target)


def land_lookup_tables(
    spark: SparkSession,
    sources: Mapping[str, str],
    target_root: str,
    replace: bool = True,
) -> DataFrame:
    """Land each raw lookup file as a Parquet table ``<target_root>/<name>``.

    Files are read with their declared column types; those of other names with inferred ones.  Returns
    ``(table_name, row_count, column_count)`` per landed table.
    """
    landed = {}
    for name, path in sources.items():
        schema = LOOKUP_SCHEMAS.get(name)
        options = csv_options(LOOKUP_SEPARATORS.get(name, ","), declared=schema is not None, multiline=name in MULTILINE_LOOKUPS)
        landed[name] = land_dataset(spark, path, f"{target_root.rstrip('/')}/{name}", "csv", options, schema, replace)
    return landing_summary(spark, landed)


def landed_to_audited_table(
    spark: SparkSession,
    landing_root: str,
    lookup_paths: Mapping[str, str],
    out_path: str,
    prefix: str = LANDING_PREFIX,
    fmt: str = "parquet",
) -> DataFrame:
    """The yearly run: from landed arrival files and raw lookup files to the published, audited table.

    Returns the table as read back.  NULLs in a required column fail the
    run, naming the first such column, and leave the table in place.
    """
    table = build_analytic_table(spark, landing_root, lookup_paths, out_path, prefix, fmt)
    audit_published(spark, out_path)
    return table


def main(arguments: Sequence[str] | None = None) -> None:
    """Entry for ``spark-submit``: see ``--help``."""
    parser = argparse.ArgumentParser(description="Build the analytic table from landed files and audit it.")
    parser.add_argument("landing_root")
    parser.add_argument("out_path")
    for name in ("airports", "demographics", "temperatures"):
        parser.add_argument(f"--{name}", required=True, help=f"path of the delimited {name} file")
    parser.add_argument("--prefix", default=LANDING_PREFIX)
    parser.add_argument("--format", default="parquet", choices=["parquet", "sas7bdat"])
    options = parser.parse_args(arguments)
    lookups = {name: getattr(options, name) for name in ("airports", "demographics", "temperatures")}
    spark = build_session()
    landed_to_audited_table(spark, options.landing_root, lookups, options.out_path, options.prefix, options.format)


if __name__ == "__main__":
    main()
