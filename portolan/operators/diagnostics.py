"""Diagnostics of the inputs: why rows multiply, why rows drop, what landed.

Each diagnostic aggregates the fact table first (one partial aggregate per
task, one shuffle of per-task partials) and joins only aggregated or
lookup-sized tables afterwards.  Lookups are broadcast after a size check,
so the arrivals are never shuffled by port, and a port holding a large
share of all rows does not create a straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.functions.dates import sas_date
from portolan.operators.enrich import CLIMATE_YEAR, airport_cities, decode_arrivals, port_climate
from portolan.operators.relational import BROADCAST_ROW_LIMIT, bounded_broadcast, materialize

# Landing path of a monthly arrival file: .../<yyyy>/<mm>/<file name>.
FILE_MONTH_PATTERN = r"(\d{4})/(\d{2})/[^/]*$"

# Reasons an arrival yields no analytic row, in the order they are tested.
REJECT_REASONS = ["no_state", "no_arrival_date", "no_port", "no_city", "no_reading"]


def arrivals_with_city(arrivals: DataFrame, airports: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``(cicid, i94port, municipality)`` per arrival with a state and per matching airport row.

    A code on two airport rows gives two rows even when both name the same
    city; an arrival without a match keeps one row with NULL municipality.
    """
    ports = bounded_broadcast(
        airports.where(F.col("iata_code").isNotNull()).select("iata_code", "municipality"), broadcast_rows
    )
    facts = arrivals.where(F.col("i94addr").isNotNull()).select("cicid", "i94port")
    return facts.join(ports, facts["i94port"] == ports["iata_code"], "left").select("cicid", "i94port", "municipality")


def unmatched_ports(arrivals: DataFrame, airports: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Arrival port codes that no airport resolves to a city, with their record counts.

    NULL is a port value of its own and never resolves.
    """
    per_port = arrivals.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals"))
    resolved = bounded_broadcast(airport_cities(airports).select("port").distinct(), broadcast_rows)
    return per_port.join(resolved, per_port["i94port"] == resolved["port"], "left_anti")


def landing_file_audit(arrivals: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows, late rows and its first and last receipt time.

    Rows equal in (cicid, source_file) are copies of one record, so the
    distinct rows of a file are its distinct record numbers.  The counts,
    late rows and receipt times are a per-file aggregate whose shuffle
    carries one row per file per task; the distinct count is a separate
    aggregate whose shuffle carries only (source_file, cicid) keys, after
    map-side de-duplication.  Both results are bounded by the number of
    files, so joining them is cheap.  A row is late when its decoded
    arrival date falls in a month before the file's month.
    """
    year = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 1).try_cast("int")
    month = F.regexp_extract("source_file", FILE_MONTH_PATTERN, 2).try_cast("int")
    arrival = sas_date("arrdate")
    late = (F.year(arrival) * 12 + F.month(arrival)) < (year * 12 + month)
    per_file = arrivals.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    distinct_rows = (
        arrivals.select("source_file", "cicid")
        .distinct()
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    joined = per_file.join(distinct_rows, per_file["source_file"].eqNullSafe(distinct_rows["source_file"]), "inner")
    return joined.select(
        per_file["source_file"], "row_count", "distinct_rows", "late_rows", "first_received", "last_received"
    )


def enrichment_rejects(
    arrivals: DataFrame,
    airports: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """``(cicid, source_file, reason)`` for each arrival row the enrichment drops.

    The reason is the first of ``REJECT_REASONS`` that holds.  Matching is
    the enrichment's own (exact keys, same climate year), so rejected rows
    and rows with at least one analytic row partition the arrivals.
    """
    port_status = bounded_broadcast(
        airports.where(F.col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(F.max(F.col("municipality").isNotNull()).alias("has_city")),
        broadcast_rows,
    )
    reading_keys = bounded_broadcast(
        materialize(
            port_climate(airports, temperatures, year, broadcast_rows)
            .select(F.col("port").alias("reading_port"), F.col("month").alias("reading_month"))
            .distinct()
        ),
        broadcast_rows,
    )
    facts = decode_arrivals(arrivals).select("cicid", "source_file", "i94addr", "i94port", "arrival_date", "arrival_moy")
    joined = facts.join(port_status, facts["i94port"] == port_status["iata_code"], "left").join(
        reading_keys,
        (facts["i94port"] == reading_keys["reading_port"]) & (facts["arrival_moy"] == reading_keys["reading_month"]),
        "left",
    )
    reason = (
        F.when(F.col("i94addr").isNull(), F.lit("no_state"))
        .when(F.col("arrival_date").isNull(), F.lit("no_arrival_date"))
        .when(F.col("iata_code").isNull(), F.lit("no_port"))
        .when(~F.col("has_city"), F.lit("no_city"))
        .when(F.col("reading_port").isNull(), F.lit("no_reading"))
    )
    return joined.select("cicid", "source_file", reason.alias("reason")).where(F.col("reason").isNotNull())


def port_month_fanout(
    arrivals: DataFrame,
    airports: DataFrame,
    temperatures: DataFrame,
    year: int = CLIMATE_YEAR,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per (port, month) with arrivals: arrival rows and the climate matches that multiply them.

    Only arrivals that name a state and a port and whose arrival date
    decodes are counted.  ``matches`` is 0 where the port and month have no
    reading, meaning all their arrivals are dropped.
    """
    facts = decode_arrivals(arrivals).where(
        F.col("i94addr").isNotNull() & F.col("i94port").isNotNull() & F.col("arrival_date").isNotNull()
    )
    per_key = facts.groupBy("i94port", F.col("arrival_moy").alias("month")).agg(F.count(F.lit(1)).alias("arrivals"))
    matches = bounded_broadcast(
        materialize(
            port_climate(airports, temperatures, year, broadcast_rows)
            .groupBy(F.col("port"), F.col("month").alias("match_month"))
            .agg(F.count(F.lit(1)).alias("matches"))
        ),
        broadcast_rows,
    )
    joined = per_key.join(
        matches, (per_key["i94port"] == matches["port"]) & (per_key["month"] == matches["match_month"]), "left"
    )
    return joined.select("i94port", "month", "arrivals", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


def state_code_conflicts(demographics: DataFrame) -> DataFrame:
    """State codes listed under two or more distinct state names, compared exactly."""
    return (
        demographics.groupBy("state_code")
        .agg(
            F.count_distinct("state").alias("state_names"),
            F.count(F.lit(1)).alias("demographic_rows"),
        )
        .where(F.col("state_names") >= 2)
    )


def airport_code_conflicts(airports: DataFrame) -> DataFrame:
    """Non-NULL port codes held by two or more airport rows, with their distinct cities."""
    return (
        airports.where(F.col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(
            F.count(F.lit(1)).alias("airport_rows"),
            F.count_distinct("municipality").alias("municipalities"),
        )
        .where(F.col("airport_rows") >= 2)
    )


def landing_lag(arrivals: DataFrame) -> DataFrame:
    """Per calendar month of arrival: records, and how long after arrival they landed.

    ``lag_days`` is the whole days from the decoded arrival date to the
    record's ``received_at``; ``after_month_end`` counts records received
    after the last day of their arrival month, which keep that month's
    figures changing.  Records without an arrival date are left out.
    """
    arrival = sas_date("arrdate")
    lag = F.datediff(F.to_date("received_at"), arrival)
    return (
        arrivals.where(arrival.isNotNull())
        .groupBy(F.year(arrival).alias("year"), F.month(arrival).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg(lag).alias("avg_lag_days"),
            F.max(lag).alias("max_lag_days"),
            F.count_if(F.to_date("received_at") > F.last_day(arrival)).alias("after_month_end"),
        )
    )


def resent_records(arrivals: DataFrame) -> DataFrame:
    """Per landed file: records already delivered in an earlier file, and how much later they came.

    Copies inside a file are collapsed first, to one row per (record, file)
    with its first receipt, so the window over a record spans only the files
    that hold it, however many copies they carry.  A record counts as
    re-sent in a file when an earlier-received file already held it;
    ``max_delay_hours`` is the longest gap between the two receipts.  Files
    without re-sent records are not listed.
    """
    # Dealt by record once; the grouping and the window below both find their rows together.
    # The number of parts is given, since copies pack so well that parts joined by their packed size outgrow a task.
    parts = int(arrivals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = arrivals.select("cicid", "source_file", "received_at").repartition(parts, "cicid")
    per_file = records.groupBy("cicid", "source_file").agg(F.min("received_at").alias("received"))
    earlier = Window.partitionBy("cicid").orderBy("received", "source_file")
    seen = per_file.withColumn("first_received", F.first("received").over(earlier))
    resent = seen.where(F.col("received") > F.col("first_received"))
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("first_received"), F.col("received")) / 3.6e9
    return resent.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("resent_records"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
