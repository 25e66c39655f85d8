"""Spark session settings the jobs are tuned for.

Nothing here is required: every function in the library takes a session
and works with any configuration.  These settings are what the jobs assume
for large inputs: adaptive execution (runtime coalescing of small shuffle
partitions and splitting of skewed ones), a UTC session clock, no UI, and
Spark's own removal of checkpoints (of per-job lookups) once nothing
references them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for the jobs; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "portolan", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()



def cluster_conf(total_cores: int, input_bytes: int) -> dict[str, str]:
    """Shuffle and split sizes for a cluster of ``total_cores`` reading ``input_bytes``.

    Scan splits of 256 MiB keep a task's input well inside executor memory.
    Shuffles here carry partial aggregates or key columns, a small fraction
    of the input, so the initial shuffle width is the larger of three tasks
    per core and one task per 4 GiB of input, capped at 50,000 to bound
    map-output metadata; adaptive execution coalesces it to about 128 MiB
    per partition at run time and splits skewed partitions.
    """
    split = 256 * 1024 * 1024
    partitions = min(max(3 * total_cores, input_bytes // (4 * 1024**3) + 1), 50_000)
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }
