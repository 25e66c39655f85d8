"""Heavy hitters with deterministic error bounds (mergeable Misra-Gries summaries).

A summary of ``k`` counters over ``N`` rows under-counts every key by at
most ``N / (k + 1)`` and never over-counts (Misra and Gries, 1982).  Two
summaries merge by adding their counters and subtracting the (k+1)-th
largest counter from all of them, keeping the positive ones; the bound
then holds for the combined rows (Agarwal et al., "Mergeable summaries",
PODS 2012).

Plan: every scan task folds its Arrow batches into one summary (memory: one
batch plus ``k`` counters), then summaries are merged in a tree of grouped
tasks, ``fan_in`` summaries per task, so no task ever holds more than
``fan_in * k`` counters however many tasks or rows there are.  The grouping
at each level is derived from partition ids, so a retried task rebuilds
exactly the same summary.

With ``k >= 1 / eps`` every key with more than ``support * N`` rows is
reported, no key with fewer than ``(support - eps) * N`` is, and each
estimate lies in ``[true - eps * N, true]``; with certainty, not just with
high probability.  A NULL key is a key of its own.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Summaries are folded and merged on workers, which may not have this
# package installed; ship the task functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULL = "\x00"
_VALUE = "\x01"
SUMMARY_SCHEMA = "bucket bigint, item string, weight bigint, is_total boolean"


def _encode(values: pd.Series) -> pd.Series:
    """Keys as strings, with NULL distinct from every value."""
    present = values.notna()
    out = pd.Series(_NULL, index=values.index, dtype=object)
    out[present] = _VALUE + values[present].astype(str)
    return out


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """The Misra-Gries decrement: keep at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    kth = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
    counts = counts - kth
    return counts[counts > 0]


def _combine(summary: pd.Series, more: pd.Series, k: int) -> pd.Series:
    merged = pd.concat([summary, more]).groupby(level=0, sort=False).sum()
    return _prune(merged, k)


def _summary_table(bucket: int, summary: pd.Series, total: int) -> pa.Table:
    items = list(summary.index) + [None]
    weights = [int(w) for w in summary.to_numpy()] + [int(total)]
    flags = [False] * len(summary) + [True]
    return pa.table(
        {
            "bucket": pa.array([bucket] * len(items), pa.int64()),
            "item": pa.array(items, pa.string()),
            "weight": pa.array(weights, pa.int64()),
            "is_total": pa.array(flags, pa.bool_()),
        }
    )


def _fold_partition(k: int):
    """Task function: fold one partition's keys into a summary row set."""

    def fold(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        bucket = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            bucket = int(batch.column(1)[0].as_py())
            keys = _encode(batch.column(0).to_pandas())
            total += batch.num_rows
            summary = _combine(summary, keys.value_counts(sort=False).astype("int64"), k)
        if bucket is not None:
            yield from _summary_table(bucket, summary, total).to_batches()

    return fold


def _merge_group(k: int, fan_in: int):
    """Task function: merge the summaries of one bucket into one."""

    def merge(table: pa.Table) -> pa.Table:
        frame = table.to_pandas()
        bucket = int(frame["bucket"].iloc[0]) // fan_in
        total = int(frame.loc[frame["is_total"], "weight"].sum())
        rows = frame.loc[~frame["is_total"]]
        summary = _prune(rows.groupby("item", sort=False)["weight"].sum(), k)
        return _summary_table(bucket, summary, total)

    return merge


def misra_gries(df: DataFrame, key: str, k: int, fan_in: int = 256) -> DataFrame:
    """One merged summary of ``df[key]``: rows ``(item, weight, is_total)``.

    ``item`` is the encoded key; the single ``is_total`` row holds ``N``.
    """
    tagged = df.select(F.col(key).cast("string").alias("key"), F.spark_partition_id().cast("bigint").alias("bucket"))
    level = tagged.mapInArrow(_fold_partition(k), SUMMARY_SCHEMA)
    # Enough levels for 16 million tasks; counting the tasks would run what comes before them once more.
    for _ in range(math.ceil(24 / math.log2(fan_in))):
        level = level.groupBy((F.col("bucket") / F.lit(fan_in)).cast("bigint").alias("group")).applyInArrow(
            _merge_group(k, fan_in), SUMMARY_SCHEMA
        )
    return level.select("item", "weight", "is_total")


def heavy_hitters(
    df: DataFrame,
    key: str,
    estimate_name: str,
    support: float = 0.01,
    eps: float = 0.001,
    fan_in: int = 256,
) -> DataFrame:
    """Keys of ``df`` holding more than ``support`` of all rows, with estimated counts.

    Every key above ``support * N`` is reported and none below
    ``(support - eps) * N``; estimates under-count by at most ``eps * N``.
    Memory per task is bounded by ``fan_in / eps`` counters.
    """
    if not 0 < eps < support <= 1:
        raise ValueError("need 0 < eps < support <= 1")
    k = math.ceil(1 / eps)
    summary = misra_gries(df, key, k, fan_in)
    total = summary.where("is_total").select(F.col("weight").alias("n"))
    items = summary.where(~F.col("is_total"))
    # The total is one row: a scalar subquery, not a join.
    n = total.select(F.max("n")).scalar()
    kept = items.where(F.col("weight") >= F.lit(support - eps) * n)
    decoded = F.when(F.substring("item", 1, 1) == F.lit(_VALUE), F.expr("substring(item, 2)"))
    return kept.select(decoded.alias(key), F.col("weight").alias(estimate_name))
