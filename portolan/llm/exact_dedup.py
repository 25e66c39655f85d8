"""Exact deduplication over an extendible-hash index kept on shared files.

Each distinct text is one index entry: a 64-bit key, the text's digest, the
largest document id that holds it and the number of such documents.  The
key's leading bits choose a slot of the directory.  While any bucket holds
more than ``bucket_capacity`` entries the directory doubles, which splits the
overfull buckets and leaves the others whole; neighbouring slots whose
entries fit together share one bucket.  A bucket is therefore a range of
keys, and the task that owns it writes the range in key order, so a reader
of the index can skip the files outside the keys it looks for.

Texts are told apart by their bytes, not by their keys: entries are grouped
on the text itself, and two texts with one key become two entries chained
under that key.  Copies are folded inside each task before the shuffle, so a
text that fills a third of the corpus costs one row per task.

Everything is built-in DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.shared import ascii_lower, checkpoint_folder, settle

# Entries a bucket may hold before it splits.
BUCKET_CAPACITY = 4096

# More halvings than this separate no further keys in practice; entries that still share a bucket are one chain.
MAX_DEPTH = 40


@dataclass(frozen=True)
class ExactIndex:
    """The index files and the directory over them.

    ``entries``: key, text_sha256, keep_id, group_size, bucket; one row per distinct text.
    ``directory``: slot, bucket, local_depth; ``2 ** depth`` slots less those without entries.
    """

    entries: DataFrame
    directory: DataFrame
    depth: int


def _slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("bigint")


def _directory(keys: DataFrame, bucket_capacity: int) -> tuple[DataFrame, int]:
    """Double the directory until every bucket fits, then let slots that fit together share a bucket."""
    total = keys.count()
    depth = max(0, math.ceil(math.log2(max(total, 1) / bucket_capacity)))
    while True:
        slots = keys.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
        fullest = slots.agg(F.max("n")).first()[0] or 0
        if fullest <= bucket_capacity or depth >= MAX_DEPTH:
            break
        depth += 1
    # Every slot belongs to one candidate bucket per local depth; it takes the widest that fits.
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("local_depth"))
    levels = levels.withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"))
    sizes = levels.groupBy("local_depth", "bucket").agg(F.sum("n").alias("held"))
    fits = sizes.where((F.col("held") <= bucket_capacity) | (F.col("local_depth") == depth)).drop("held")
    chosen = levels.join(fits, ["local_depth", "bucket"]).groupBy("slot").agg(
        F.min(F.struct("local_depth", "bucket")).alias("best")
    )
    return chosen.select("slot", "best.bucket", "best.local_depth"), depth


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_capacity: int = BUCKET_CAPACITY
) -> ExactIndex:
    """Index the distinct texts of ``docs``; texts are equal when identical after lower-casing A-Z.

    A null text counts as the empty text.  The index files go to a new
    folder under the session's shared checkpoint folder.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(ascii_lower(F.col(text_col)), F.lit("")).alias("body"))
    entries = settle(
        texts.groupBy("body")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    directory, depth = _directory(entries, bucket_capacity)
    directory = settle(directory)
    files = f"{checkpoint_folder(spark).rstrip('/')}/exact-index-{uuid.uuid4().hex}"
    (
        entries.withColumn("slot", _slot(F.col("key"), depth))
        .join(directory.select("slot", "bucket"), "slot")
        .drop("slot")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
        .write.parquet(files)
    )
    return ExactIndex(spark.read.parquet(files), directory, depth)


def look_up(docs: DataFrame, index: ExactIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` with the index entry of its text.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  A text that the
    index lacks has null keep_id and group_size and is kept.
    """
    body = F.coalesce(ascii_lower(F.col(text_col)), F.lit(""))
    probes = docs.select(F.col(id_col).alias("doc_id"), F.sha2(body, 256).alias("text_sha256"))
    found = index.entries.select("text_sha256", "keep_id", "group_size")
    return probes.join(found, "text_sha256", "left").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id that stays of its group of equal texts, the group's size and whether it stays.

    Of equal texts the largest id stays.  Null texts equal empty ones.  Rows
    that repeat an id are each counted and returned, and decided alike.  An
    empty table gives an empty result; columns other than the two named are
    not read.
    """
    return look_up(docs, build_index(docs, id_col, text_col), id_col, text_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with one document of each group of equal texts."""
    entries = build_index(docs, id_col, text_col).entries
    return docs.join(entries.select(F.col("keep_id").alias(id_col)), id_col, "left_semi").select(*docs.columns)
