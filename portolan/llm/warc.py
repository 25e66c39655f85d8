"""Fixity audit of WARC replicas with Merkle trees over offset ranges.

A replica is a table of records: the file that holds each, its byte offset
and its bytes.  Every record is hashed; records whose offsets fall in one
range are hashed together in offset order, sixteen neighbouring ranges form
the next, and so on up to one root per file.  Two replicas compare their
roots, and only below a differing node are the next ranges compared, so the
audit of sound files moves one hash per file however large they are.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.shared import settle

# Bytes of the lowest ranges, and how many ranges make one of the next level.
RANGE_BYTES = 1 << 16
FANOUT = 16


def response_record(record_id: Column, url: Column, body: Column) -> Column:
    """The bytes of a WARC 1.1 response record; a null url or body is empty."""
    text = F.coalesce(body, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(text).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head, text, F.lit("\r\n\r\n")).cast("binary")


def lay_out(records: DataFrame, files: int, id_col: str = "record_id", bytes_col: str = "record") -> DataFrame:
    """Deal records to ``files`` files by a hash of their id and give each its offset, in the order of ids.

    Adds warc_file and warc_offset.  Records that repeat an id follow each other by content.
    """
    dealt = records.withColumn("warc_file", F.format_string("part-%06d.warc", F.pmod(F.xxhash64(id_col), F.lit(files))))
    before = Window.partitionBy("warc_file").orderBy(id_col, F.xxhash64(bytes_col)).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("warc_offset", F.coalesce(F.sum(F.octet_length(bytes_col)).over(before), F.lit(0)).cast("bigint"))


def _parents(nodes: DataFrame, width: int) -> DataFrame:
    """Hash the nodes of each range of ``width`` in offset order; a range holds a bounded number of them."""
    ordered = F.array_sort(F.collect_list(F.struct("at", "hash")))
    joined = F.concat_ws(",", F.transform(ordered, lambda n: F.concat_ws(":", n["at"].cast("string"), n["hash"])))
    grouped = nodes.groupBy("warc_file", (F.floor(F.col("at") / width) * width).cast("bigint").alias("start"))
    return grouped.agg(F.sha2(joined, 256).alias("hash")).withColumnRenamed("start", "at")


def merkle_levels(records: DataFrame, highest_offset: int, id_col: str = "record_id", bytes_col: str = "record") -> list[DataFrame]:
    """Nodes (warc_file, at, hash) from single records up to one root per file, the same levels for any replica of that extent."""
    leaves = settle(
        records.select(
            "warc_file", F.col("warc_offset").alias("at"), F.sha2(F.coalesce(F.col(bytes_col), F.lit(b"")), 256).alias("hash"), F.col(id_col).alias("record_id")
        )
    )
    levels, width = [leaves], RANGE_BYTES
    while True:
        levels.append(settle(_parents(levels[-1].select("warc_file", "at", "hash"), width)))
        if width > highest_offset:
            return levels
        width *= FANOUT


def audit_replicas(first: DataFrame, second: DataFrame, id_col: str = "record_id", bytes_col: str = "record") -> DataFrame:
    """The records at which two replicas differ.

    Both tables have warc_file, warc_offset, the record's id and its bytes.
    Returns warc_file, warc_offset, record_id and problem: ``differs``,
    ``missing`` (only in the first) or ``extra`` (only in the second).
    A record of another length moves those behind it in its file, which are
    reported too.  Null bytes count as empty; two empty replicas agree.
    """
    extent = first.agg(F.max("warc_offset").alias("m")).unionByName(second.agg(F.max("warc_offset").alias("m"))).agg(F.max("m")).first()[0]
    ours = merkle_levels(first, extent or 0, id_col, bytes_col)
    theirs = merkle_levels(second, extent or 0, id_col, bytes_col)
    suspects, width = None, None
    for depth in range(len(ours) - 1, -1, -1):
        own, other = ours[depth], theirs[depth]
        if suspects is not None:
            # Only nodes inside a range that differs are looked at.
            parent = (F.floor(F.col("at") / width) * width).cast("bigint")
            inside = suspects.select(F.col("warc_file"), F.col("at").alias("range_start"))
            own, other = (
                side.withColumn("range_start", parent).join(inside, ["warc_file", "range_start"], "left_semi").drop("range_start")
                for side in (own, other)
            )
        own, other = own.alias("own"), other.alias("other")
        same_place = (F.col("own.warc_file") == F.col("other.warc_file")) & (F.col("own.at") == F.col("other.at"))
        both = own.join(other, same_place, "full").where(~F.col("own.hash").eqNullSafe(F.col("other.hash")))
        place = [F.coalesce("own.warc_file", "other.warc_file").alias("warc_file"), F.coalesce("own.at", "other.at").alias("at")]
        if depth:
            suspects = settle(both.select(*place))
            width = RANGE_BYTES * FANOUT ** (depth - 1)
    problem = F.when(F.col("other.hash").isNull(), "missing").when(F.col("own.hash").isNull(), "extra").otherwise("differs")
    return both.select(
        place[0], place[1].alias("warc_offset"), F.coalesce("own.record_id", "other.record_id").alias("record_id"), problem.alias("problem")
    )
