"""Exact near-duplicate join on word shingles by filtering under several token orders.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  If ``x`` links to anything, at most a quarter
of its shingles are missing from its partner.  Everything below follows from
that bound, so no link is lost:

1. Support filter.  Shingles in a fixed range of hash values are sent to the
   task that owns their hash, which tells each document how many of them
   occur elsewhere.  A document with more than a quarter of all its shingles
   found to be its own can have no partner and is done.  Most documents end here.
2. Documents with equal sets become one class, told by a digest of the set;
   from here on only one text of each class is read.
3. Rare-first order.  Ordered by how many classes hold them, some shingle
   among the first quarter of ``x`` is shared with any partner.  Joining each
   class to the first holder of those shingles gives neighbourhoods that no
   link leaves, without listing a pair.
4. Random orders.  Within a neighbourhood, two classes are compared only if
   they share a leading shingle under every one of several further orders,
   and only while no chain of links joins them already.

Neighbourhoods above a bounded size are cut into blocks.  First each block is
gone through by itself, together with a few classes that all blocks get, which
joins large groups of near copies.  Classes that still share a leading shingle
with one not joined to them go on, and every two blocks of these meet in a
task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.components import components
from portolan.llm.recurring import recurring, send
from portolan.llm.shared import HashedWords, ascii_lower, maybe_listed, mix, settle, window_hashes, word_hashes

SHINGLE_WORDS = 5
# Similarity as a whole percentage, so that the comparison is exact.
MIN_PERCENT = 75
# The part of the hash range whose shingles are counted over the corpus; above the quarter that may be missing.
COUNTED_RANGE = 0.4
# Shingles in one block of a neighbourhood.
BLOCK_SHINGLES = 200_000
ORDERS = 3
# Classes of a neighbourhood that each of its blocks gets, about.
_SENT_TO_ALL = 8

_BLOCK_DOCS = 0xFFFE
_BLOCK_HASHES = 4_000_000


def shingles(text: bytes, known: HashedWords, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``length``-word runs of ``text``; all its words as one run if there are fewer."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words, known), min(length, len(words))))


def _missing(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of ``size`` shingles a partner may lack."""
    return size - -(-size * percent // 100)


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def _send(slots: int, length: int):
    """A block of documents tells the owners which shingles of the counted range it holds."""
    limit = np.uint64(int(COUNTED_RANGE * 2**64))

    def block(name: str, ids: list, sizes: list, keys: list, sets: list) -> pa.RecordBatch:
        counted = np.array([len(s) for s in sets])
        doc = np.repeat(np.arange(len(sets), dtype=np.uint16), counted)

        def facts(here: np.ndarray) -> bytes:
            alone = counted - np.bincount(doc[here], minlength=len(ids))
            return np.stack([np.array(ids, np.int64), np.array(sizes, np.int64), alone]).tobytes() + b"".join(keys)

        return send(name, slots, np.concatenate(sets), doc, facts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, number = HashedWords(), TaskContext.get().partitionId(), 0
        ids, sizes, keys, sets, total = [], [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), _texts(batch, 1), strict=True):
                found = shingles(text, known, length)
                ids.append(doc_id)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                sets.append(found[: np.searchsorted(found, limit)])
                total += len(sets[-1])
                if len(ids) == _BLOCK_DOCS or total >= _BLOCK_HASHES:
                    yield block(f"{part}-{number}", ids, sizes, keys, sets)
                    ids, sizes, keys, sets, total, number = [], [], [], [], 0, number + 1
        if ids:
            yield block(f"{part}-{number}", ids, sizes, keys, sets)

    return run


def _judge(percent: int):
    """Tell which documents of a block may have a partner."""

    def run(facts: bytes, shared: np.ndarray) -> pa.RecordBatch:
        # 24 bytes of numbers and a 16-byte digest for each document.
        n = len(facts) // 40
        ids, sizes, alone = np.frombuffer(facts, np.int64, 3 * n).reshape(3, n)
        keys = pa.array([facts[i : i + 16] for i in range(24 * n, 40 * n, 16)], pa.binary())
        alone = alone - np.bincount(shared, minlength=len(ids))
        may_link = (sizes > 0) & (alone <= _missing(sizes, percent))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(sizes), pa.array(may_link), keys], ["doc_id", "n_shingles", "may_link", "set_key"]
        )

    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashedWords()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingles(text, known, length) for text in _texts(part, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["rep", "held"],
                )

    return run


def _linked(percent: int):
    """Links inside one block of a neighbourhood, or between two; enough of them to join all linked ``chain``s."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("rep").to_numpy()
        side = table.column("side").to_numpy()
        sets = [np.asarray(v.values) for v in table.column("held")]
        sizes = np.array([len(s) for s in sets])
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        tokens = [token[e - n : e] for e, n in zip(ends, sizes, strict=True)]
        lead = _missing(sizes, percent) + 1
        holders = []
        for order in range(ORDERS):
            # Every task ranks a shingle alike: the rank depends on its hash and the order's number alone.
            rank = [mix(s.view(np.uint64) ^ np.uint64(0x1F83D9ABFB41BD6B * (order + 1) % 2**64)) for s in sets]
            first = [t[np.argpartition(r, k - 1)[:k]] if k < len(t) else t for t, r, k in zip(tokens, rank, lead, strict=True)]
            flat = np.concatenate(first)
            doc = np.repeat(np.arange(len(sets)), [len(f) for f in first])
            by = np.argsort(flat, kind="stable")
            starts = np.searchsorted(flat[by], np.arange(len(token) + 1 if len(token) else 1))
            holders.append((first, doc[by], starts))
        _, first_of, chain = np.unique(table.column("chain").to_numpy(), return_index=True, return_inverse=True)
        root = first_of[chain].tolist()

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        found, mark = [], np.zeros(len(token), bool)
        for i in range(1, len(sets)):
            may = np.ones(i, bool)
            if side[0] != side[-1] or (side != side[0]).any():
                may &= side[:i] != side[i]
            may &= (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
            for first, doc, starts in holders:
                meets = np.zeros(len(sets), bool)
                for t in first[i]:
                    meets[doc[starts[t] : starts[t + 1]]] = True
                may &= meets[:i]
                if not may.any():
                    break
            mark[tokens[i]] = True
            for j in np.flatnonzero(may):
                a, b = top(i), top(int(j))
                if a != b:
                    common = int(np.count_nonzero(mark[tokens[j]]))
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        root[max(a, b)] = min(a, b)
                        found.append((ids[i], ids[j]))
            mark[tokens[i]] = False
        u, v = zip(*found, strict=True) if found else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _leading(classes: DataFrame, percent: int) -> DataFrame:
    """``rep``, ``shingle``: the leading shingles of each class in the rare-first order that another class holds too."""
    held = classes.select("rep", F.size("held").alias("n"), F.explode("held").alias("shingle"))
    # Only ids and sizes travel with a shingle.
    shared = held.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where(F.col("holders") > 1)
    own = Window.partitionBy("rep")
    place = F.row_number().over(own.orderBy("holders", "shingle")) + F.col("n") - F.count(F.lit(1)).over(own)
    leading = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return shared.withColumn("place", place).where(F.col("place") <= leading).select("rep", "shingle")


def _neighbourhoods(leading: DataFrame, sizes: DataFrame) -> DataFrame:
    """``component``, ``rep``, ``n``, ``blocks``, ``side``: classes that a leading shingle joins, and the block of each."""
    first = leading.groupBy("shingle").agg(F.min("rep").alias("first_rep"), F.max("rep").alias("last_rep"))
    first = first.where(F.col("first_rep") < F.col("last_rep")).drop("last_rep")
    near = components(leading.join(first, "shingle").select(F.col("rep").alias("u"), F.col("first_rep").alias("v")))
    placed = near.withColumnRenamed("node", "rep").join(sizes, "rep")
    extent = placed.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"), F.count(F.lit(1)).alias("members"))
    return placed.join(extent, "component").withColumn("side", F.pmod(F.xxhash64("rep"), F.col("blocks")))


def _joined(classes: DataFrame, percent: int) -> DataFrame:
    """Links (``u``, ``v``) that join all classes which chains of similar ones connect."""

    def compare(meetings: DataFrame) -> DataFrame:
        # Who meets whom is settled on ids and sizes; the sets themselves are moved once, when that is known.
        meetings = settle(meetings)
        met = maybe_listed(classes.select("rep", "held"), "rep", meetings.select("rep"))[0].join(meetings, "rep")
        return settle(met.groupBy("component", "a", "b").applyInArrow(_linked(percent), "u bigint, v bigint"))

    leading, sizes = settle(_leading(classes, percent)), classes.select("rep", F.size("held").alias("n"))
    placed = settle(_neighbourhoods(leading, sizes))
    everywhere = F.pmod(F.xxhash64("rep", F.lit(1)), F.ceil(F.col("members") / _SENT_TO_ALL)) == 0
    blocks = F.when(everywhere, F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).otherwise(F.array("side"))
    alone = placed.select("rep", "component", F.explode(blocks).alias("a"), F.lit(0).alias("side"), F.col("rep").alias("chain"))
    links = compare(alone.withColumn("b", F.col("a")))
    several = placed.where(F.col("blocks") > 1).select("rep")
    if several.isEmpty():
        return links

    chains = components(links).select(F.col("node").alias("rep"), F.col("component").alias("chain"))
    chained = settle(leading.join(several, "rep").join(chains, "rep", "left").select("rep", "shingle", F.coalesce("chain", "rep").alias("chain")))
    parted = chained.groupBy("shingle").agg(F.min("chain").alias("low"), F.max("chain").alias("high")).where(F.col("low") < F.col("high"))
    going_on = settle(chained.join(parted.select("shingle"), "shingle"))
    placed = _neighbourhoods(going_on.select("rep", "shingle"), sizes).join(going_on.select("rep", "chain").distinct(), "rep")
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    pairs = placed.select("rep", "component", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"), "side", "chain")
    return links.unionByName(compare(pairs))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` of each document; A-Z count as a-z.

    ``component_id`` is the smallest id that a chain of links reaches, the
    document's own included.  A text with fewer words than a shingle has one
    shingle, all its words; a null or blank text has none and links with
    nothing.  Ids are integers; rows with a null id are left out, and rows
    that repeat an id share the component of all of them.  ``docs`` should be
    a table read from files, whose partitions come out alike when re-read.
    """
    spark = docs.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), ascii_lower(F.col(text_col)).alias("body")
    )
    schema = "doc_id bigint, n_shingles bigint, may_link boolean, set_key binary"
    judged = settle(recurring(texts, slots, _send(slots, shingle_words), np.uint16, _judge(min_percent), schema))
    members = judged.where("may_link").select("doc_id", "set_key")
    reps = settle(members.groupBy("set_key").agg(F.min("doc_id").alias("rep")))
    # A repeated id may bring the text of another class along; its rows share a component anyway.
    wanted = reps.select(F.col("rep").alias("doc_id"))
    read = maybe_listed(texts, "doc_id", wanted)[0].join(wanted, "doc_id", "left_semi")
    classes = settle(read.mapInArrow(_sets(shingle_words), "rep bigint, held array<bigint>"))

    joined = components(_joined(classes, min_percent)).select(F.col("node").alias("rep"), "component")

    reached = members.join(reps, "set_key").join(joined, "rep", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "rep")).alias("component_id"))
    return judged.join(reached, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with the smallest id of each component of similar documents."""
    found = similar_documents(docs, id_col, text_col)
    dropped = settle(found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col)))
    # Most documents stay, and are not shuffled for it.
    some, rest = maybe_listed(docs.where(F.col(id_col).isNotNull()), id_col, dropped)
    return some.join(dropped, id_col, "left_anti").select(*docs.columns).unionByName(rest)
