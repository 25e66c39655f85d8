"""Near duplicates by SetSketch: registers of exponentially spaced minima, banded, compared by likelihood, then verified.

A sketch has a register for each of several hash functions: the least value
among a document's shingles, kept as the number of its step on a scale of
exponentially spaced values and cut off at both ends.  The sketch of a union
is the register-wise maximum of the parts' sketches, and two sketches agree in a register about
as often as a shingle is shared.

1. Documents with equal sets form one class, told by a digest of the set.
2. Six registers make a band.  Classes that agree in a band share a bucket.
   A pair at the least similarity misses all 40 bands about once in 10**8.
3. How many registers are greater, less and equal gives, with the sizes of
   the sets, the likelihood of every similarity.  A pair stays a candidate
   unless all similarities that would link it are far less likely than the best.
   First each class is compared with the class it meets in most buckets; only
   buckets that this leaves in several parts are gone through in full.
4. Chains of candidates enclose all links.  Within them full shingle sets are
   compared, each set with those that no chain of links has reached yet.

Large buckets and chains are cut into blocks, and every two blocks meet in a
task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.components import components
from portolan.llm.jaccard_join import shingles
from portolan.llm.shared import HashedWords, ascii_lower, maybe_listed, settle

SHINGLE_WORDS = 3
MIN_PERCENT = 85

BANDS = 40
_BAND_REGISTERS = 6
_REGISTERS = BANDS * _BAND_REGISTERS
_BASE = 1.001
_RATE = 20
_LAST_STEP = 2**16 - 1
_FACTORS = np.random.default_rng(20).integers(0, 2**31, _REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
# A similarity is ruled out if it is less likely than the best by this many nats, six standard deviations.
_RULED_OUT = 18.0
# Classes of one bucket, and shingles of one chain, that a task takes at a time from each side.
_BLOCK_CLASSES = 8_192
_BLOCK_SHINGLES = 1_000_000


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of 64-bit ``hashes``; the largest value for an empty set."""
    low = np.full(_REGISTERS, 2**32 - 1, np.uint32)
    narrow = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(narrow), 4096):
        np.minimum(low, np.multiply.outer(_FACTORS, narrow[at : at + 4096]).min(axis=1), out=low)
    return low


def registers(low: np.ndarray) -> np.ndarray:
    """Sketches from rows of minima: the step of each on a scale that falls by a constant factor."""
    exponential = -np.log1p(-(low + 0.5) / 2**32) / _RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(_BASE)), 0, _LAST_STEP).astype(np.uint16)


def may_link(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches in ``one`` and ``other``, row by row, may come from sets as similar as ``percent``."""
    more, less = (one > other).sum(axis=-1)[:, None], (one < other).sum(axis=-1)[:, None]
    share = (sizes / (sizes + other_sizes))[:, None]
    most = (np.minimum(sizes, other_sizes) / np.maximum(sizes, other_sizes))[:, None]

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        def chance(part: np.ndarray) -> np.ndarray:
            return np.maximum(-np.log1p(-np.maximum(part, 0) * (_BASE - 1) / _BASE) / np.log(_BASE), 1e-12)

        above, below = chance(share - (1 - share) * similarity), chance(1 - share - share * similarity)
        return more * np.log(above) + less * np.log(below) + (_REGISTERS - more - less) * np.log(np.maximum(1 - above - below, 1e-12))

    least = percent / 100
    best = likelihood(most * np.linspace(0, 1, 33)).max(axis=1)
    linking = likelihood(least + np.maximum(most - least, 0) * np.linspace(0, 1, 9)).max(axis=1)
    return (100 * np.minimum(sizes, other_sizes) >= percent * np.maximum(sizes, other_sizes)) & (linking >= best - _RULED_OUT)


def join_groups(groups: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all groups which chains of near members connect, one for each group joined.

    ``near(i, rest)`` tells which of ``rest`` member ``i`` is near.  Members
    of one group count as joined.  A member is compared only with those that
    nothing has reached yet.
    """
    links, rest = [], np.arange(len(groups))
    while len(rest):
        first = groups[rest] == groups[rest[0]]
        reached, rest = rest[first].tolist(), rest[~first]
        while reached and len(rest):
            i = reached.pop()
            hit = rest[near(i, rest)]
            if len(hit):
                joined, at = np.unique(groups[hit], return_index=True)
                links += [(i, int(j)) for j in hit[at]]
                moved = np.isin(groups[rest], joined)
                reached += rest[moved].tolist()
                rest = rest[~moved]
    return links


def _link_table(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    u, v = zip(*links, strict=True) if links else ((), ())
    return pa.table({"u": pa.array(ids[list(u)], pa.int64()), "v": pa.array(ids[list(v)], pa.int64())})


def _sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, _REGISTERS)


def _sketch(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashedWords()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes, keys, low = [], [], []
                for text in part.column(1).cast(pa.binary()):
                    found = shingles(text.as_py() or b"", known, length)
                    sizes.append(len(found))
                    keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                    low.append(minima(found))
                held = [row.tobytes() for row in registers(np.stack(low))]
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(held, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "sketch"])

    return run


def _likely_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                u, v, n_u, n_v, one, other = batch.columns
                kept = may_link(_sketches(one), _sketches(other), n_u.to_numpy(), n_v.to_numpy(), percent)
                yield pa.RecordBatch.from_arrays([u, v], ["u", "v"]).filter(pa.array(kept))

    return run


def _likely_in_bucket(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sketches, sizes = _sketches(table.column("sketch")), table.column("n").to_numpy()

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            return may_link(sketches[i], sketches[rest], np.full(len(rest), sizes[i]), sizes[rest], percent)

        _, groups = np.unique(table.column("chain").to_numpy(), return_inverse=True)
        return _link_table(table.column("rep").to_numpy(), join_groups(groups, near))

    return run


def _verified(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [np.asarray(held.values) for held in table.column("held")]
        _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(held) for held in sets])
        ends = np.cumsum(sizes)
        tokens = [tokens[end - n : end] for end, n in zip(ends, sizes, strict=True)]
        mark = np.zeros(int(ends[-1]), bool)
        laid = [np.empty(0), np.empty(0), np.empty(0)]

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            if len(laid[0]) != len(rest):
                # The sets still to be reached, end to end; they only get fewer.
                laid[:] = rest, np.concatenate([tokens[j] for j in rest]), np.cumsum(sizes[rest]) - sizes[rest]
            mark[tokens[i]] = True
            common = np.add.reduceat(mark[laid[1]], laid[2], dtype=np.int64)
            mark[tokens[i]] = False
            return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

        return _link_table(table.column("rep").to_numpy(), join_groups(np.arange(len(sets)), near))

    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = HashedWords()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                held = [shingles(text.as_py() or b"", known, length).view(np.int64) for text in part.column(1).cast(pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(held, pa.list_(pa.int64()))], ["rep", "held"])

    return run


def _meetings(placed: DataFrame, group: str, size, limit: int) -> DataFrame:
    """``placed`` once for each meeting (``a``, ``b``) of two blocks of its group; blocks hold about ``limit`` of ``size``."""
    extent = placed.groupBy(group).agg(F.ceil(F.sum(size) / limit).alias("blocks"))
    placed = placed.join(extent, group).withColumn("side", F.pmod(F.xxhash64("rep"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.withColumns({"a": F.least("side", "other"), "b": F.greatest("side", "other")}).drop("blocks", "side", "other")


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Links (``u``, ``v``) whose chains enclose all classes that may be as similar as ``percent``."""
    band = F.xxhash64("band", F.expr(f"substring(sketch, band * {2 * _BAND_REGISTERS} + 1, {2 * _BAND_REGISTERS})"))
    banded = classes.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).select("rep", band.alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("rep").alias("first_rep"), F.max("rep").alias("last_rep"))
    shared = shared.where(F.col("first_rep") < F.col("last_rep")).drop("last_rep")
    held = settle(banded.join(shared, "bucket"))

    met = held.where(F.col("rep") != F.col("first_rep")).groupBy("rep", "first_rep").count()
    closest = met.groupBy("rep").agg(F.max_by("first_rep", F.struct("count", -F.col("first_rep"))).alias("first_rep"))
    one = classes.select(F.col("rep").alias("u"), F.col("n").alias("n_u"), F.col("sketch").alias("one"))
    other = classes.select(F.col("rep").alias("v"), F.col("n").alias("n_v"), F.col("sketch").alias("other"))
    pairs = closest.join(one, F.col("rep") == F.col("u")).join(other, F.col("first_rep") == F.col("v"))
    likely = settle(pairs.select("u", "v", "n_u", "n_v", "one", "other").mapInArrow(_likely_pairs(percent), "u bigint, v bigint"))

    chains = components(likely).select(F.col("node").alias("rep"), F.col("component").alias("chain"))
    chained = held.join(chains, "rep", "left").select("bucket", "rep", F.coalesce("chain", "rep").alias("chain"))
    parted = chained.groupBy("bucket").agg(F.min("chain").alias("low"), F.max("chain").alias("high")).where(F.col("low") < F.col("high"))
    open_buckets = _meetings(chained.join(parted.select("bucket"), "bucket"), "bucket", F.lit(1), _BLOCK_CLASSES)
    full = open_buckets.join(classes, "rep").select("bucket", "a", "b", "rep", "chain", "n", "sketch")
    rest = full.groupBy("bucket", "a", "b").applyInArrow(_likely_in_bucket(percent), "u bigint, v bigint")
    return likely.unionByName(rest)


def sketched_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_percent: int = MIN_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` of each document; A-Z count as a-z.

    Documents link when at least ``min_percent`` of their shingles are in
    common; every link is confirmed on the full sets.  ``component_id`` is
    the smallest id that a chain of links reaches, the document's own
    included, and ``kept`` marks the document that has this id.

    A text with fewer words than a shingle has one shingle, all its words; a
    null or blank text has none and links with nothing.  Ids are integers;
    rows with a null id are left out, and rows that repeat an id share the
    component of all of them.  An empty table gives an empty result.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("doc_id"), ascii_lower(F.col(text_col)).alias("body"))
    sketched = settle(texts.mapInArrow(_sketch(shingle_words), "doc_id bigint, n_shingles bigint, set_key binary, sketch binary"))
    members = sketched.where(F.col("n_shingles") > 0)
    classes = settle(
        members.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.any_value("n_shingles").alias("n"), F.any_value("sketch").alias("sketch"))
    )
    chains = components(_candidates(classes.drop("set_key"), min_percent)).select(F.col("node").alias("rep"), F.col("component").alias("chain"))
    chains = settle(chains)

    wanted = chains.select(F.col("rep").alias("doc_id"))
    read = maybe_listed(texts, "doc_id", wanted)[0].join(wanted, "doc_id", "left_semi")
    sets = read.mapInArrow(_sets(shingle_words), "rep bigint, held array<bigint>")
    sized = chains.join(classes.select("rep", "n"), "rep")
    met = sets.join(_meetings(sized, "chain", "n", _BLOCK_SHINGLES).select("rep", "chain", "a", "b"), "rep")
    links = met.groupBy("chain", "a", "b").applyInArrow(_verified(min_percent), "u bigint, v bigint")

    named = members.select("doc_id", "set_key").join(classes.select("set_key", "rep"), "set_key")
    owned = settle(named.groupBy("doc_id").agg(F.min("rep").alias("first_rep"), F.max("rep").alias("last_rep")))
    # An id with several texts joins their classes.
    repeated = owned.where(F.col("first_rep") < F.col("last_rep"))
    links = links.unionByName(named.join(repeated, "doc_id").select(F.col("rep").alias("u"), F.col("first_rep").alias("v")))
    joined = components(links).select(F.col("node").alias("first_rep"), "component")
    reached = owned.join(joined, "first_rep", "left").select("doc_id", F.coalesce("component", "first_rep").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketched.join(reached, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
