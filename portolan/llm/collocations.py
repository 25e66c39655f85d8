"""Phrases whose words keep company more often than chance, mined from a weighted graph of overlapping word runs.

A text is cut into pieces at punctuation and line ends.  In the graph, nodes
are runs of words and an edge is the longest run read from one position of a
piece: five words, or fewer where the piece ends.  Edges carry how often they
were read, which is all that has to be counted:

* A shorter phrase occurs as often as the edges that begin with it: what
  flows out of its node, plus the edges that stop there because a piece ends.
* Where all that flows through a node goes on along one edge, the path is
  unary and the shorter phrase says nothing that the longer one doesn't.

Two neighbouring words that are rare together are in no frequent phrase, so a
piece is also cut between them.  The frequent pairs reach the tasks as a
bitmap of fixed size; a pair that shares its bit with a frequent one makes an
edge longer than needed and changes no count of a frequent phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.shared import HashedWords, mix, settle, word_hashes

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# Decimals of up to 38 digits hold the products exactly, and div drops the remainder.
SCORE_SQL = "1000 * CAST(a AS decimal(16, 0)) * CAST(n AS decimal(16, 0)) DIV (CAST(l AS decimal(18, 0)) * CAST(r AS decimal(18, 0)))"

_BREAK = b"."
_BLOCK_WORDS = 1_000_000
# Bits of the map of frequent pairs, and of each of its rows.
_MAP_BITS = 1 << 26
_ROW_BITS = 1 << 15
# A-Z become a-z; everything that ends a piece becomes the one character that marks a break.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 9)


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of ``text`` in order, with a full stop wherever a piece ends."""
    return text.translate(_PLAIN).replace(_BREAK, b" . ").split()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of whole texts, gathered up to a bounded number of words; texts are a break apart."""
    held: dict[str, list[bytes]] = {}
    total = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            found = words_and_breaks(text.as_py() or b"")
            held.setdefault(lang, [_BREAK]).extend(found)
            held[lang].append(_BREAK)
            total += len(found)
            if total >= _BLOCK_WORDS:
                yield from held.items()
                held, total = {}, 0
    yield from held.items()


def _pairs(lang: str, words: list[bytes], known: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each two neighbours, and whether both are words."""
    hashes = word_hashes(words, known)
    is_word = hashes != np.uint64(known[_BREAK])
    joined = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] + np.uint64(xxhash.xxh3_64_intdigest(lang)))
    return joined, is_word[:-1] & is_word[1:]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = HashedWords()
    for lang, words in _blocks(batches):
        joined, real = _pairs(lang, words, known)
        pair, n = np.unique(joined[real], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """The map of pairs that occur often enough, as bytes; its size doesn't depend on the texts."""
    counted = texts.mapInArrow(_count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    place = F.pmod("pair", F.lit(_MAP_BITS))
    rows = (
        counted.where(F.col("n") >= min_count)
        .groupBy(F.floor(place / _ROW_BITS).cast("int").alias("row"))
        .agg(F.bitmap_construct_agg(place % _ROW_BITS).alias("bits"))
    )
    found = np.zeros((_MAP_BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row in rows.collect():
        found[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _read_edges(frequent, max_words: int):
    """Edges of the graph with their counts, added up within a block; the empty phrase counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bits = HashedWords(), frequent.value
        for lang, words in _blocks(batches):
            joined, real = _pairs(lang, words, known)
            place = joined & np.uint64(_MAP_BITS - 1)
            goes_on = np.zeros(len(words) + max_words, bool)
            goes_on[: len(joined)] = real & ((bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            length, still = np.ones(len(words), np.int64), np.ones(len(words), bool)
            for step in range(max_words - 1):
                still &= goes_on[step : step + len(words)]
                length += still
            edges = Counter(words)
            del edges[_BREAK]
            total = edges.total()
            starts = np.flatnonzero(length > 1)
            # A word that begins a longer edge was counted as an edge of its own above.
            edges.subtract(words[i] for i in starts.tolist())
            edges.update(b" ".join(words[i : i + n]) for i, n in zip(starts.tolist(), length[starts].tolist(), strict=True))
            found = [(phrase, n) for phrase, n in edges.items() if n]
            if total:
                found.append((b"", total))
            phrases = pa.array([phrase for phrase, _ in found], pa.binary()).cast(pa.string())
            counts = pa.array([n for _, n in found], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), phrases, counts], ["lang", "edge", "n"])

    return run


def _phrase_counts(texts: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` in words and ``f`` of every phrase with at least ``min_count`` occurrences."""
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))
    edges = texts.mapInArrow(_read_edges(frequent, max_words), "lang string, edge string, n bigint")
    edges = edges.groupBy("lang", "edge").agg(F.sum("n").alias("n"))
    size = F.length("edge") - F.length(F.replace("edge", F.lit(" "))) + 1
    begun = edges.select("lang", "edge", "n", F.explode(F.sequence(F.lit(1), size)).alias("size"))
    begun = begun.withColumn("phrase", F.expr("substring_index(edge, ' ', size)"))
    counted = begun.groupBy("lang", "phrase").agg(F.sum("n").alias("f"), F.first("size").alias("size"))
    return counted.where(F.col("f") >= min_count)


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
    top: int = TOP,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``: the ``top`` phrases of each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the two
    parts do that it is cut into, ``n`` the words of the language.  ``score``
    is a thousand times how much more often the parts meet than by chance,
    rounded down, at the cut where that is least.  A phrase that always
    stands inside a longer one is left out.

    Only A-Z are lower-cased.  A null language is ``und``; null and blank
    texts have no words; repeated rows count each time; ids aren't read.  An
    empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    known = settle(_phrase_counts(texts, min_count, max_words))
    words = known.where(F.col("phrase") == "").select("lang", F.col("f").alias("n"))

    cuts = known.where(F.col("size") > 1).select(
        "lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    )
    cuts = cuts.withColumns(
        {"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - size)")}
    )
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    cuts = settle(cuts)

    # The inner nodes of unary paths: all that reads on from them, or up to them, takes the same edge.
    inner = cuts.where((F.col("cut") == F.col("size") - 1) & (F.col("l") == F.col("a"))).select("lang", F.col("first").alias("phrase"))
    inner = inner.unionByName(
        cuts.where((F.col("cut") == 1) & (F.col("r") == F.col("a"))).select("lang", F.col("rest").alias("phrase"))
    )
    weakest = F.min(F.struct(F.expr(SCORE_SQL).alias("score"), "cut", "l", "r")).alias("at")
    scored = cuts.join(words, "lang").groupBy("lang", "phrase", "a", "n").agg(weakest).join(inner, ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")
