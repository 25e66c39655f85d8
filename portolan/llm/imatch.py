"""I-Match fingerprints over randomised lexicon subsets.

Only terms within a band of document frequency count: very common words say
nothing about a text and very rare ones break the match at the first typing
error.  A document's distinct terms are sorted and cut down by several
random subsets of that lexicon, and each cut is hashed.  A subset's hash
survives an edit that misses its terms, so the share of equal hashes tells
how much two texts have in common.

Subsets come in densities of 1/2, 1/4, 1/8 and so on.  A fingerprint uses the
two densities at which a text of its length has about one term per subset,
so short and long texts are told apart equally well, and an edited text of
similar length shares at least one density with the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.shared import HashedWords, mix, word_hashes

# The band, as shares of all documents.  The lower bound also bounds the lexicon: it holds at most the mean number
# of distinct terms of a document divided by it, whatever the size of the corpus.
LOWEST_SHARE = 0.0005
HIGHEST_SHARE = 0.1
SUBSETS = 32
# With fewer terms in the band all distinct terms count.
LEAST_TERMS = 8

# Odd factors: the high bits of a term's hash times a subset's factor draw its lot there, and no two terms get the same product.
_FACTORS = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _terms(text: str, known: HashedWords) -> np.ndarray:
    return np.sort(word_hashes(list(set(text.lower().encode().split())), known))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = HashedWords()
    for batch in batches:
        sets = [_terms(v.as_py() or "", known) for v in batch.column(0)]
        terms, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64), [])
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts, pa.int64())], ["term", "n"])


def lexicon(docs: DataFrame, text_col: str = "text", lowest: float = LOWEST_SHARE, highest: float = HIGHEST_SHARE) -> np.ndarray:
    """Sorted hashes of the terms held by between ``lowest`` and ``highest`` of all documents."""
    texts = docs.select(F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count_terms, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    total = docs.count()
    band = counted.where(F.col("n").between(lowest * total, highest * total)).select("term").toArrow()
    return np.sort(band.column("term").to_numpy().view(np.uint64))


def fingerprint(text: str, band: np.ndarray, known: HashedWords) -> str:
    """Two digits for the density, then a 4-digit hash per subset at that density and at the next; 0000 if it holds no term."""
    terms = _terms(text, known)
    if len(band):
        inside = terms[band[np.minimum(np.searchsorted(band, terms), len(band) - 1)] == terms]
        terms = inside if len(inside) >= LEAST_TERMS else terms
    level = max(len(terms), 1).bit_length() - 1
    parts = [np.zeros(SUBSETS, np.uint64), np.zeros(SUBSETS, np.uint64)]
    for start in range(0, len(terms), 1024):
        lots = (terms[start : start + 1024, None] * _FACTORS).ravel()
        # Only about one term per subset is chosen, and the next density chooses among those.
        chosen = np.flatnonzero(lots <= np.uint64(2 ** (64 - level) - 1))
        for i in (0, 1):
            chosen = chosen[lots[chosen] <= np.uint64(2 ** (64 - level - i) - 1)]
            np.add.at(parts[i], chosen % SUBSETS, mix(lots[chosen]) | np.uint64(1))
    codes = [np.where(p == 0, 0, mix(p) % np.uint64(0xFFFF) + np.uint64(1)).astype(">u2").tobytes().hex() for p in parts]
    return f"{level:02d}{''.join(codes)}"


def likeness(one: str, other: str) -> float:
    """Share of equal subset hashes at the densities both fingerprints have, among subsets that hold a term of either."""
    if one == other:
        return 1.0
    first, second = int(one[:2]), int(other[:2])
    width = 4 * SUBSETS
    equal = used = 0
    for level in {first, first + 1} & {second, second + 1}:
        a = one[2 + (level - first) * width :][:width]
        b = other[2 + (level - second) * width :][:width]
        for i in range(0, width, 4):
            x, y = a[i : i + 4], b[i : i + 4]
            if x != "0000" or y != "0000":
                used += 1
                equal += x == y
    return equal / used if used else 0.0


_ROWS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(one: tuple, following: tuple, band: np.ndarray, known: HashedWords) -> tuple:
    (doc_id, text, own), (_, next_text, next_own) = one, following
    cut = len(text) // 3
    edited = text[: len(text) - cut] + next_text[:cut]
    changed = fingerprint(edited, band, known)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, own, changed, likeness(own, changed), likeness(own, next_own)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = [part.split()[0] for part in _ROWS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _slots(texts: DataFrame, parts: int) -> np.ndarray:
    """Up to ``parts`` ids, ascending, each the largest of a stretch of ids with about as many rows as the others."""
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts, largest = texts.agg(F.percentile_approx("doc_id", shares, 100 * parts), F.max("doc_id")).first()
    return np.unique(np.array([] if largest is None else [*cuts[: parts - 1], largest], np.int64))


def _with_first_of_next(texts: DataFrame, parts: int, tops: np.ndarray) -> DataFrame:
    """One partition for each stretch of ids, in descending order, with the first text of the next stretch at its end."""

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        """The stretch of an id, and the one before it if the id is the largest of its stretch."""
        out = []
        for doc_id in ids.to_pylist():
            at = 0 if doc_id is None else int(np.searchsorted(tops, doc_id))
            first = len(tops) > 1 and doc_id == tops[at]
            out.append([at, (at + 1) % len(tops)] if first else [at])
        return pa.array(out, pa.list_(pa.int32()))

    placed = texts.select("doc_id", "text", F.posexplode(places("doc_id")).alias("guest", "slot"))
    dealt = placed.repartitionById(parts, F.col("slot"))
    return dealt.sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), "text").select("doc_id", "text", "guest")


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy of it, and compare it with both the copy and the next text.

    The next document is the one with the next smaller id; after the smallest
    comes the largest.  The edit replaces the last third of the text's
    characters by the first ones of the next text.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.  A null
    text counts as empty; rows that repeat an id follow each other by text;
    a row with a null id comes last.  Equal texts have equal fingerprints.
    """
    spark = docs.sparkSession
    band = spark.sparkContext.broadcast(lexicon(docs, text_col))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tops = _slots(texts, parts)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each text with the one after it; the last one meets the first of the next stretch, or its own first."""
        known, first, last, closed, rows = HashedWords(), None, None, False, []
        for batch in batches:
            for doc_id, text, guest in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if closed:
                    continue
                text = text.as_py()
                this = (doc_id, text, fingerprint(text, band.value, known))
                if last is None:
                    first = this
                else:
                    rows.append(_compare(last, this, band.value, known))
                last, closed = this, guest > 0
                if len(rows) >= 5_000:
                    yield _rows(rows)
                    rows = []
        if last is not None and not closed:
            rows.append(_compare(last, first, band.value, known))
        if rows:
            yield _rows(rows)

    return _with_first_of_next(texts, parts, tops).mapInArrow(neighbours, _ROWS)
