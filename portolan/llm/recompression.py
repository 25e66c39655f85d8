"""Removal of repeated passages by locally consistent naming of word runs and pairs.

Recompression names the runs and pairs of a sequence so that equal stretches
get equal names inside, wherever they stand.  Here a doubled word gets one
name, and then every two neighbours of which the first's name is of the left
kind and the second's of the right kind.  Names are hashes of what they
stand for, so all tasks name alike without asking each other.  What a phrase
is depends on at most three words around it, and a phrase has at most four.

A window of 20 words therefore holds phrases that do not depend on anything
outside it, and equal windows pick the same one of them as their anchor.

1. The names of all anchors, with the words around them, are compared over
   the corpus.  Where an anchor occurs once, no window that picks it recurs.
2. The windows of recurring anchors are compared whole, and all but the
   first of equal windows are marked.
3. The words under marked windows are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.recurring import recurring, send
from portolan.llm.shared import HashedWords, mix, settle, window_hashes, word_hashes

WINDOW_WORDS = 20

# Words a phrase may have and words around it that it may depend on; what is compared of an anchor.
_PHRASE = 4
_AROUND = 3
_COMPARED = _PHRASE + 2 * _AROUND
_BLOCK_WORDS = 2_000_000


def phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of each phrase: runs of exactly two equal words are named first, then left-right pairs."""
    n = len(hashes)
    same = hashes[1:] == hashes[:-1]
    edge = np.concatenate([[False], same, [False]])
    # A run of two begins where a word equals the next one, but neither the one before nor the one after that.
    double = same & ~edge[:-2] & ~edge[2:]
    start = np.ones(n, bool)
    start[1:] = ~double
    at = np.flatnonzero(start)
    names = hashes[at].copy()
    doubled = np.concatenate([double, [False]])[at]
    names[doubled] = mix(names[doubled] + np.uint64(2))
    kind = mix(names) >> np.uint64(63)
    paired = (kind[:-1] == 0) & (kind[1:] == 1)
    joined = mix(names[:-1][paired] * np.uint64(3) + names[1:][paired])
    names[:-1][paired] = joined
    keep = np.ones(len(at), bool)
    keep[1:] = ~paired
    return at[keep], names[keep]


def anchors(hashes: np.ndarray, window: int = WINDOW_WORDS) -> np.ndarray:
    """For each window of a text, by its start, where its anchor phrase starts."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    order = np.full(len(hashes), 2**64 - 1, np.uint64)
    at, names = phrases(hashes)
    order[at] = mix(names ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(1)
    reach = window - 2 * _AROUND - _PHRASE + 1
    inner = np.lib.stride_tricks.sliding_window_view(order[_AROUND : len(order) - _AROUND - _PHRASE + 1], reach)
    return np.arange(len(hashes) - window + 1) + _AROUND + inner.argmin(axis=1)


def _anchor_names(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    return window_hashes(hashes, _COMPARED)[places - _AROUND] if len(places) else np.empty(0, np.uint64)


def _words(value: pa.Scalar) -> list[bytes]:
    return (value.as_py() or b"").split()


def _send_anchors(slots: int, window: int):
    def block(name: str, ids: list, names: list) -> pa.RecordBatch:
        sizes = np.array([len(n) for n in names], np.int64)
        mark = np.arange(sizes.sum(), dtype=np.uint32)

        def facts(here: np.ndarray) -> bytes:
            return np.concatenate([[len(ids)], np.array(ids, np.int64), sizes, np.flatnonzero(here)]).astype(np.int64).tobytes()

        return send(name, slots, np.concatenate(names), mark, facts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, number = HashedWords(), TaskContext.get().partitionId(), 0
        ids, names, total = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                hashes = word_hashes(_words(text), known)
                places = np.unique(anchors(hashes, window))
                ids.append(doc_id)
                names.append(_anchor_names(hashes, places))
                total += len(hashes)
                if total >= _BLOCK_WORDS:
                    yield block(f"{part}-{number}", ids, names)
                    ids, names, total, number = [], [], 0, number + 1
        if ids:
            yield block(f"{part}-{number}", ids, names)

    return run


def _recurring_anchors(facts: bytes, shared: np.ndarray) -> pa.RecordBatch:
    """Documents with the numbers of their anchors that recur; those without any are left out."""
    facts = np.frombuffer(facts, np.int64)
    n = int(facts[0])
    ids, ends = facts[1 : n + 1], np.cumsum(facts[n + 1 : 2 * n + 1])
    places = np.sort(np.concatenate([facts[2 * n + 1 :], shared.astype(np.int64)]))
    cuts = np.concatenate([[0], np.searchsorted(places, ends)])
    held = [i for i in range(n) if cuts[i] < cuts[i + 1]]
    found = [(places[cuts[i] : cuts[i + 1]] - (ends[i - 1] if i else 0)).astype(np.uint32).tobytes() for i in held]
    return pa.RecordBatch.from_arrays([pa.array(ids[held], pa.int64()), pa.array(found, pa.binary())], ["doc_id", "recurring"])


def _send_windows(slots: int, window: int):
    """Windows of recurring anchors, packed for the slot that owns their hash; of equal ones in a block only the first."""

    def block(found: list) -> Iterator[pa.RecordBatch]:
        held, doc, at = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((at, doc, held))
        held, doc, at = held[order], doc[order], at[order]
        first = np.ones(len(held), bool)
        first[1:] = held[1:] != held[:-1]
        slot = np.where(first, (held % np.uint64(slots)).astype(np.int64), -1)
        order = np.lexsort((at, doc, slot))  # within a slot by document, so that the ids compress
        held, doc, at, slot = held[order], doc[order], at[order], slot[order]
        cuts = np.searchsorted(slot, np.arange(-1, slots + 1))
        # Slot -1 holds what is already known to be repeated.
        used = [i for i in range(slots + 1) if cuts[i] < cuts[i + 1]]
        parts = [[c[cuts[i] : cuts[i + 1]].tobytes() for i in used] for c in (held, doc, at)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i - 1 for i in used], pa.int32()), *[pa.array(p, pa.binary()) for p in parts]], ["slot", "held", "doc", "at"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found, total = HashedWords(), [], 0
        for batch in batches:
            for doc_id, text, places in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                hashes = word_hashes(_words(text), known)
                anchor = anchors(hashes, window)
                if not len(anchor):
                    continue
                starts = np.unique(anchor)
                chosen = np.frombuffer(places.as_py(), np.uint32)
                wanted = np.zeros(len(hashes), bool)
                wanted[starts[chosen[chosen < len(starts)]]] = True
                at = np.flatnonzero(wanted[anchor])
                found.append((window_hashes(hashes, window)[at], np.full(len(at), doc_id, np.int64), at.astype(np.int32)))
                total += len(at)
                if total >= _BLOCK_WORDS:
                    yield from block(found)
                    found, total = [], 0
        if found:
            yield from block(found)

    return run


def _repeats(slots: int):
    """All but the first of equal windows, packed for the slot that gathers their documents."""

    def rows(doc: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(doc):
            home = (mix(doc.view(np.uint64)) % np.uint64(slots)).astype(np.int32)
            order = np.lexsort((at, doc, home))
            home, doc, at = home[order], doc[order], at[order]
            cuts = np.flatnonzero(np.concatenate([[True], home[1:] != home[:-1], [True]]))
            packed = [[c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for c in (doc, at)]
            yield pa.RecordBatch.from_arrays([pa.array(home[cuts[:-1]]), *[pa.array(p, pa.binary()) for p in packed]], ["home", "doc", "at"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, owned = [], {}
        for batch in batches:
            for slot, held, doc, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                doc, at = np.frombuffer(doc, np.int64), np.frombuffer(at, np.int32)
                if slot < 0:
                    known.append((doc, at))
                else:
                    owned.setdefault(slot, []).append((np.frombuffer(held, np.uint64), doc, at))
        for slot in list(owned):
            held, doc, at = (np.concatenate(c) for c in zip(*owned.pop(slot), strict=True))
            order = np.lexsort((at, doc, held))
            again = order[1:][held[order][1:] == held[order][:-1]]
            known.append((doc[again], at[again]))
        if known:
            yield from rows(*(np.concatenate(c) for c in zip(*known, strict=True)))

    return run


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The starts of repeated windows of each document of a slot."""
    parts = [(np.frombuffer(d, np.int64), np.frombuffer(a, np.int32)) for b in batches for d, a in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True)]
    if parts:
        doc, at = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        cuts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1], [True]]))
        for start in range(0, len(cuts) - 1, 10_000):
            some = cuts[start : start + 10_001]
            starts = [at[a:b].tobytes() for a, b in zip(some[:-1], some[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(doc[some[:-1]]), pa.array(starts, pa.binary())], ["doc_id", "starts"])


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                words = _words(text)
                kept = words
                if found.is_valid:
                    starts = np.frombuffer(found.as_py(), np.int32)
                    change = np.bincount(starts, minlength=len(words) + 1)[: len(words) + 1].astype(np.int64)
                    change -= np.bincount(starts + window, minlength=len(words) + 1)[: len(words) + 1]
                    kept = [w for w, covered in zip(words, np.cumsum(change)[:-1].tolist(), strict=True) if not covered]
                joined = b" ".join(kept)
                out.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest(), joined.decode()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words that lie in a window that also starts earlier.

    Earlier means in a document with a smaller id or further left in the same
    one; windows are judged on the texts as given.  Returns doc_id, n_words,
    n_removed, kept_sha256 and kept, the remaining words joined by one blank.
    A null text has no words.  Rows with a null id are left out; ids are
    integers and should be unique, since rows that share one are taken for
    one place.  ``docs`` should be a table read from files, and ``window`` at
    least 12.
    """
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id bigint, recurring binary"
    found = settle(recurring(texts, slots, _send_anchors(slots, window), np.uint32, _recurring_anchors, schema))
    sent = texts.join(found, "doc_id").mapInArrow(_send_windows(slots, window), "slot int, held binary, doc binary, at binary")
    # What is known to be repeated has no owner to meet and is spread over all of them.
    owner = F.when(F.col("slot") < 0, F.pmod(F.xxhash64("at"), F.lit(slots)).cast("int")).otherwise(F.col("slot"))
    repeats = sent.repartition(slots, owner).mapInArrow(_repeats(slots), "home int, doc binary, at binary")
    repeats = settle(repeats.repartition(slots, "home").mapInArrow(_starts, "doc_id bigint, starts binary"))
    return texts.join(repeats, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        _remove(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string"
    )
