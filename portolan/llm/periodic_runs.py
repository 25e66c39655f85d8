"""Stretches of text that repeat themselves, found by convolving blocks of words with what follows them.

A run is a stretch in which every word equals the one a fixed number of words
later, its period.  Periods are searched scale by scale, each from a power of
two up to the next.  At the scale of ``P`` the text is cut into blocks of
``P`` words; any run of that scale holds a whole block near its start, and
the same words again between ``P`` and ``2P`` words on.

Words are numbers.  The sum of squared differences between a block and the
words at each distance is zero where the block comes again.  All those sums
come from one convolution, computed exactly in the integers modulo a prime
(a number-theoretic transform, written as products of small matrices).  The
distances of the zeros are seeds: each is extended word by word in both
directions, which also discards zeros that hold only modulo the prime.

The work grows with the words times the square of the logarithm of the
longest text, however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4

# 2**16 + 1: has roots of unity for all sizes used, and sums of its squares stay exact in doubles.
_PRIME = 65537
_GENERATOR = 3
# Below this distance words are compared directly, which costs less than a transform.
_DIRECT = 16
_MAX_BLOCK = 4096
_CHUNK = 1 << 18
_BATCH_WORDS = 400_000

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_SCHEMA = "doc_id {id_type}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _reduce(values: np.ndarray) -> np.ndarray:
    """Whole doubles below 2**53, in place, modulo the prime; a multiple of it may come out as the prime itself."""
    values -= np.floor(values * (1 / _PRIME)) * _PRIME
    return values


@lru_cache(maxsize=64)
def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """``root ** (i * j)`` for a root of unity of order ``size``."""
    root = pow(_GENERATOR, (_PRIME - 1) // size, _PRIME)
    table = np.array([pow(root, -k if inverse else k, _PRIME) for k in range(size)], np.float64)
    return table[np.outer(np.arange(rows), np.arange(columns)) % size]


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The transform of each row, as a table of ``k1`` by ``k2`` that ``_restore`` takes."""
    size = rows.shape[1]
    first = 1 << (size.bit_length() - 1) // 2 if size > 128 else 1
    second = size // first
    held = rows.reshape(-1, first, second)
    if first > 1:
        held = _reduce(_powers(first, first, first, inverse) @ held)
        held = _reduce(held * _powers(size, first, second, inverse))
    return _reduce(held.reshape(-1, second) @ _powers(second, second, second, inverse)).reshape(-1, first, second)


def _restore(held: np.ndarray) -> np.ndarray:
    """The rows whose transform is ``held``."""
    _, first, second = held.shape
    size = first * second
    out = _reduce(held.reshape(-1, second) @ _powers(second, second, second, True)).reshape(-1, first, second)
    if first > 1:
        out = _reduce(out * _powers(size, first, second, True))
        out = _reduce(_powers(first, first, first, True) @ out)
    return _reduce(out.reshape(-1, size) * pow(size, -1, _PRIME))


def recurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether each row of ``blocks`` comes again at each place of its window, a row twice as long.

    Values are whole numbers below the prime.  A true answer may be wrong,
    once in as many times as the prime; a false one never is.
    """
    length = blocks.shape[1]
    padded = np.zeros_like(windows)
    padded[:, :length] = blocks
    products = _restore(_reduce(_transform(padded, inverse=True) * _transform(windows)))[:, :length]
    squares = np.zeros((len(windows), 2 * length + 1))
    np.cumsum(windows * windows, axis=1, out=squares[:, 1:])
    differences = (blocks * blocks).sum(axis=1, keepdims=True) + squares[:, length : 2 * length] - squares[:, :length] - 2 * products
    return differences.astype(np.int64) % _PRIME == 0


def _extend(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``at`` in which words equal those ``period`` later."""
    start, end, step = at, at, 64
    while True:
        ahead = words[end + period : end + period + step]
        other = np.flatnonzero(words[end : end + len(ahead)] != ahead)
        if len(other):
            end += int(other[0])
            break
        end, step = end + step, 2 * step
    step = 64
    while True:
        low = max(0, start - step)
        other = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(other):
            return low + int(other[-1]) + 1, end + period
        start, step = low, 2 * step


class _Found:
    """Runs so far, shortest periods first; what a shorter period explains is no run of a longer one."""

    def __init__(self, size: int, min_words: int, min_repeats: int):
        self.runs: list[tuple[int, int, int]] = []
        self.least = min_words, min_repeats
        # The furthest end of the runs that begin at or before each word.
        self.reach = np.zeros(size, np.int64)

    def add(self, start: int, end: int, period: int) -> None:
        if end - start >= max(self.least[0], self.least[1] * period) and self.reach[start] < end:
            self.runs.append((start, end - start, period))

    def close_scale(self, since: int) -> None:
        """Let the runs added since then explain longer periods."""
        for start, length, _ in self.runs[since:]:
            self.reach[start] = max(self.reach[start], start + length)
        if len(self.runs) > since:
            np.maximum.accumulate(self.reach, out=self.reach)


def find_runs(words: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in ``words``, whole numbers in texts that are laid end to end.

    ``ends`` tells for each word where its text ends.  A number that occurs
    nowhere else must stand before, between and after the texts.  Runs are at
    least ``min_words`` long and ``min_repeats`` (4 or more) periods.
    """
    found = _Found(len(words), min_words, min_repeats)
    longest = int((ends - np.arange(len(words))).max(initial=0))
    for period in range(1, min(_DIRECT, longest // min_repeats + 1)):
        same = np.zeros(len(words) - period + 2, bool)
        np.equal(words[:-period], words[period:], out=same[1:-1])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        since = len(found.runs)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= (min_repeats - 1) * period].tolist():
            found.add(start, end + period, period)
        found.close_scale(since)

    scale = _DIRECT
    spread = (words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(_PRIME)
    while min_repeats * scale <= longest:
        block = min(scale, _MAX_BLOCK)
        # A run begins at most one block before its first whole one, so this much text must follow.
        places = np.arange(0, len(words), scale)
        places = places[ends[places] - places > (min_repeats - 1) * scale]
        values = np.concatenate([spread, np.zeros(2 * block, np.uint64)]).astype(np.float64)
        view = np.lib.stride_tricks.sliding_window_view(values, 2 * block)
        seeds = []
        for at in range(0, len(places), max(1, _CHUNK // block)):
            part = places[at : at + max(1, _CHUNK // block)]
            for distance in range(scale, 2 * scale, block):
                row, more = np.nonzero(recurrences(view[part, :block], view[part + distance]))
                start, period = part[row], distance + more
                fresh = found.reach[start] < start + period + scale
                seeds.append(np.stack([period[fresh], start[fresh]], axis=1))
        since, last = len(found.runs), (0, 0)
        for period, start in sorted(map(tuple, np.concatenate(seeds).tolist())) if seeds else ():
            if (period, start) < last or words[start] != words[start + period]:
                continue
            begin, end = _extend(words, start, period)
            found.add(begin, end, period)
            last = (period, end - period)
        found.close_scale(since)
        scale *= 2
    return found.runs


class _Numbers(dict):
    """Words and their numbers, in the order they are first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that are left when each run keeps its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def _report(ids: list, texts: list[list[bytes]], id_type: pa.DataType, least: tuple[int, int]) -> pa.RecordBatch:
    numbers, sizes = _Numbers(), np.array([len(words) for words in texts])
    ends = np.cumsum(sizes + 1) + 1
    laid = np.empty(ends[-1], np.int64)
    limits = np.zeros(ends[-1], np.int64)
    laid[0] = -1
    for i, (words, end) in enumerate(zip(texts, ends.tolist(), strict=True)):
        laid[end - 1 - len(words) : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        laid[end - 1] = -2 - i
        limits[end - 1 - len(words) : end - 1] = end - 1
    runs: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(laid, limits, *least):
        at = int(np.searchsorted(ends, start, side="right"))
        runs[at].append((start - int(ends[at]) + 1 + len(texts[at]), length, period))
    for held in runs:
        held.sort(key=lambda run: (run[0], run[2]))
    columns = [
        pa.array(ids, id_type),
        pa.array(sizes),
        pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in held] for held in runs], _RUNS),
        pa.array([_collapse(words, held) for words, held in zip(texts, runs, strict=True)], pa.binary()).cast(pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of each row: where its text repeats itself, and the text without that.

    ``runs`` lists every stretch of at least ``min_words`` words and
    ``min_repeats`` periods that can't be made longer, by start, then period;
    starts count words from 0.  ``collapsed`` has the words that no run holds
    past its first period, joined by single blanks.

    Texts are searched whole and apart from each other.  A null or blank text
    has no words and no runs.  Ids are passed on as they are, null and
    repeated ones too.
    """
    if min_repeats < 4:
        raise ValueError("runs must have at least four periods")
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, total, kind = [], [], 0, batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())
                total += len(texts[-1])
                if total >= _BATCH_WORDS:
                    yield _report(ids, texts, kind, (min_words, min_repeats))
                    ids, texts, total = [], [], 0
            if ids:
                yield _report(ids, texts, kind, (min_words, min_repeats))

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, _SCHEMA.format(id_type=id_type))
