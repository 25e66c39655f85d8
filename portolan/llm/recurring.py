"""Which hashes occur in more than one place of a corpus, told back to where they occur.

Tasks gather their rows in blocks.  A block sends each distinct hash once to
the slot that owns it, with a mark that says what it belongs to; the owner
answers with the marks whose hashes other blocks sent too.  Hashes that
recur inside a block are settled there, so one that fills a third of the
corpus is still sent once per block.  Only 32 bits of a hash travel besides
its slot: the answer may now and then call a hash recurring that isn't, but
never misses one that is.

Blocks are named by partition and order, so the rows must come from a scan
of files, which a re-run task reads alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

_NAMES = ["slot", "block", "held", "mark"]
_SENT = "slot int, block string, held binary, mark binary"
_ANSWERED = "block string, mark binary, facts binary"


def send(block: str, slots: int, held: np.ndarray, mark: np.ndarray, facts: Callable[[np.ndarray], bytes]) -> pa.RecordBatch:
    """The rows a block sends.

    ``mark`` says what each hash in ``held`` belongs to; the largest value of
    its type is reserved.  ``facts`` gets a flag per hash, whether it recurs
    within the block, and returns what ``collect`` will see of the block.
    """
    order = np.argsort(held, kind="stable")
    ranked, own = held[order], mark[order]
    first = np.ones(len(ranked), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    several = ~first
    several[:-1] |= ~first[1:]
    here = np.zeros(len(held), bool)
    here[order] = several
    own[several] = np.iinfo(mark.dtype).max
    ranked, own = ranked[first], own[first]
    slot = (ranked % np.uint64(slots)).astype(np.int32)
    order = np.argsort(slot, kind="stable")
    ranked, own = (ranked[order] >> np.uint64(32)).astype(np.uint32), own[order]
    cuts = np.searchsorted(slot[order], np.arange(slots + 1))
    used = [i for i in range(slots) if cuts[i] < cuts[i + 1]]
    columns = [
        pa.array([*used, xxhash.xxh32_intdigest(block) % slots], pa.int32()),
        pa.array([block] * (len(used) + 1)),
        pa.array([*[ranked[cuts[i] : cuts[i + 1]].tobytes() for i in used], facts(here)], pa.binary()),
        pa.array([*[own[cuts[i] : cuts[i + 1]].tobytes() for i in used], None], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, _NAMES)


def _answer(kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[int, list] = defaultdict(list)
        for batch in batches:
            for slot, block, held, mark in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if mark is None:
                    yield _answer_rows([(block, None, held)])
                else:
                    slots[slot].append((block, np.frombuffer(held, np.uint32), np.frombuffer(mark, kind)))
        for slot in list(slots):
            parts = slots.pop(slot)
            held = np.concatenate([p[1] for p in parts])
            order = np.argsort(held, kind="stable")
            same = held[order][1:] == held[order][:-1]
            shared = np.zeros(len(held), bool)
            shared[order[1:][same]] = True
            shared[order[:-1][same]] = True
            rows, start = [], 0
            for block, own, mark in parts:
                hit = mark[shared[start : start + len(own)] & (mark != np.iinfo(kind).max)]
                start += len(own)
                if len(hit):
                    rows.append((block, hit.tobytes(), None))
            if rows:
                yield _answer_rows(rows)

    return run


def _answer_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["block", "mark", "facts"])


def recurring(rows: DataFrame, slots: int, sender, kind: type, collect: Callable[[bytes, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Send the hashes of ``rows`` with ``sender`` and build the result of each block with ``collect``.

    ``sender`` maps record batches to what ``send`` returns, with marks of
    the numpy type ``kind``.  ``collect`` gets a block's facts and the marks
    that recur in other blocks, a mark once for each of its hashes.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts, marks = {}, defaultdict(list)
        for batch in batches:
            for block, mark, fact in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if mark is None:
                    facts[block] = fact
                else:
                    marks[block].append(np.frombuffer(mark, kind))
        for block in list(facts):
            yield collect(facts.pop(block), np.concatenate([np.empty(0, kind), *marks.pop(block, ())]))

    answered = rows.mapInArrow(sender, _SENT).repartition(slots, "slot").mapInArrow(_answer(np.dtype(kind)), _ANSWERED)
    return answered.repartition(slots, "block").mapInArrow(gather, schema)
