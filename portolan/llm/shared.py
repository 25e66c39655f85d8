"""Helpers the corpus operators share: rows written once, word patterns, hashed words."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the blank and the five ASCII controls from tab to carriage return.
WORD = "[^\\x20\\x09-\\x0D]+"

# Bits of the map that tells listed ids, and of each of its rows.
_MAP_BITS = 1 << 26
_ROW_BITS = 1 << 15

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is set."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later jobs read the written rows, so a lost executor costs one read and
    not the computation.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def maybe_listed(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose integer ``column`` may be in ``ids`` (one column), and those where it surely isn't.

    The first part has all rows that are listed and few others.  A bitmap of
    fixed size parts them where they are read, so that a join with ``ids``
    need not shuffle the second part, however many ids there are.
    """

    def place(of: Column) -> Column:
        return F.pmod(F.xxhash64(of.cast("bigint")), F.lit(_MAP_BITS))

    def row(of: Column) -> Column:
        return F.floor(place(of) / _ROW_BITS).cast("int")

    listed = F.col(ids.columns[0])
    bitmap = settle(ids.groupBy(row(listed).alias("map_row")).agg(F.bitmap_construct_agg(place(listed) % _ROW_BITS).alias("map_bits")))
    bit = place(rows[column]) % _ROW_BITS
    byte = F.conv(F.hex(F.substring(bitmap["map_bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    met = rows.join(F.broadcast(bitmap), row(rows[column]) == bitmap["map_row"], "left")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return tuple(met.where(which).select(*[rows[f"`{c}`"] for c in rows.columns]) for which in (marked, ~marked))


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null stays null."""
    return F.when(text.rlike("[^\\x00-\\x7F]"), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))


class HashedWords(dict):
    """64-bit hashes of words (bytes), remembered for the words met most recently."""

    limit = 1 << 19

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_hashes(words: list[bytes], known: HashedWords) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit ``values``; a bijection, so distinct values stay distinct."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive ``hashes``, by its start; empty if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, power = None, 0, 1
    block = mix(hashes)
    factor = 0x9E3779B97F4A7C15
    # Runs of 1, 2, 4, ... words are joined by the binary digits of the length.
    while power <= length:
        if length & power:
            part = block[done : done + n]
            total = part.copy() if total is None else total * np.uint64(factor) + part
            done += power
        if power * 2 <= length:
            block = block[:-power] * np.uint64(factor) + block[power:]
            factor = factor * factor % 2**64
        power *= 2
    return mix(total)
