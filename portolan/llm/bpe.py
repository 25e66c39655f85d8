"""Byte-level BPE: encoding by a lazily built finite-state transducer, decoding as a stream.

Merging pairs by rank has a local test: a sequence of tokens is the encoding
of its bytes exactly when every two neighbours, merged on their own, stay as
they are.  The transducer's states are therefore tokens, and an arc leads
from one token to each that may follow it.  The merge ranks decide an arc
when it is first met; after that it is looked up.  Reading on from a state
takes the longest token that an arc allows and looks ahead no further than
that token's end, turning to a shorter one where no arc leads on.  A place
in the text has one last token that fits all before it, so a place found
closed stays closed and reading takes time in proportion to the text.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How text is split before encoding: contractions, letters, digits, other signs (each with one blank before), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANK_FILE = "byte_bpe_50k.tiktoken"

_PAIRS = 1 << 17
_WORDS = 1 << 18
# Texts whose ids are handed on together, so that a task holds few of them.
_TEXTS_AT_ONCE = 256
_AHEAD = 7
# Signs that often end a word, and the first character past the Latin letters, up to which isalpha and the pattern agree.
_STOPS = (",", ".")
_PLAIN = "\u0250"
_JOINED_BLANK = regex.compile(r"\s (?:\s|\Z)").search


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class Transducer:
    """Encodes pieces of bytes; ``ranks`` must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.starts = {token[:i] for token in ranks for i in range(1, len(token))}
        # Arcs met so far: by state, whether each token may follow.
        self.arcs: dict[int, dict[int, bool]] = defaultdict(dict)
        self.met = 0
        self.spines: tuple[dict, dict] = ({}, {})
        self.shorter: dict[bytes, bytes] = {}
        # Longest token by the next bytes, where these decide it.
        self.ahead: dict[bytes, bytes] = {}

    def _merged(self, data: bytes, below: int) -> list[bytes]:
        """Merge the neighbours of lowest rank while there are any of a rank under ``below``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 62), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """``token`` and the parts it is merged from along its left (0) or right (1) edge, each with the rank that absorbs it."""
        spine = self.spines[side].get(token)
        if spine is None:
            spine, part, absorbed = [], self.bytes[token], 1 << 62
            while True:
                rank = self.ranks[part]
                spine.append((rank, absorbed))
                if len(part) == 1:
                    break
                part, absorbed = self._merged(part, rank)[-side], rank
            self.spines[side][token] = spine
        return spine

    def _fits(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (-1: start of a piece).

        It may unless some part at the right edge of the one merges with a
        part at the left edge of the other before either is absorbed.
        """
        fits = True
        for left, left_absorbed in self._spine(before, 1) if before >= 0 else ():
            start = self.bytes[left]
            for right, right_absorbed in self._spine(token, 0):
                rank = self.ranks.get(start + self.bytes[right])
                if rank is not None and rank < left_absorbed and rank <= right_absorbed:
                    fits = False
        if self.met >= _PAIRS:
            self.arcs.clear()
            self.met = 0
        self.met += 1
        self.arcs[before][token] = fits
        return fits

    def _longest(self, piece: bytes, at: int) -> bytes:
        """The longest token that ``piece`` holds at ``at``."""
        ranks, starts, end = self.ranks, self.starts, at + 1
        best = held = piece[at:end]
        while held in starts:
            end += 1
            longer = piece[at:end]
            if longer == held:
                break
            held = longer
            if held in ranks:
                best = held
        if end <= at + _AHEAD:
            if len(self.ahead) >= _PAIRS:
                self.ahead.clear()
            self.ahead[piece[at : at + _AHEAD]] = best
        return best

    def _next_shorter(self, token: bytes) -> bytes:
        """The longest token that ``token`` begins with, itself aside; empty for a single byte."""
        found = self.shorter.get(token)
        if found is None:
            found = next((token[:k] for k in range(len(token) - 1, 0, -1) if token[:k] in self.ranks), b"")
            self.shorter[token] = found
        return found

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ranks, arcs, ahead, size = self.ranks, self.arcs, self.ahead, len(piece)
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        out, before, at, closed = [], -1, 0, None
        token = self._longest(piece, 0) if piece else b""
        while at < size:
            rank, end = ranks[token], at + len(token)
            fits = arcs[before].get(rank)
            if fits is None:
                fits = self._fits(before, rank)
            if fits and not (closed and end in closed):
                out.append(rank)
                before, at = rank, end
                if at < size:
                    token = ahead.get(piece[at : at + _AHEAD]) or self._longest(piece, at)
                continue
            token = self._next_shorter(token)
            while not token:
                # Nothing that fits leads on from here: go back over the last token and try a shorter one.
                closed = closed or set()
                closed.add(at)
                last = self.bytes[out.pop()]
                at -= len(last)
                before = out[-1] if out else -1
                token = self._next_shorter(last)
        return out


class PackedWords(dict):
    """Encoded text between blanks, as little-endian 32-bit ids; remembers the words met most recently.

    Keys stand for a blank and the text up to the next one.  Splitting at
    blanks first is safe unless a blank lies between other white space,
    which the split pattern joins; such texts are split as a whole.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.encode_piece = Transducer(ranks).encode
        self.split = regex.compile(pattern).findall
        self.stops = {stop: self._packed(stop) for stop in _STOPS}
        self.by_blanks = pattern == SPLIT_PATTERN

    def _packed(self, text: str) -> bytes:
        ids = [i for piece in self.split(text) for i in self.encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and max(word) < _PLAIN:
            ids = self.encode_piece(b" " + word.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        elif word[-1:] in _STOPS and word[:-1].isalpha() and max(word) < _PLAIN:
            return self[word[:-1]] + self.stops[word[-1]]
        else:
            packed = self._packed(" " + word)
        if len(word) <= 64:
            if len(self) >= _WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if not self.by_blanks or _JOINED_BLANK(text):
            return self._packed(text)
        first, *words = text.split(" ")
        return self._packed(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes, pattern: str) -> PackedWords:
    """The encoder of this Python process, which keeps what it has met from one task to the next."""
    return PackedWords(read_ranks(rank_file), pattern)


def _portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The values of ``batches``, few at a time."""
    return (batch.slice(at, _TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), _TEXTS_AT_ONCE))


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_text(spark: SparkSession, rank_file: bytes, text: Column, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of each whole text, packed as little-endian unsigned 32-bit integers; null counts as empty.

    ``rank_file`` is the vocabulary's content, about a megabyte, which each
    executor receives once.  No special token is ever produced.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _encoder(shared.value, pattern)
        for part in _portions(batches):
            yield pa.array([words.encode(v.as_py() or "") for v in part], pa.binary())

    return encode(text)


def decode_stream(chunks: Iterator[bytes], tokens: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of packed ids, each chunk as soon as its characters are whole.

    A character whose bytes lie in several tokens or chunks waits in the
    decoder's state.  Bytes that are no UTF-8 raise an error.
    """
    state = codecs.getincrementaldecoder("utf-8")()
    for chunk in chunks:
        yield state.decode(b"".join(map(tokens.__getitem__, memoryview(chunk).cast("I"))))
    yield state.decode(b"", final=True)


def decode_ids(spark: SparkSession, rank_file: bytes, ids: Column) -> Column:
    """The text of packed ids, as ``encode_text`` makes them; null stays null."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in read_ranks(shared.value).items()}
        size = 1 << 18
        for part in _portions(batches):
            out = []
            for value in part:
                packed = value.as_py()
                chunks = None if packed is None else (packed[i : i + size] for i in range(0, len(packed), size))
                out.append(None if chunks is None else "".join(decode_stream(chunks, tokens)))
            yield pa.array(out, pa.string())

    return decode(ids)
