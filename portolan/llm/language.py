"""Language identification by a linear-chain conditional random field over words.

Every word is a position of the chain and every language a label.  A word's
score for a language sums learned weights of its beginnings, endings, inner
letter groups and the word itself (the learned lexicon); learned transitions
say how readily one language follows another.  Forward-backward gives each
word the probability of each language, so text that switches languages is
labelled piece by piece.  A document's language is the one with the largest
expected number of words.

The field is fitted on the calling process from a bounded sample of labelled
documents.  Their words are joined into chains that switch languages, since
documents of one language alone would teach that languages never change.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"

# The fit's sample: about so many documents per language, and so many words of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_WORDS = 250

# Words per chain; a longer text is several chains, all of it counted.
CHAIN = 64

# Characters of a word at one position of the chain; text written without blanks takes a position for each piece.
LONGEST_WORD = 32

_WEIGHTS = 1 << 17
_REMEMBERED = 1 << 17
_WORDS_AT_ONCE = 1 << 16
# Texts whose languages are handed on together.
_TEXTS_AT_ONCE = 512


@dataclass(frozen=True)
class LanguageField:
    """``emit``: weight by feature and language; ``move``: weight of each language after each."""

    languages: tuple[str, ...]
    emit: np.ndarray
    move: np.ndarray


def _words(text: str) -> list[str]:
    """Lower-case words; those over ``LONGEST_WORD`` characters in pieces."""
    words = text.lower().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]


def _features(word: str) -> list[int]:
    """Weight rows of a lower-case word; none if it has no letter."""
    if not (word.isalpha() or any(c.isalpha() for c in word)):
        return []
    w = word.encode()
    keys = [b"=" + w, b"<" + w[:1], b"<" + w[:2], b"<" + w[:3], b">" + w[-1:], b">" + w[-2:], b">" + w[-3:], b">" + w[-4:]]
    keys += [w[i : i + 3] for i in range(len(w) - 2)]
    return [zlib.crc32(k) % _WEIGHTS for k in keys]


def _scores(emit: np.ndarray, features: list[list[int]]) -> np.ndarray:
    """Sum of weights per word, one row each."""
    out = np.zeros((len(features), emit.shape[1]), np.float32)
    used = [i for i, f in enumerate(features) if f]
    if used:
        sizes = [len(features[i]) for i in used]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        out[used] = np.add.reduceat(emit[[k for i in used for k in features[i]]], starts)
    return out


def _word_probabilities(scores: np.ndarray, move: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal width, the first ``lengths`` positions of each being words.

    ``scores``: chain x position x language.  Returns the words'
    probabilities and the expected number of each transition.
    """
    chains, width, _ = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(move - move.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        here = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = here / here.sum(axis=1, keepdims=True)
    moved = np.zeros_like(step)
    for t in range(width - 2, -1, -1):
        after = local[:, t + 1] * back[:, t + 1]
        inside = (lengths > t + 1)[:, None]
        here = after @ step.T
        pair = np.where(inside, ahead[:, t] / np.maximum((ahead[:, t] * here).sum(axis=1, keepdims=True), 1e-30), 0)
        moved += (pair.T @ after) * step
        back[:, t] = np.where(inside, here / here.sum(axis=1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), moved


def _fit(texts: list[tuple[str, str]], seed: int, passes: int = 4) -> LanguageField | None:
    languages = tuple(sorted({lang for _, lang in texts}))
    if not languages:
        return None
    draw, width, n = np.random.default_rng(seed), 32, len(languages)
    pools = [[w for text, lang in texts if lang == label for w in _words(text)[:SAMPLE_WORDS]] for label in languages]
    filled = [i for i, pool in enumerate(pools) if pool]
    emit, move = np.zeros((_WEIGHTS, n), np.float32), np.zeros((n, n), np.float32)
    if not filled:
        return LanguageField(languages, emit, move)
    # Each chain is made of runs of one document language, so that it switches every dozen words or so.
    words, labels = [], []
    at = [0] * n
    while len(words) < sum(map(len, pools)):
        label = int(draw.choice(filled))
        run = int(draw.integers(4, 24))
        pool = pools[label]
        taken = [pool[(at[label] + i) % len(pool)] for i in range(run)]
        at[label] += run
        words += taken
        labels += [label] * run
    chains = max(1, len(words) // width)
    features = [_features(w) for w in words[: chains * width]]
    features += [[]] * (chains * width - len(features))
    truth = np.array((labels + [0] * width)[: chains * width]).reshape(chains, width)
    emit_seen, move_seen = np.full_like(emit, 1e-6), np.full_like(move, 1e-6)
    size = 128
    for _ in range(passes):
        for start in range(0, chains, size):
            part = slice(start, min(start + size, chains))
            own = features[part.start * width : part.stop * width]
            count = part.stop - part.start
            scores = _scores(emit, own).reshape(count, width, n)
            found, moved = _word_probabilities(scores, move, np.full(count, width))
            wrong = found.copy()
            rows = truth[part]
            np.put_along_axis(wrong, rows[:, :, None], np.take_along_axis(found, rows[:, :, None], 2) - 1, 2)
            real = np.zeros_like(move)
            np.add.at(real, (rows[:, :-1], rows[:, 1:]), 1)
            slope = (moved - real) / count
            move_seen += slope**2
            move -= 0.3 * slope / np.sqrt(move_seen)
            flat = np.array([k for f in own for k in f], np.int64)
            if len(flat):
                each = np.repeat(wrong.reshape(-1, n), [len(f) for f in own], axis=0)
                rows_hit, back = np.unique(flat, return_inverse=True)
                total = np.stack([np.bincount(back, each[:, k], len(rows_hit)) for k in range(n)], axis=1) / count
                emit_seen[rows_hit] += total**2
                emit[rows_hit] -= 0.1 * total / np.sqrt(emit_seen[rows_hit])
    return LanguageField(languages, emit, move)


def fit_language_field(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_DOCUMENTS, seed: int = 11
) -> LanguageField | None:
    """Fit on about ``per_language`` documents of each language, drawn by a hash of the id.

    Rows without text or language are not used; with none left the result is None.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    lot = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000))
    wanted = F.coalesce(*[F.when(F.col("lang") == k, F.lit(int(1_000_000 * min(1.0, per_language / n)) + 1)) for k, n in counts.items()])
    # The fit's words stand anywhere in a sampled text; predictions read whole texts.
    size = 20 * SAMPLE_WORDS
    start = 1 + F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.greatest(F.length("text") - size + 1, F.lit(1)))
    rows = known.where(lot < wanted).select(F.substring("text", start, F.lit(size)).alias("text"), "lang").limit(2 * per_language * len(counts)).collect()
    return _fit(sorted((r["text"], r["lang"]) for r in rows), seed)


class _Reader:
    """Labels texts; keeps the scores of the words met most recently."""

    def __init__(self, field: LanguageField):
        self.field = field
        self.clear()

    def clear(self) -> None:
        self.row: dict[str, int] = {}
        self.score = np.zeros((0, len(self.field.languages)), np.float32)
        self.letters = np.zeros(0, bool)

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self.row) > _REMEMBERED:
            self.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.row]
        if new:
            features = [_features(w) for w in new]
            self.row.update(zip(new, range(len(self.row), len(self.row) + len(new)), strict=True))
            self.score = np.concatenate([self.score, _scores(self.field.emit, features)])
            self.letters = np.concatenate([self.letters, np.array([bool(f) for f in features])])
        return np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))

    def expected_words(self, texts: list[list[str]]) -> np.ndarray:
        """Expected number of words of each language, per text; words without letters don't count."""
        n = len(self.field.languages)
        out = np.zeros((len(texts), n))
        sizes = np.array([len(t) for t in texts])
        if not sizes.sum():
            return out
        rows = self._rows([w for t in texts for w in t])
        chains = -(-sizes // CHAIN)
        first = np.concatenate([[0], np.cumsum(chains)[:-1]]) * CHAIN
        place = np.arange(len(rows)) + np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        scores = np.zeros((chains.sum() * CHAIN, n), np.float32)
        scores[place] = self.score[rows]
        lengths = np.bincount(place // CHAIN, minlength=chains.sum())
        found, _ = _word_probabilities(scores.reshape(-1, CHAIN, n), self.field.move, lengths)
        found = found.reshape(-1, n)[place] * self.letters[rows][:, None]
        text = np.repeat(np.arange(len(texts)), sizes)
        return np.stack([np.bincount(text, found[:, k], len(texts)) for k in range(n)], axis=1)


def _portions(texts: Iterator[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """Lower-case words of texts in portions of bounded size; a very long text comes in several, under its number."""
    held, total = [], 0
    for i, text in enumerate(texts):
        words = _words(text or "")
        for start in range(0, max(len(words), 1), _WORDS_AT_ONCE):
            piece = words[start : start + _WORDS_AT_ONCE]
            if held and total + len(piece) > _WORDS_AT_ONCE:
                yield held
                held, total = [], 0
            held.append((i, piece))
            total += len(piece)
    if held:
        yield held


def language_of(spark: SparkSession, field: LanguageField | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (its share of the words, 0 to 1) for each whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if ``field`` is None.
    """
    shared = spark.sparkContext.broadcast(field)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = _Reader(shared.value) if shared.value else None
        for batch in (held.slice(at, _TEXTS_AT_ONCE) for held in batches for at in range(0, len(held), _TEXTS_AT_ONCE)):
            if reader is None:
                yield pa.array([{"lang": UNDETERMINED, "score": 0.0}] * len(batch), kind)
                continue
            total = np.zeros((len(batch), len(reader.field.languages)))
            for portion in _portions(v.as_py() for v in batch):
                np.add.at(total, [i for i, _ in portion], reader.expected_words([words for _, words in portion]))
            sums = total.sum(axis=1)
            best = total.argmax(axis=1)
            score = np.divide(total.max(axis=1), sums, out=np.zeros(len(batch)), where=sums > 0)
            names = [reader.field.languages[b] if s > 0 else UNDETERMINED for b, s in zip(best, sums, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))], ["lang", "score"])

    return label(text)


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs``, all columns, without the rows whose language is undetermined: those whose text has no letter.

    Texts in several languages stay, however evenly they are mixed.  Without
    any labelled row there is no language to name, but the same rows go.
    """
    field = fit_language_field(docs, id_col, text_col, lang_col)
    if field is None:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    return docs.where(language_of(docs.sparkSession, field, F.col(text_col))["lang"] != UNDETERMINED)
