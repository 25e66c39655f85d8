"""Runs of repeated words against trying every start and period."""

import random

import numpy as np
import pytest

from portolan.llm.periodic_runs import collapse_runs, find_runs, recurrences


def brute_force(words, min_words=6, min_repeats=4):
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, min_repeats * q):
                # The smallest period of the stretch must be this one.
                if not any(all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q)):
                    found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words, runs):
    drop = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in drop)


def made_up_texts():
    """Words in loops of many lengths, inside each other and next to each other, and words without a pattern."""
    rng = random.Random(5)
    texts = []
    for size in [0, 1, 5, 6, 7, 24, 64, 65, 200, 333, 900]:
        for letters in (1, 2, 3, 50):
            words = [f"w{rng.randrange(letters)}" for _ in range(size)]
            for _ in range(rng.randrange(4)):
                period, times = rng.randint(1, max(1, size // 5)), rng.randint(3, 9)
                at = rng.randrange(size + 1)
                words[at:at] = words[at : at + period] * times
            texts.append(words[:1500])
    return texts


def test_recurrences_of_blocks():
    rng = np.random.default_rng(3)
    for length in (16, 64, 128, 512):
        windows = rng.integers(0, 3 if length == 16 else 65537, (9, 2 * length)).astype(float)
        blocks = np.stack([row[i : i + length] for i, row in enumerate(windows)])
        found = recurrences(blocks, windows)
        same = np.array([[(row[k : k + length] == block).all() for k in range(length)] for row, block in zip(windows, blocks, strict=True)])
        assert same.any(axis=1).all() and found[same].all() and (found & ~same).sum() <= 1


def test_runs_of_made_up_texts(spark):
    texts = made_up_texts()
    rows = [(i if i % 3 else None, "\t".join(words) if words else None, i) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    found = collapse_runs(docs)
    assert found.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    want = []
    for (doc_id, _, _), words in zip(rows, texts, strict=True):
        runs = brute_force(words)
        want.append((doc_id, len(words), runs, collapse(words, runs)))
    assert sum(len(w[2]) for w in want) > 60
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()] == want
    assert collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("period", [4097, 9000])
def test_periods_beyond_the_largest_block(period):
    loop = np.random.default_rng(period).integers(0, 1000, period)
    words = np.concatenate([[-1], np.arange(2000, 2100), np.resize(loop, 4 * period + 7), [-2]])
    ends = np.full(len(words), len(words) - 1)
    assert find_runs(words, ends) == [(101, 4 * period + 7, period)]


def test_one_word_over_and_over():
    words = np.concatenate([[-1], np.zeros(300_000, np.int64), [-2]])
    assert find_runs(words, np.full(len(words), len(words) - 1)) == [(1, 300_000, 1)]
