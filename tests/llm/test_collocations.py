"""Phrase mining against counting every phrase of every piece."""

import re
from collections import Counter, defaultdict

import pytest

from portolan.llm.collocations import collocations


def brute_force(rows, min_count, top):
    """The same result from plain counts of all phrases of up to five words."""
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lowered):
            words = re.findall("[^\\x20\\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= min_count}
    inside = set()
    for (lang, p), a in often.items():
        for k in range(2, len(p)):
            inside |= {(lang, p[i : i + k]) for i in range(len(p) - k + 1) if a >= often[lang, p[i : i + k]]}
    found = defaultdict(list)
    for (lang, p), a in often.items():
        if (lang, p) not in inside:
            cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return {
        (lang, rank): (p.decode(), -a, left, right, n[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)
    }


def found_in(docs, **options):
    return {(r.lang, r["rank"]): tuple(r)[2:] for r in collocations(docs, **options).collect()}


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_of_odd_documents(odd_docs, top):
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    want = brute_force(rows, 3, top)
    assert len(want) > 10 and found_in(odd_docs, min_count=3, top=top) == want


def test_pieces_ties_and_repeated_rows(spark):
    # Made-up texts: phrases that end at a stop, overlap themselves, tie, or only ever stand inside a longer one.
    texts = ["New York City. new york", "to be or not to be, to be", "a a a a a a", "x\ty z;x y\nz", "é É é É", "the the. the", ".,;", "\x1cq \x1cq"] * 3
    rows = [(None if i % 5 else "en", t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("lang", "text", "1 AS n", "'-' AS phrase")
    for least in (1, 2, 4):
        assert found_in(docs, min_count=least) == brute_force(rows, least, 2000)
    assert found_in(docs.limit(0)) == {}


def test_products_beyond_64_bits(spark):
    from portolan.llm import collocations as module

    quotient = spark.sql(f"SELECT {module.SCORE_SQL} AS score FROM VALUES (900000000000L, 90000000000000L, 1000000000000L, 7000000000001L) t(a, n, l, r)")
    assert quotient.first()["score"] == 1000 * 900000000000 * 90000000000000 // (1000000000000 * 7000000000001)
