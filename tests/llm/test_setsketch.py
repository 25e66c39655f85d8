"""Sketched near duplicates against comparing every two documents, and the parts they are made of."""

import random

import numpy as np

from portolan.llm.setsketch import join_groups, may_link, minima, registers, sketched_duplicates


def brute_force(texts, percent=85, length=3):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and top(a) != top(b) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(sets[i]), top(i), i == top(i)) for i in sets}


def found_in(docs):
    return {r.doc_id: tuple(r)[1:] for r in sketched_duplicates(docs).collect()}


def test_odd_documents(odd_docs, texts):
    assert found_in(odd_docs) == brute_force(texts)
    assert found_in(odd_docs.limit(0)) == {}


def test_chains_of_edits_and_shared_passages(spark, tmp_path):
    # Made-up texts: chains of copies that drift apart, copies just about as similar as needed, and texts that share half.
    rng = random.Random(11)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    texts, passage = [], words(150)
    for _ in range(12):
        text = words(200)
        for _ in range(rng.randrange(1, 14)):
            texts.append(text)
            text = list(text)
            for at in rng.sample(range(len(text)), rng.randrange(9)):
                text[at] = f"e{rng.randrange(10**6)}"
    texts += [passage + words(rng.choice([15, 30, 60, 150])) for _ in range(80)]
    texts += texts[:5]
    rng.shuffle(texts)
    rows = [(i * 3, " ".join(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id int, text string").repartition(4).write.parquet(str(tmp_path / "d"))
    want = brute_force(dict(rows))
    assert 20 < sum(kept for *_, kept in want.values()) < len(rows) - 40
    assert found_in(spark.read.parquet(str(tmp_path / "d"))) == want


def test_rows_without_an_id_and_with_the_same_one(spark):
    # Made-up rows: 5 has two texts, one of them also that of 3 and one that of 9.
    one, other = (" ".join(f"{k}{i}" for i in range(50)) for k in "ab")
    docs = spark.createDataFrame([(5, one), (5, other), (3, one), (9, other), (None, one), (7, "c d e f")], "doc_id long, text string")
    found = sketched_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 3), (7, 7), (9, 3)]


def test_sketches_merge_and_agree_as_often_as_shingles_are_shared():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 30_000).astype(np.uint64)
    one, other = pool[:20_000], pool[2_000:22_000]
    low = np.stack([minima(one), minima(other), minima(pool[:22_000])])
    sketches = registers(low)
    assert (np.maximum(sketches[0], sketches[1]) == sketches[2]).all()
    assert abs((sketches[0] == sketches[1]).mean() - 18 / 22) < 0.12
    sizes = np.array([20_000])
    assert may_link(sketches[:1], sketches[1:2], sizes, sizes, 80)[0] and not may_link(sketches[:1], sketches[1:2], sizes, sizes, 97)[0]
    assert registers(minima(np.empty(0, np.uint64))).max() == 0


def test_groups_are_joined_through_chains():
    place = np.array([0, 10, 1, 11, 5, 2, 30, 31])
    links = join_groups(np.array([0, 1, 2, 3, 4, 5, 6, 0]), lambda i, rest: abs(place[rest] - place[i]) <= 1)
    assert sorted(tuple(sorted(pair)) for pair in links) == [(0, 2), (1, 3), (2, 5), (6, 7)]
