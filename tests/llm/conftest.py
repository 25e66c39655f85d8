"""Small invented document tables with odd rows: nulls, blanks, copies, repeated rows and a column with a clashing name."""

import pytest


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests; the same seed gives the same words."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 997}" for i in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    base = prose(1, 120)
    passage = prose(9, 40)
    rows = [
        (0, None, None, None), (1, "", "en", "a"), (2, "  \n", None, "a"), (3, "One two", "en", None), (4, "ONE TWO", "en", "b"),
        (5, base, "en", "a"), (6, base + " tail", "en", "b"), (7, base.upper(), "en", "c"), (8, prose(2, 90), "de", "c"),
        (9, prose(3, 60) + " " + passage, "de", "a"), (10, prose(4, 60) + " " + passage + " " + prose(5, 30), "fr", "a"),
        (11, "same " * 70, "en", "b"), (12, "é À ß 你好 " * 30, "fr", "b"), (13, prose(6, 30_000), "de", "a"), (14, "x" * 50_000, "en", "c"),
    ]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    df = spark.createDataFrame([(*r, -1) for r in rows], "doc_id bigint, text string, lang string, source string, component bigint")
    df.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def texts(odd_docs):
    return {r.doc_id: r.text or "" for r in odd_docs.select("doc_id", "text").collect()}
