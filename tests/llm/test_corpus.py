"""Each corpus operator against a brute-force version, an exact round trip or rows whose answer is plain."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from portolan.llm import bpe, html, imatch, jaccard_join, language, mixing, quality, warc
from portolan.llm.exact_dedup import build_index, drop_exact_duplicates, exact_duplicates
from portolan.llm.jaccard_join import drop_similar, similar_documents
from portolan.llm.recompression import remove_repeats
from portolan.llm.shared import maybe_listed, settle


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def fold(text: str) -> bytes:
    return text.encode().lower()


def test_exact_duplicates(odd_docs, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(fold(text), []).append(i)
    want = {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}
    assert {r.doc_id: tuple(r)[1:] for r in exact_duplicates(odd_docs).collect()} == want
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def test_index_splits_overfull_buckets(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    index = build_index(docs, bucket_capacity=16)
    sizes = [r["count"] for r in index.entries.groupBy("bucket").count().collect()]
    assert sum(sizes) == 300 and max(sizes) <= 16 and len(sizes) > 300 // 16


def test_similar_documents(odd_docs, texts):
    sets = {}
    for i, text in texts.items():
        words = fold(text).split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(odd_docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert drop_similar(odd_docs).count() == len(set(root.values()))
    assert similar_documents(odd_docs.limit(0)).count() == 0


def test_large_groups_of_near_copies_are_moved_once(spark, tmp_path, monkeypatch):
    # Made-up rows: 300 near copies of one text; pairs that share less than the needed part with a neighbour; two linked ones far apart.
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"tail{i}"])) for i in range(300)]
    rows += [(1000 + i, " ".join(f"c{k}" for k in range(i * 12, i * 12 + 60))) for i in range(40)]
    rows.append((5000, rows[330][1] + " more"))
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "docs"))
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 600)
    moved = []

    def watched(df):
        df = settle(df)
        if {"a", "b", "side"} <= set(df.columns):
            moved.append(df.where("component < 1000").count())
        return df

    monkeypatch.setattr(jaccard_join, "settle", watched)
    found = {r.doc_id: r.component_id for r in similar_documents(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert found == {i: 0 if i < 300 else 1030 if i == 5000 else i for i, _ in rows}
    # About 30 blocks: every two of them would have met 30 times 300 classes.
    assert 300 <= sum(moved) < 1500


def test_ids_are_told_apart_where_they_are_read(spark):
    rows = spark.range(20_000).select(F.col("id").cast("int").alias("doc_id"), F.lit("x").alias("a.b"))
    rows = rows.unionByName(rows.where("doc_id < 5")).union(spark.sql("SELECT CAST(NULL AS INT), 'x'"))
    some, rest = maybe_listed(rows, "doc_id", spark.range(0, 20_000, 40))
    held = [r.doc_id for r in some.collect()]
    assert set(range(0, 20_000, 40)) <= set(held) and len(held) < 600 and held.count(0) == 2
    assert some.columns == rows.columns and rest.count() + len(held) == 20_006


def test_rows_that_repeat_an_id_share_a_component(spark, tmp_path):
    # Made-up rows: 5 has two texts, one of them also that of 3 and the other nearly that of 9; 8 is there twice.
    one, other, alone = (" ".join(f"{k}{i}" for i in range(80)) for k in "abc")
    rows = [(3, other), (5, one), (5, other), (8, alone), (8, alone), (9, one + " end"), (None, one)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "docs"))
    found = {(r.doc_id, r.component_id) for r in similar_documents(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert found == {(3, 3), (5, 3), (8, 8), (9, 3)}


def test_repeated_passages(odd_docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = texts[i].encode().split()
        covered = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                covered.update(range(k, k + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in covered)
        want[i] = (len(words), len(covered), sha(kept), kept.decode())
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeats(odd_docs).collect()} == want
    assert want[10][1] == 40 and want[11][1] > 0


def test_mixture(odd_docs, texts):
    rows = mixing.mix_sources(odd_docs).collect()
    again = mixing.mix_sources(odd_docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert {r.doc_id: r.size for r in rows} == {i: len(t.encode().split()) for i, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= mixing.BLOCK_WORDS


def test_apportionment_gives_highest_quotients(spark):
    claims = spark.createDataFrame([(0, "a", 53.0), (0, "b", 24.0), (0, "c", 23.0), (0, "d", 0.0)], "g int, k string, w double")
    for seats in (1, 4, 7, 50):
        got = {r.k: r.quota for r in mixing.apportion(claims, F.lit(seats), ["g"], ["k"], "w").collect()}
        quotients = sorted(((-w / (2 * n + 1), k) for k, w in (("a", 53), ("b", 24), ("c", 23)) for n in range(seats)))[:seats]
        assert got == {k: sum(x == k for _, x in quotients) for k in "abcd"}


def test_encoding_equals_the_vocabulary_library(odd_docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_rank_file()
    table = bpe.read_ranks(ranks)
    plain = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    spark = odd_docs.sparkSession
    ids = odd_docs.select("doc_id", bpe.encode_text(spark, ranks, F.col("text")).alias("ids"))
    for row in ids.withColumn("text", bpe.decode_ids(spark, ranks, F.col("ids"))).collect():
        assert memoryview(bytes(row.ids)).cast("I").tolist() == plain.encode_ordinary(texts[row.doc_id])
        assert row.text == texts[row.doc_id]
    words = bpe.PackedWords(table)
    for text in ("a   b", "x \n y", "don't  ", " é  b", "²3 ½x", "\n\n  b"):
        assert memoryview(words.encode(text)).cast("I").tolist() == plain.encode_ordinary(text)


def test_decoding_waits_for_whole_characters():
    tokens = {0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"a"}
    chunks = [bytes(memoryview(__import__("array").array("I", [i])).cast("B")) for i in (0, 1, 2)]
    assert list(bpe.decode_stream(iter(chunks), tokens)) == ["", "é", "a", ""]


def test_language_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    field = language.fit_language_field(docs.where("doc_id % 5 > 0"))
    held = docs.where("doc_id % 5 = 0").select("lang", language.language_of(spark, field, F.col("text"))["lang"].alias("found"))
    assert held.where("lang = found").count() >= 0.97 * held.count()


def test_text_without_letters_has_no_language(odd_docs):
    field = language.fit_language_field(odd_docs)
    found = odd_docs.select("doc_id", language.language_of(odd_docs.sparkSession, field, F.col("text")).alias("f")).collect()
    assert {r.doc_id for r in found if r.f.lang == "und"} == {0, 1, 2}
    assert language.fit_language_field(odd_docs.limit(0)) is None


def test_all_of_a_long_word_counts():
    # Beside the word itself, its middle counts.
    one, other = (set(language._features("a" * 14 + middle + "b" * 10)) for middle in ("klm", "xyz"))
    assert len(one - other) > 1
    # Made-up text without blanks: every piece of it has a position of its own.
    text = "漢字かな" * 20
    ((_, words),) = next(language._portions(iter([text])))
    assert len(words) == 3 and "".join(words) == text


def test_texts_in_several_languages_are_kept(spark):
    # Made-up documents; the last but one is split evenly over three languages.
    words = {"en": "the house and the garden with the", "de": "der Garten und das Haus mit einem", "fr": "le jardin et la maison avec une"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(list(words.items()) * 5)] + [(50, " ".join(words.values()), None), (51, "12 - 34", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    want = {r[0] for r in rows} - {51}
    assert {r.doc_id for r in language.keep_identified(docs).collect()} == want
    assert {r.doc_id for r in language.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == want


def test_fingerprints(odd_docs, texts):
    rows = {r.doc_id: r for r in imatch.compare_with_next(odd_docs).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        cut = len(texts[i]) // 3
        assert rows[i].edited_sha256 == sha((texts[i][: len(texts[i]) - cut] + texts[following][:cut]).encode())
        assert rows[i].n_chars == len(texts[i]) and 0 <= rows[i].near_edited <= 1
    assert rows[0].fingerprint == rows[1].fingerprint and rows[13].near_edited > 10 * rows[13].near_next


def test_fingerprints_of_odd_tables(spark):
    def follow(rows: list) -> dict:
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        return sorted((-1 if r.doc_id is None else r.doc_id, r.edited_sha256) for r in imatch.compare_with_next(docs).collect())

    assert follow([]) == []
    assert follow([(4, "abc")]) == [(4, sha(b"aba"))]
    # Repeated ids follow each other by text, and null ids come last.
    assert follow([(None, "xyz"), (7, "def"), (7, "abc"), (2, "ghi")]) == [(-1, sha(b"xya")), (2, sha(b"ghx")), (7, sha(b"abd")), (7, sha(b"deg"))]
    assert follow([(None, "xyz"), (None, "abc")]) == [(-1, sha(b"abx")), (-1, sha(b"xya"))]


def test_main_text_leaves_out_the_frame():
    page = (
        "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><header>Top</header><article><h1>A &amp; B</h1>"
        "<p>First <b>bold</b>.<p>Second&nbsp;line<!-- no --><script>x('</p>')</script><ul><li>One<li>Two</ul></article>"
        "<div class='comments'>Nice!</div><footer>End</footer>"
    )
    assert html.main_text(page) == "A & B First bold. Second line One Two"
    assert html.main_text(None) == html.main_text("") == ""


def test_every_page_is_extracted(spark):
    # Made-up pages of one host, one without content and one without a url.
    rows = [(i, f"https://a.example/{i}", f"<p>Story {i}</p><div>Read more here</div>", 0) for i in range(6)]
    rows += [(6, "https://a.example/6", None, 0), (7, None, "<p>Alone</p>", 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, frame int")
    want = {i: f"Story {i}" for i in range(6)} | {6: "", 7: "Alone"}
    found = html.extract_pages(pages).collect()
    assert {r.page_id: r.text for r in found} == want and all(r.n_chars == len(r.text) for r in found)
    assert html.extract_pages(pages.limit(0)).count() == 0


def test_article_inside_a_telling_name_is_kept():
    story = "<p>A long story about ships.</p><p>It has two parts.</p>"
    want = "A long story about ships. It has two parts."
    for name in ("content has-sidebar", "post comments-open", "content sidebar"):
        assert html.main_text(f"<nav>Menu</nav><div class='{name}'>{story}</div><div class='ad'>Buy</div>") == want
        assert html.main_text(f"<div class='{name}'><article>{story}</article><div class='comments'><article class='comment'>Nice!</article></div></div>") == want
    assert html.main_text(f"<form><div>{story}</div></form>") == want
    assert html.main_text(f"<article><div class='social'>{story}</div><div class='share'>Send</div></article>") == want


def test_frame_is_counted_over_all_pages_of_a_host(spark):
    # Made-up pages: a long notice without a telling name, an error page, a host of two pages, and copies of one article.
    notice = "This shop sends parcels on every working day before noon and takes back what you do not like within thirty days"
    rows = [(f"https://shop.example/{i}", f"<div><p>Story {i}</p><div>{notice}</div></div>", f"Story {i}") for i in range(30)]
    rows += [("https://shop.example/gone", "<h1>Gone</h1>", "Gone")]
    rows += [(f"https://two.example/{i}", f"<p>Tale {i}</p><div>{notice}</div>", f"Tale {i}") for i in range(2)]
    rows += [(f"https://copies.example/{i}", f"<nav>{i}</nav><p>One article</p>", "One article") for i in range(9)]
    pages = spark.createDataFrame([(i, url, page) for i, (url, page, _) in enumerate(rows)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in html.extract_pages(pages).collect()} == {i: text for i, (_, _, text) in enumerate(rows)}


def test_quality_keeps_prose(spark):
    # Made-up labelled rows: every third one is shouted.
    docs = [(i, " ".join(f"w{(i * 31 + k * k) % 200}" for k in range(60)), f"s{i % 4}", "en") for i in range(90)]
    docs = [(i, t.upper() if i % 3 == 0 else t, s, lang) for i, t, s, lang in docs] + [(90, None, None, None)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)], "doc_id bigint, quality int, toxic int")
    rated = {r.doc_id: r.keep for r in quality.rate_documents(table, labels).collect()}
    assert len(rated) == 91 and all(rated[i] == (i % 3 > 0) for i in range(90))


def test_audit_finds_damaged_and_missing_records(spark):
    records = spark.range(400).select(F.col("id").alias("record_id"), F.repeat(F.col("id").cast("string"), 500).cast("binary").alias("record"))
    sound = warc.lay_out(records, 3)
    copy = sound.where("record_id != 7").withColumn("record", F.when(F.col("record_id") == 55, F.lit(b"?")).otherwise(F.col("record")))
    found = {(r.record_id, r.problem) for r in warc.audit_replicas(sound, copy).collect()}
    assert found == {(7, "missing"), (55, "differs")}
    assert warc.audit_replicas(sound, sound).count() == 0
