"""The corpus jobs over the tables of one folder: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.bpe import decode_ids, encode_text, read_rank_file
from portolan.llm.collocations import collocations
from portolan.llm.exact_dedup import exact_duplicates
from portolan.llm.html import extract_pages
from portolan.llm.imatch import compare_with_next
from portolan.llm.jaccard_join import similar_documents
from portolan.llm.language import fit_language_field, language_of
from portolan.llm.mixing import mix_sources
from portolan.llm.periodic_runs import collapse_runs
from portolan.llm.quality import rate_documents
from portolan.llm.recompression import remove_repeats
from portolan.llm.setsketch import sketched_duplicates
from portolan.sources.tables import read_table


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for the case of A-Z."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by chains of near copies: 75% of five-word shingles in common."""
    return similar_documents(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of each document so that sources weigh 3, 1, 2 in turn and none repeats more than twice."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    field = fit_language_field(docs.where(~held_out))
    labelled = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, field, F.col("text")).alias("found"))
    return labelled.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of each document's token ids and of the text they decode to."""
    ranks = read_rank_file()
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", encode_text(spark, ranks, F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_ids(spark, ranks, F.col("ids")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how near it is to that of an edited copy and of the next document."""
    return compare_with_next(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, judged by their text, their source and its languages."""
    return rate_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 or more words that occur earlier are removed."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def sketched_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by chains of near copies: 85% of three-word shingles in common."""
    return sketched_duplicates(read_table(spark, folder, "documents"))


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most above chance."""
    return collocations(read_table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself: its longest run, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs).withColumns({"longest": longest, "n_runs": F.size("runs").cast("bigint")})
    start, length, period = -F.col("longest.before"), F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id",
        "n_runs",
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length DIV -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
