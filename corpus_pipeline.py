"""From raw documents to token ids: the stages of the training corpus, each a Spark job over all that the last one kept.

Every stage is a function of (spark, docs, folder) and returns a DataFrame.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.bpe import encode_text, read_rank_file
from portolan.llm.exact_dedup import drop_exact_duplicates
from portolan.llm.jaccard_join import drop_similar
from portolan.llm.language import keep_identified
from portolan.llm.mixing import repeat_to_targets
from portolan.sources.lake import scratch_path
from portolan.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is undetermined, as they have no letters."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each component of near copies."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights: a document comes as often as the mixture takes it, or not at all."""
    return repeat_to_targets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian 32-bit integers."""
    ids = encode_text(spark, read_rank_file(), F.col("text"))
    return docs.select("doc_id", "source", "lang", ids.alias("token_ids")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("bigint")
    )


STAGES = [
    ("identify_language", identify_language),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of ``folder``; each result is written to the shared checkpoint folder and re-read."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
