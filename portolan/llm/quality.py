"""Quality of documents by hierarchical empirical Bayes.

A naive Bayes classifier over telling words and shapes gives each document's
own evidence.  Sites and their sections then have a say: the share of good
documents of each site is shrunk towards the share of the whole corpus, and
that of each section towards its site, the more so the fewer documents it
has.  How strongly to shrink is itself estimated from how much sites differ.
The document's evidence and its section's posterior share give its quality.

Group shares come from grouped sums that are added up inside each task
first, so a site that holds a third of the corpus is no burden.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.shared import settle

# The fit's sample: at most about so many labelled documents.
SAMPLE_DOCUMENTS = 12_000
# A feature counts if this many sampled documents hold it, it shifts the log odds by so much, and the shift is so
# many times its standard error.
LEAST_HOLDERS = 5
LEAST_SHIFT = 2.0
LEAST_CERTAINTY = 2.0

_SIGNS = re.compile(r"[^\w\s]{2,}|[|#*@{}<>$%]")
_STRIPPED = str.maketrans(dict.fromkeys(".,;:!?\"'()[]|*#", " "))


@dataclass(frozen=True)
class Evidence:
    """Log odds of a bad document: before reading it, with no telling feature, and the shift by each such feature."""

    prior: float
    base: float
    shifts: dict[str, float]


def features(text: str) -> set[str]:
    """Distinct lower-case words of a text, and marks (which start with a blank) for shapes that prose rarely has."""
    raw = text.split()
    words = set(text.lower().translate(_STRIPPED).split())
    if not raw:
        return {" empty"}
    found = _SIGNS.findall(text)
    words.update(" sign " + s[:2] for s in set(found))
    if len(found) > len(raw) / 5:
        words.add(" many signs")
    if text == text.upper() and text != text.lower():
        words.add(" capitals")
    if sum(map(eq, raw, raw[1:])) > len(raw) / 5:
        words.add(" doubled words")
    words.add(f" variety {10 * len(set(raw)) // len(raw) if len(raw) > 50 else 'short'}")
    lines = [line for line in text.split("\n") if line.strip()]
    words.add(f" lines {5 * len(set(lines)) // len(lines) if len(lines) > 3 else 'few'}")
    return words


def fit_evidence(rows: Sequence[tuple[str, bool]]) -> Evidence:
    """Learn from texts and whether each is bad."""
    held = {True: Counter(), False: Counter()}
    total = Counter(bad for _, bad in rows)
    for text, bad in rows:
        held[bad].update(features(text))
    shifts = {}
    prior = base = math.log((total[True] + 0.5) / (total[False] + 0.5))
    for word in sorted({*held[True], *held[False]}):
        bad, good = held[True][word], held[False][word]
        among_bad, among_good = (bad + 0.5) / (total[True] + 1), (good + 0.5) / (total[False] + 1)
        shift = math.log(among_bad / among_good)
        error = math.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
        if bad + good >= LEAST_HOLDERS and abs(shift) >= max(LEAST_SHIFT, LEAST_CERTAINTY * error):
            absent = math.log((1 - among_bad) / (1 - among_good))
            base += absent
            shifts[word] = shift - absent
    return Evidence(prior, base, shifts)


def bad_evidence(spark: SparkSession, evidence: Evidence, text: Column) -> Column:
    """Log odds that each whole text is bad; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(evidence)

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shifts = shared.value.shifts
        telling = shifts.keys()
        for batch in batches:
            yield pa.array(
                [shared.value.base + sum(shifts[w] for w in sorted(telling & features(v.as_py() or ""))) for v in batch], pa.float64()
            )

    return weigh(text)


def _shares(scored: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Posterior share of good documents per group of the last level, each level shrunk towards the one above."""
    lowest = settle(scored.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")))
    whole = lowest.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    share = min(max((whole["good"] or 0) / max(whole["n"] or 0, 1), 1e-3), 1 - 1e-3)
    above = None
    for depth in range(1, len(levels) + 1):
        by = list(levels[:depth])
        groups = lowest.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(share))
        else:
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in by[:-1]]
            groups = groups.join(above.select(*[F.col(k).alias(f"_{k}") for k in by[:-1]], F.col("share").alias("prior")), same)
        # Variance of the groups' shares beyond what their sizes explain, against the variance of single documents.
        spread = groups.agg(
            F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2).alias("between"),
            F.sum(F.col("prior") * (1 - F.col("prior"))).alias("chance"),
            F.sum("n").alias("n"),
        ).first()
        excess = max(((spread["between"] or 0) - (spread["chance"] or 0)) / max(spread["n"] or 0, 1), 1e-4)
        strength = max(share * (1 - share) / excess - 1, 1.0)
        groups = groups.withColumn("share", (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength))
        above = settle(groups.select(*by, "n", "share"))
    return above


def rate_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    levels: Sequence[str] = ("source", "lang"),
    least_quality: float = 0.5,
) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1), ``keep``, ``own_quality`` and ``group_share`` of each document.

    ``labels`` has doc_id, quality and toxic; a document is good if its
    quality is 1 and it isn't toxic.  ``levels`` are the columns that name
    its site and, within it, its section.  Labels with a null are not used,
    and without any every document has quality 0.5.  Null sites are a site.
    """
    spark = docs.sparkSession
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    known = labels.where(F.col("quality").isNotNull() & F.col("toxic").isNotNull()).select(F.col("doc_id").alias("_id"), bad.alias("_bad"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(3), "_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * SAMPLE_DOCUMENTS)
    sample = docs.join(F.broadcast(drawn), docs[id_col] == drawn["_id"]).select(F.coalesce(docs[text_col], F.lit("")).alias("text"), "_bad")
    evidence = fit_evidence([(r["text"], r["_bad"]) for r in sample.toLocalIterator()])

    own = bad_evidence(spark, evidence, F.col(text_col))
    scored = docs.select(F.col(id_col).alias("doc_id"), *[F.col(c).alias(f"level{i}") for i, c in enumerate(levels)], own.alias("bad"))
    scored = settle(scored.withColumn("good", 1 / (1 + F.exp("bad"))))
    names = [f"level{i}" for i in range(len(levels))]
    groups = _shares(scored, names).select(*[F.col(k).alias(f"_{k}") for k in names], F.col("share").alias("group_share"))
    rated = scored.join(groups, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in names])
    # The classifier starts from the share of bad documents in its sample; the group's share takes its place.
    odds = F.col("bad") - evidence.prior + F.log((1 - F.col("group_share")) / F.col("group_share"))
    quality = 1 / (1 + F.exp(odds))
    return rated.select("doc_id", quality.alias("quality"), (quality >= least_quality).alias("keep"), F.col("good").alias("own_quality"), "group_share")
