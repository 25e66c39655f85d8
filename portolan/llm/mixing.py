"""Mixing sources to target weights by Sainte-Laguë apportionment of equal token blocks.

The mixture is a number of equal blocks of words.  Sources receive blocks by
the highest quotient ``target / (2 k + 1)``, k being the blocks they already
have, so each gets a whole number of blocks as near its target as rounding
allows.  The same rule splits a source's blocks over its shards by their
sizes.  Inside a shard, documents lie end to end in an order that a seed
fixes, and the quota is taken from its start, going round again where a
source is repeated.  Seeded hashes and totals decide everything, so a rerun
gives the same mixture.

A source has at most ``MAX_SHARDS`` shards, which bounds the rows ranked for
it at any corpus size; the documents themselves are only ordered within
their shard.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.shared import WORD, settle

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 17
MAX_SHARDS = 4096


def apportion(claims: DataFrame, seats: Column, within: Sequence[str], keys: Sequence[str], weight: str) -> DataFrame:
    """Sainte-Laguë seats for each row of ``claims``, separately for each value of ``within``.

    ``seats`` is the number to hand out in the group, ``weight`` a row's
    claim (0 or more).  Adds the column ``quota``.  Ties go to the row whose
    ``keys`` sort first.

    Only the last few seats are ranked: rounding the claims by a divisor
    slightly too large hands out at most ``seats``, by one slightly too small
    at least ``seats``, and the quotients between the two are at most twice
    the number of rows.
    """
    group = Window.partitionBy(*within)
    sized = claims.withColumns({"_seats": seats, "_all": F.sum(weight).over(group), "_rows": F.count(F.lit(1)).over(group)})
    share = F.when(F.col("_all") > 0, F.col(weight) / F.col("_all")).otherwise(0.0)
    lower = F.greatest(F.col("_seats") - F.col("_rows") / 2 - 1, F.lit(0.0))
    upper = F.col("_seats") + F.col("_rows") / 2 + 1
    sized = sized.withColumns(
        {
            "_sure": F.floor(share * lower + 0.5).cast("bigint"),
            "_most": F.when(share > 0, F.floor(share * upper + 0.5)).otherwise(0).cast("bigint"),
        }
    )
    sized = sized.withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    tries = sized.select(
        *within, *keys, weight, "_left", F.explode(F.expr("if(_most > _sure, sequence(_sure, _most - 1), array())")).alias("_k")
    )
    order = [F.desc(F.col(weight) / (2 * F.col("_k") + 1)), *[F.col(k).asc_nulls_last() for k in keys], F.col("_k")]
    won = (
        tries.withColumn("_rank", F.row_number().over(group.orderBy(*order)))
        .where(F.col("_rank") <= F.col("_left"))
        .groupBy(*within, *keys)
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    by = list(dict.fromkeys([*within, *keys]))
    won = won.select(*[F.col(k).alias(f"_won_{k}") for k in by], "_won")
    same = [F.col(k).eqNullSafe(F.col(f"_won_{k}")) for k in by]
    joined = sized.join(won, same, "left").withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
    return joined.select(*claims.columns, "quota")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_ratio: float, max_repeat: float) -> DataFrame:
    """Target words of each source.

    ``sizes``: source, source_size.  Sources in code-point order, null last,
    take the ``weights`` in turn and share ``total_ratio`` of all words; no
    target exceeds ``max_repeat`` times its source, and the excess goes to
    the others by weight until none is above.  Adds ``target``.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").isNull(), F.col("source")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(max_repeat)))
    # Sources reach their caps in the order of cap per weight.  The level is what one unit of weight receives once
    # all sources before this one are full; a source stays below its cap if the level does.
    filling = everything.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").isNull(), F.col("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) * total_ratio - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("_level", level)
    open_level = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("_weight"), "_level")))
    levels = levels.withColumn("_open", open_level.over(everything)["_level"])
    target = F.least("_cap", F.coalesce(F.col("_open") * F.col("_weight"), F.col("_cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_ratio: float = 1.5,
    max_repeat: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mixture takes.

    Returns doc_id, size, source, source_size, target, taken, and quota_blocks
    of the document's shard.  ``taken`` counts repeats; it is at most
    ``max_repeat`` times the size.  A null text has size 0 and a null source
    is a source of its own.  Rows that repeat an id are separate documents.
    An empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = settle(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, total_ratio, max_repeat)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS).cast("bigint")
    targets = targets.withColumns({"_one": F.lit(0), "_blocks": blocks})
    targets = apportion(targets, F.col("_blocks"), ["_one"], ["source"], "target").drop("_one", "_blocks")
    shards = F.least(F.ceil(F.col("source_size") / SHARD_WORDS), F.lit(MAX_SHARDS))
    targets = settle(targets.withColumn("shards", F.greatest(shards, F.lit(1)).cast("bigint")))

    lot = F.xxhash64(F.lit(seed), "doc_id")
    placed = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = placed.withColumn("shard", F.pmod(lot, F.col("shards"))).drop("_source")
    filled = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("source_quota"))
    quotas = apportion(filled, F.col("source_quota"), ["source"], ["shard"], "shard_size").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", F.col("quota").alias("quota_blocks")
    )
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))

    shard = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    start = F.sum("size").over(shard.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    quota = F.col("quota_blocks") * BLOCK_WORDS
    rounds = F.when(F.col("shard_size") > 0, F.floor(quota / F.col("shard_size"))).otherwise(0).cast("bigint")
    rest = quota - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    taken = F.least(rounds * F.col("size") + part, F.col("size") * max_repeat).cast("bigint")
    return placed.select("doc_id", "size", "source", "source_size", "target", taken.alias("taken"), "quota_blocks")


def repeat_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **mixture) -> DataFrame:
    """``docs``, all columns, each row as often as the mixture takes it.

    A document that the mixture takes in part comes whole if at least half
    of that round is taken.  Documents without words are not taken.
    """
    taken = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **mixture)
    rounds = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    times = taken.where(F.col("size") > 0).groupBy("doc_id").agg(F.max(rounds).alias("_times")).where("_times > 0")
    times = times.select(F.col("doc_id").alias("_taken_id"), "_times")
    repeated = docs.join(times, docs[id_col] == times["_taken_id"])
    return repeated.withColumn("_round", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns])
