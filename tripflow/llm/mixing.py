"""Mixing sources to target weights.

Every source should fill a given share of a training mix. Shares are turned into whole
blocks of equally many words by the Sainte-Laguë method: the next block goes to the source
with the highest quotient target / (2 * blocks so far + 1). The blocks are dealt shard by
shard, so that each shard of the mix has the proportions of the whole. A source's documents
lie end to end in a seeded order; its blocks are cut from that line, which starts again
when it is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripflow.llm.columns import free_name
from tripflow.sinks.files import written
from tripflow.sources.tables import read_table

SEPARATORS = r"\x20\x09-\x0D"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 16
SHARDS = 16
SEED = 17
# Documents whose places on the line one task works out together.
BUCKET_ROWS = 10_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SEPARATORS}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that the mix should take from each source, in total as many as there are.

    ``sizes`` has one row per source: source, source_size. Sources in order of their name,
    null last, take the weights in turn. A target above ``max_repeats`` times the source's
    size stops there, and the others share the rest by weight. All targets are then
    min(limit, level * weight), where the level is the highest that any source would reach
    once all sources with a lower limit per weight are full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.row_number().over(by_name)
    limit = F.col("source_size") * float(max_repeats)
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("place", place)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("limit", limit)
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("reached", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("target", F.least("limit", F.max("reached").over(everything) * F.col("weight")))
        .select("source", "source_size", "place", "limit", "total", "target")
    )


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """Blocks that each shard takes from each source: source, shard, blocks, blocks_before.

    Shards 1 to k together hold the apportionment of their common number of blocks, which
    never takes a block back as the number grows. Rounding each source's exact share is off
    by a few blocks in total; only as many blocks around it have to be ranked.
    """
    shard = Window.partitionBy("shard")
    award = shard.orderBy(F.desc(F.col("target") / (2 * F.col("seat") + 1)), "place", "seat")
    contested = (
        targets.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
        .withColumn("most", F.floor(F.col("limit") / block_words))
        .withColumn("house", F.floor(F.floor(F.col("total") / block_words) * F.col("shard") / shards))
        .withColumn("rounded", F.least("most", F.when(F.col("total") > 0, F.round(
            F.col("house") * F.col("target") / F.col("total"))).otherwise(0).cast("long")))
        .withColumn("off", F.abs(F.col("house") - F.sum("rounded").over(shard)))
        .withColumn("sure", F.greatest(F.lit(0), F.col("rounded") - F.col("off")))
        .withColumn("top", F.least("most", F.col("rounded") + F.col("off")))
        .withColumn("left", F.col("house") - F.sum("sure").over(shard))
        .withColumn("seat", F.explode_outer(F.when(
            F.col("top") > F.col("sure"), F.sequence(F.col("sure"), F.col("top") - 1))))
    )
    so_far = (
        contested.withColumn("won", F.col("seat").isNotNull()
                             & (F.count("seat").over(award.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("left")))
        .groupBy("source", "place", "shard").agg((F.first("sure") + F.count_if("won")).alias("so_far"))
    )
    before = F.coalesce(F.lag("so_far").over(Window.partitionBy("place").orderBy("shard")), F.lit(0))
    return so_far.select("source", "shard", (F.col("so_far") - before).alias("blocks"), before.alias("blocks_before"))


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``documents`` needs doc_id, text, source; other columns don't matter. The result has
    doc_id, size, source, source_size, target, taken and shard (the first that the
    document is in, null if none). A document without words takes part with size 0. Rows
    that repeat a doc_id count as documents of their own. No rows give no rows.
    """
    sizes = written(documents.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    buckets = sizes.count() // BUCKET_ROWS + 1
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = sizes.withColumn("bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))

    filled = placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = written(source_targets(
        filled.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, max_repeats), "mix-targets")
    quotas = block_quotas(targets, block_words, shards).groupBy(F.col("source").alias("to")).agg(
        F.sum("blocks").alias("blocks"),
        F.array_sort(F.collect_list(F.struct("shard", "blocks_before"))).alias("dealt"))
    per_source = targets.join(quotas, F.col("source").eqNullSafe(F.col("to"))).select(
        F.col("source").alias("of"), "source_size", "target", (F.col("blocks") * block_words).alias("mixed"), "dealt")
    offsets = filled.withColumn("offset", F.coalesce(F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = offsets.join(per_source, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("bucket").alias("in"), "offset", "source_size", "target", "mixed", "dealt")

    line = Window.partitionBy("source", "bucket").orderBy(order, "doc_id", "size")
    start = F.col("offset") + F.col("within") - F.col("size")
    passes = F.expr("mixed div source_size")
    rest = F.least(F.greatest(F.col("mixed") - passes * F.col("source_size") - start, F.lit(0)), F.col("size"))
    taken = F.when(F.col("size") > 0, passes * F.col("size") + rest).otherwise(0)
    first = F.array_max(F.transform("dealt", lambda x: F.when(
        x["blocks_before"] * block_words <= start, x["shard"])))
    return (
        placed.withColumn("within", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
        .select("doc_id", "size", "source", "source_size", "target", taken.alias("taken"),
                F.when(taken > 0, first).alias("shard"))
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each time that a document is used, with all its columns.

    Columns added, or replaced if there: ``repeat`` (from 1) and ``mixed_words``. Texts are always
    whole. Where a source's share ends within a document, ``mixed_words`` says how many of its
    words belong to the share; the rest is over it. Rows that agree in doc_id (null too) and
    number of words are used equally often.
    """
    mix = free_name(documents, "mix")
    size, taken = F.col(f"{mix}.size"), F.col(f"{mix}.taken")
    plan = plan_mix(documents, **options).filter("taken > 0").groupBy("doc_id", "size").agg(
        F.max("taken").alias("taken")).select(F.struct("doc_id", "size", "taken").alias(mix))
    counted = documents.withColumn(f"{mix}_size", word_count("text"))
    return (
        counted.join(plan, F.col("doc_id").eqNullSafe(F.col(f"{mix}.doc_id")) & (F.col(f"{mix}_size") == size))
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.ceil(taken / size))))
        .withColumn("mixed_words", F.least(size, taken - (F.col("repeat") - 1) * size))
        .drop(mix, f"{mix}_size")
    )


def mix_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 5, 2 and 1 in turn."""
    documents = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    return plan_mix(documents).select("doc_id", "size", "source_size", "target", "taken", "shard")
