"""Mixing document sources to target shares of the words.

Everything is SQL functions on columns. Only document sizes are kept between the
steps, and the largest source needs no more than sums per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEEDS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words: runs of characters other than space and the controls from tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that each source gives to the mix.

    sizes: source and source_size, one row per source. Weights repeat over the
    sources in code-point order, null last. All targets add up to all words, unless every
    source is at its limit of `most` times its size; what a limit cuts off
    is shared among the others by weight.

    The limited sources are those with the least size per weight: in that order,
    a source is limited if its share of what the earlier ones leave is above its limit.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    place = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy(F.lit(1))
    rows = rows.withColumn("left", F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    rows = rows.withColumn("rate", F.col("left") / F.sum("weight").over(rest))
    rows = rows.withColumn("limited", F.col("rate") * F.col("weight") > F.col("limit"))
    level = F.max(F.when(~F.col("limited"), F.struct(-F.col("limit") / F.col("weight"), "rate"))).over(everyone)["rate"]
    return rows.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def _drawn(seed: Column) -> Column:
    """Whether a document gets the copy that its source's fraction gives by chance."""
    return F.pmod(F.xxhash64("doc_id", "text_hash", seed), F.lit(1 << 30)) < F.col("part") * (1 << 30)


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """Per source (column of): source_size, target, whole and part of the repetition rate, and the seed of its draws.

    sizes: doc_id, source, size and text_hash of every document. Of `seeds` seeds
    each source uses the one whose drawn words come nearest the fraction, so that a
    source with few or very long documents also meets its target.
    """
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(targets.select(F.col("source").alias("of"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")), "mixture-targets")
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
    sums = [F.sum(F.when(_drawn(F.lit(k)), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(seeds)]
    tried = rated.groupBy("of", "source_size", "target", "whole", "part").agg(*sums)
    away = [F.struct(F.abs(F.col(f"s{k}") - F.col("part") * F.col("source_size")).alias("away"), F.lit(k).alias("seed")) for k in range(seeds)]
    return stored(tried.select("of", "source_size", "target", "whole", "part", F.array_min(F.array(*away))["seed"].alias("seed")), "mixture-rates")


def _copies() -> Column:
    return F.col("whole") + _drawn(F.col("seed")).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """How often each document enters the mix.

    docs: columns doc_id, text and source; others are ignored. Returns one row per
    input row: doc_id, size (words), source_size, target (words its source gives, see
    `source_targets`), taken (size times copies), copies.

    A document enters floor(target / source_size) times, and once more if a hash of
    doc_id, text and its source's seed falls below the fraction, so reruns agree. Null
    and wordless texts have size 0; a null source is a source of its own. Equal rows are
    taken alike. An empty table gives no rows.
    """
    sizes = docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_hash"))
    sizes = stored(sizes, "mixture-sizes")
    rated = sizes.join(source_rates(sizes, weights, most, seeds), F.col("source").eqNullSafe(F.col("of")))
    return rated.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), _copies().alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """The mix itself: the rows of docs, each as often as `mix_sources` says, with the same columns."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_hash")), "mixture-sizes")
    rates = source_rates(sizes, weights, most, seeds)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    rated = row.join(rates, F.col("source").eqNullSafe(F.col("of")))
    return rated.withColumn("copy", F.explode(F.array_repeat(F.lit(1), _copies().cast("int")))).select("row.*")
