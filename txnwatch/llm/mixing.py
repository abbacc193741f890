"""Mixing sources to target weights, each source repeated a limited number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.llm.common import WORD_PATTERN, read_table, save

LOT_BITS, BIN_BITS = 40, 12
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """``sizes`` (``source, source_size, weight``, one row per source) with each source's ``target``.

    Targets are shares of the total size by weight. A source whose share would exceed
    ``max_epochs`` times its size stops there, and the others take up the excess by weight
    until none is above its limit. At that fixed point all sources that are not full stand
    at one level per unit of weight. With sources in order of limit per weight, the level
    that fills all before a source and leaves the rest to the others is highest there.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    ordered = Window.orderBy(limit / F.col("weight"), "source")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(0, Window.unboundedFollowing)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = sizes.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(limit, level * F.col("weight"))).drop("level")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """``row, size, source_size, target, repeats`` for each row of ``docs`` (``doc_id, text, source``).

    ``row`` holds all columns the document came with. Its size is its number of words, zero
    for a null text. Sources in code point order, null last, take the given weights in turn.
    With r = target / source size, every document is repeated floor(r) times, and those of
    smallest lot once more, as many as bring the source nearest to its target. Lots are
    seeded hashes of doc_id and text, so reruns agree and equal rows share their fate. A
    source without words has target zero. No documents give no rows.

    The cut-off among a source's lots comes from sums over equal bins of lots, then from the
    rows of one bin, so that no task ever holds a whole source. Cut-offs are saved before
    documents are joined to them: with their size known, Spark sends them to the documents
    or splits large sources.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
    lot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - LOT_BITS)
    # In a struct, null sources are equal to each other, so plain joins match them.
    sized = docs.select(F.struct("*").alias("row"), F.struct("source").alias("source"), size.alias("size"), lot.alias("lot"))
    sized = sized.withColumn("bin", F.shiftright("lot", LOT_BITS - BIN_BITS))
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))

    turn = (F.row_number().over(Window.orderBy(F.col("source.source").asc_nulls_last())) - 1) % len(weights)
    sources = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sources, max_epochs).withColumn("whole", whole)
    targets = targets.withColumn("part", F.col("target") - F.col("whole") * F.col("source_size"))

    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    summed = bins.withColumn("before", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
    edges = summed.join(targets.select("source", "part"), "source").where("before < part AND part <= before + bin_size")
    lots = sized.select("source", "bin", "lot", "size").join(edges.drop("bin_size"), ["source", "bin"])
    lots = lots.groupBy("source", "before", "part", "lot").agg(F.sum("size").alias("size"))
    so_far = Window.partitionBy("source").orderBy("lot").rowsBetween(Window.unboundedPreceding, 0)
    lots = lots.withColumn("reached", F.col("before") + F.sum("size").over(so_far))
    nearer_with = F.col("reached") - F.col("part") <= F.col("part") - F.col("reached") + F.col("size")
    cut = F.coalesce(F.max(F.when(nearer_with, F.col("lot") + 1)), F.min("lot"))
    cuts = save(targets.join(lots.groupBy("source").agg(cut.alias("cut")), "source", "left"))

    repeats = F.col("whole") + F.coalesce(F.col("lot") < F.col("cut"), F.lit(False)).cast("bigint")
    return sized.join(cuts, "source").select("row", "size", "source_size", "target", repeats.alias("repeats"))


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the columns they came with."""
    taken = mix(docs, weights, max_epochs, seed).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents``: weights 1, 2, 3 in turn, three repetitions at most."""
    taken = F.col("size") * F.col("repeats")
    return mix(read_table(spark, folder, "documents")).select("row.doc_id", "size", "source_size", "target", taken.alias("taken"), "repeats")
