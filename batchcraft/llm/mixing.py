"""Mixing the sources of a corpus to target weights, with DataFrame functions only.

Words are summed per source, targets follow from the weights, and a source's
repetition rate is its target over its size. A document is taken floor(rate) times,
and once more if a hash of it, read as a number from 0 to 1, is below the rate's
fraction. The hash takes a seed for each source: of a few seeds, the one whose taken
words come nearest to the target. Everything is a function of the rows, so runs agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.llm.corpus import checkpointed, lookup, read_corpus, words

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SEEDS = 16


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, weigh `weights`, repeating, and share the
    total size. A target stops at `max_repeats` times its source's size; the excess is
    shared by the others by weight, until none is above its limit. Windows run over
    one row per source.
    """
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (order % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", (max_repeats * F.col("source_size")).cast("double"))
    # In order of limit per weight, sources reach their limits one after the other. `level`
    # is the size per weight if exactly the sources before this one have reached theirs.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / F.sum("weight").over(rest))
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.coalesce(F.max(F.when(fits, F.col("level"))).over(every), F.lit(0.0))
    return levels.select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target"))


def _drawn(fraction: Column, seed: Column) -> Column:
    """Whether a row's hash, as a number from 0 to 1, is below `fraction`."""
    bits = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id"), F.col("size")), 11)
    return bits / F.lit(float(2**53)) < fraction


def source_rates(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, rate, seed) from rows of (doc_id, source, size)."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = checkpointed(source_targets(sizes, weights, max_repeats).withColumn("rate", rate))
    fraction = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_drawn(fraction, F.lit(k)), F.col("size")).otherwise(0)) for k in range(SEEDS)]
    trials = (
        _with_source(sizes, lookup(targets))
        .groupBy("source", "source_size", "target", "rate")
        .agg(*(x.alias(f"extra_{k}") for k, x in enumerate(extra)))
    )
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array(*(F.struct(F.abs(F.col(f"extra_{k}") - wanted), F.lit(k).alias("seed")) for k in range(SEEDS)))
    return checkpointed(trials.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows with their source's values; a null source counts as a source."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def copies() -> Column:
    """How often a row of (doc_id, size, rate, seed) is taken."""
    whole = F.floor("rate")
    return (whole + _drawn(F.col("rate") - whole, F.col("seed")).cast("int")).cast("int")


def document_sizes(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words of each document, 0 for a null text."""
    return documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def mixture_report(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What the mix takes of each document.

    Returns doc_id, source, size, source_size, target, taken (size times copies), one
    row per input row. Null ids and sources are values like others; a document without
    words has size 0 and takes nothing; equal rows are drawn alike; an empty table
    gives an empty result. Columns other than doc_id, source and text are not used.
    """
    sizes = checkpointed(document_sizes(documents))
    drawn = _with_source(sizes, lookup(source_rates(sizes, weights, max_repeats)))
    return drawn.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mixed_documents(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document's row as often as the mix takes it, all columns kept."""
    rates = lookup(source_rates(checkpointed(document_sizes(documents)), weights, max_repeats))
    packed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
        "doc_id",
        "source",
        F.size(words(F.col("text"))).cast("long").alias("size"),
    )
    repeated = _with_source(packed, rates).select("row", F.explode(F.array_repeat(F.lit(1), copies())))
    return repeated.select("row.*")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's share in a mix of all sources that weigh 1, 2 and 3 in turn."""
    report = mixture_report(read_corpus(spark, tables_dir, "documents"))
    return report.select("doc_id", "size", "source_size", "target", "taken")
