"""Mixing sources to target weights.

Sizes are summed per source, each source's target over its size is its
repetition rate, and every document is emitted ``floor(rate)`` times plus once
more with the probability of the fraction, decided by a seeded hash of its id.
Everything is DataFrame expressions; rows are only counted and summed before
any shuffle, so a source may hold any share of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.llm.columns import set_aside
from workledger.session import cut_lineage
from workledger.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3.0
SEEDS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes.  A target stops at ``max_repeats`` times its source's
    size; the excess goes to the others by weight.  That is one common level
    (size per unit of weight) with the sources of the smallest room per weight
    capped first: the first source, in that order, whose cap is above the level
    that the remaining total gives ends the capped ones.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    room = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn(
        "_cap", F.col("source_size") * F.lit(float(max_repeats))
    )
    tightest_first = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = tightest_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    )
    ranked = room.withColumn("_level", level).withColumn("_free", F.col("_cap") >= F.col("_level") * F.col("_weight"))
    shared = F.min(F.when(F.col("_free"), F.struct(F.col("_cap") / F.col("_weight"), F.col("_level").alias("level")))).over(everything)["level"]
    return ranked.select(
        "source", "source_size", F.least("_cap", F.coalesce(shared * F.col("_weight"), F.col("_cap"))).alias("target")
    )


def _extra(doc_id: Column, size: Column, seed: Column, rate: Column) -> Column:
    """Whether the seeded hash of a document, as a number in [0, 1), is below the rate's fraction."""
    return F.shiftrightunsigned(F.xxhash64(seed, doc_id, size), 11) / F.lit(float(1 << 53)) < rate - F.floor(rate)


def mix_copies(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source", weights=WEIGHTS, max_repeats: float = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """Add ``mix``, a struct of ``size``, ``source_size``, ``target`` and ``copies``, to every row.

    The extra copies are independent draws, which can miss the target of a
    small source with long documents by far.  So each source draws with
    ``seeds`` seeds at once, in one pass of sums, and keeps the seed whose
    total comes nearest to its target (the smallest seed on ties).  Repeated
    rows draw alike.  An empty source, or a null size, takes no copies of size.
    """
    keyed = docs.withColumn("_size", F.coalesce(size, F.lit(0)).cast("long"))
    rows = cut_lineage(keyed.select(F.col(source).alias("_source"), F.col(doc_id).alias("_id"), "_size"))
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumn("_rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0)))
    rated = rows.join(targets, F.col("_source").eqNullSafe(F.col("source")))
    drawn = rated.groupBy("source", "source_size", "target", "_rate").agg(
        *[F.sum(F.when(_extra(F.col("_id"), F.col("_size"), F.lit(k), F.col("_rate")), F.col("_size")).otherwise(0)).alias(f"_drawn{k}") for k in range(seeds)]
    )
    missing = F.col("target") - F.floor("_rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_drawn{k}") - missing).alias("off"), F.lit(k).alias("seed")) for k in range(seeds)]))
    plan = drawn.select(F.struct("source", "source_size", "target", "_rate", best["seed"].alias("seed")).alias("_plan"))
    planned = keyed.join(plan, F.col(source).eqNullSafe(F.col("_plan.source")))
    rate = F.col("_plan._rate")
    extra = _extra(F.col(doc_id), F.col("_size"), F.col("_plan.seed"), rate)
    copies = (F.floor(rate) + extra.cast("int")).cast("int")
    mix = F.struct(F.col("_size").alias("size"), F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target"), copies.alias("copies"))
    return planned.select(*[F.col(c) for c in docs.columns], mix.alias("mix"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it.

    A null source is a source of its own, and a text without words is never repeated
    for its size.  Other columns may have any name.
    """
    docs, named = set_aside(docs, "doc_id", "source", "text")
    mixed = mix_copies(docs, word_count(F.col("text")))
    repeated = mixed.withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies"))))
    return named(repeated.select(*docs.columns))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """What the mix takes of each document: its words times its copies."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return mix_copies(docs, word_count(F.col("text"))).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies"
    )
