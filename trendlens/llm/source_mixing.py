"""Mixing the sources of a corpus to target weights by repeating whole documents.

Sources take turns, in order of their names, at a list of weights and share a budget of
words by weight. A source may be repeated ``max_rate`` times at most; what it can't take
is shared again by weight among the others until nobody is above that limit. Each document
is then taken ``floor(rate)`` times, and once more with a probability equal to the
fraction, drawn from a hash of its id, so that a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.texts import WORD, read_corpus_table
from trendlens.sources.sinks import materialize

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_RATE = 2.0
SEED = 20_011


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, max_rate: float = MAX_RATE
) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``; null is a source, too.

    Once sources stand in order of the weight level at which they reach their limit, those
    below the common level are at their limit and the others get weight times the level.
    So two running sums over the list of sources settle all rounds of sharing again.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"),
        (F.col("source_size") * max_rate).alias("limit"),
    )
    by_level = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_level.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("source_size").over(W.partitionBy()) * budget
    levels = ranked.withColumn("level", (total - before) / weight_left)
    free = F.col("level") * F.col("weight") <= F.col("limit")
    common = F.max(F.when(free, F.col("level"))).over(W.partitionBy())
    target = F.when(free, common * F.col("weight")).otherwise(F.col("limit"))
    return levels.select("source", "source_size", F.least(target, F.col("limit")).alias("target"))


def copies(doc_id: Column, rate: Column, seed: int = SEED) -> Column:
    """How often the mix takes a document; a null rate takes none."""
    whole = F.floor(rate)
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(2**40)) / F.lit(float(2**40))
    return F.coalesce(whole + F.when(draw < rate - whole, 1).otherwise(0), F.lit(0)).cast("long")


def _rate(max_rate: float) -> Column:
    return F.least(F.try_divide("target", "source_size"), F.lit(max_rate))


def mix_counts(docs: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken`` (sizes in words).

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Null and blank texts have size 0
    and add no words; null ids draw like one id; repeated ids draw alike. An empty table
    gives an empty result.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = materialize(docs.sparkSession, sizes, "document-sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "of_source")
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies(F.col("doc_id"), _rate(max_rate))).alias("taken"),
    )


def mix_documents(docs: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    targets = source_targets(docs.select("source", word_count(F.col("text")).alias("size")))
    rates = targets.select(F.col("source").alias("_source"), _rate(max_rate).alias("_rate"))
    rows = docs.select(F.struct("*").alias("_row"))
    return (
        rows.join(rates, F.col("_row.source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies(F.col("_row.doc_id"), F.col("_rate")))
        .where("_copies > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("_row.*")
    )


def mix_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_counts(read_corpus_table(spark, tables_dir, "documents"))
