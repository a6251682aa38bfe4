"""Two-word phrases that stand together more often than chance.

Frequent words meet often without belonging together. A pair of neighbouring words is scored by
the log-likelihood ratio of its 2 x 2 table: how often both, one or none of its words stand in
their places, against what independent words would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.tokens import SEPARATOR_CLASS
from trendlens.sources.sinks import materialize
from trendlens.sources.tables import read_table


def word_pairs(lines: DataFrame, value: str = "value") -> DataFrame:
    """``first_word, second_word, pair_count``: neighbouring words of a line, in order.

    Words match exactly; runs of blanks hold no word. Pairs don't reach over the end of a line.
    """
    words = F.filter(F.split(value, SEPARATOR_CLASS, -1), lambda word: word != "")
    words = lines.select(words.alias("words")).where(F.size("words") > 1)
    rest = F.slice("words", F.lit(2), F.size("words") - 1)
    pairs = F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("a"), rest.alias("b"))
    pairs = words.select(F.explode(pairs).alias("pair"))
    return pairs.groupBy(F.col("pair.a").alias("first_word"), F.col("pair.b").alias("second_word")).agg(
        F.count("*").alias("pair_count")
    )


def _association(both: Column, first: Column, second: Column, pairs: int) -> tuple[Column, Column]:
    """By how much the pairs exceed chance, times ``pairs``, and their log-likelihood ratio.

    Each cell of the table departs from chance by the same number, so its share is taken with
    ``log1p`` of that exact number, which stays precise for billions of pairs.
    """
    whole = "decimal(19,0)"
    excess = both.cast(whole) * F.lit(pairs).cast(whole) - first.cast(whole) * second.cast(whole)
    other_first, other_second = F.lit(pairs) - first, F.lit(pairs) - second
    cells = [
        (both, first, second, 1),
        (first - both, first, other_second, -1),
        (second - both, other_first, second, -1),
        (other_first - second + both, other_first, other_second, 1),
    ]
    parts = [
        F.when(count > 0, count * F.log1p(sign * excess.cast("double") / (row.cast("double") * column))).otherwise(0.0)
        for count, row, column, sign in cells
    ]
    return excess, 2 * sum(parts[1:], parts[0])


def top_phrases(lines: DataFrame, n: int = 1000) -> DataFrame:
    """``rank, first_word, second_word, pair_count, score``: the ``n`` phrases bound most strongly.

    Only pairs more frequent than chance take part. Equal scores rank by the words.
    """
    pairs = materialize(lines.sparkSession, word_pairs(lines), "word-pairs")
    total = pairs.agg(F.coalesce(F.sum("pair_count"), F.lit(0))).first()[0]
    firsts = pairs.groupBy("first_word").agg(F.sum("pair_count").alias("_first"))
    seconds = pairs.groupBy("second_word").agg(F.sum("pair_count").alias("_second"))
    excess, score = _association(F.col("pair_count"), F.col("_first"), F.col("_second"), total)
    scored = pairs.join(firsts, "first_word").join(seconds, "second_word").where(excess > 0)
    order = [F.col("score").desc(), F.col("first_word"), F.col("second_word")]
    best = scored.withColumn("score", F.round(score, 3)).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")  # over the n rows left
    return best.select(rank.alias("rank"), "first_word", "second_word", "pair_count", "score")


def top_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_phrases(read_table(spark, tables_dir, "text_lines"))
