"""Quality rules whose thresholds adapt to each language and source.

A few measures of every text (symbols, repeated lines, doubled words, word length, capitals) are
summarised per language and source in quantile sketches: documents per narrow bucket of values.
Such counts add up exactly, so sketches merge and every run finds the same thresholds.
A document is rejected when a measure lies far outside the usual range of its own group: beyond the quartiles by
several times their distance. Groups with few documents use the merged sketch of their
language, or of the whole corpus. Two fixed rules come first, for texts that are too short
or mostly repetition.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.texts import add_text_columns, read_corpus_table
from trendlens.sources.sinks import materialize

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Documents a group needs for thresholds of its own.
MIN_GROUP = 200
# Distances between the quartiles that a measure may lie beyond them.
REACH = 4.0
# Measures by name, each with the least distance assumed between its quartiles, so that
# groups whose documents are all alike don't reject slight differences.
MEASURES = {
    "symbols_per_word": 0.03,
    "repeated_line_share": 0.1,
    "doubled_word_share": 0.05,
    "chars_per_word": 0.5,
    "capital_share": 0.05,
}

# Buckets that the least distance of a measure is cut into when its values are counted.
BUCKETS = 50

_CAPITALS = bytes(range(65, 91))
_MULTIPLIERS = np.random.default_rng(17).integers(1, 2**63, WINDOW_WORDS, dtype=np.uint64) * 2 + 1


def repeated_window_words(words: list[bytes]) -> int:
    """How many words lie in a window of ``WINDOW_WORDS`` words that occurs again in the list."""
    if len(words) <= WINDOW_WORDS:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], dtype=np.uint64)
    if len(words) - len(numbers) < WINDOW_WORDS:
        return 0  # a second occurrence repeats every word of the window
    count = len(words) - WINDOW_WORDS + 1
    hashes = np.zeros(count, dtype=np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS):
        hashes += ids[i : i + count] * multiplier
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.zeros(count, dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    np.add.at(edges, np.flatnonzero(found), 1)
    np.add.at(edges, np.flatnonzero(found) + WINDOW_WORDS, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _measure(texts: list[bytes]):
    rows = []
    for text in texts:
        words = text.split()
        letters = b"".join(words)
        lines = [line for line in text.split(b"\n") if line.strip()]
        rows.append(
            (
                len(words),
                len(letters.decode("utf-8", "replace")),
                len(letters) - len(letters.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_window_words(words),
                len(lines),
                len(letters) - len(letters.translate(None, _CAPITALS)),
                sum(map(eq, words, words[1:])),
            )
        )
    return zip(*rows)


def _sketches(measured: DataFrame) -> DataFrame:
    """``lang, source, measure, bucket, n``: documents per narrow bucket of each measure's values."""
    buckets = [F.struct(F.lit(m).alias("measure"), F.floor(F.col(m) / _width(m)).alias("bucket")) for m in MEASURES]
    rows = measured.select("lang", "source", F.inline(F.array(*buckets)))
    return rows.groupBy("lang", "source", "measure", "bucket").agg(F.count("*").alias("n"))


def _width(measure: str) -> float:
    return MEASURES[measure] / BUCKETS


def _quartiles(sketches: DataFrame, *group: str) -> DataFrame:
    """``group..., n`` and the two quartiles of each measure, from merged sketches."""
    merged = sketches.groupBy(*group, "measure", "bucket").agg(F.sum("n").alias("n"))
    of_group = Window.partitionBy(*group, "measure")
    merged = merged.select("*", F.sum("n").over(of_group.orderBy("bucket")).alias("so_far"), F.sum("n").over(of_group).alias("all"))

    def quartile(measure: str, quarters: int) -> Column:
        reached = (F.col("measure") == measure) & (F.col("so_far") * 4 >= F.col("all") * quarters)
        return F.min(F.when(reached, F.col("bucket"))) * _width(measure)

    bounds = [F.array(quartile(m, 1), quartile(m, 3)).alias(m) for m in MEASURES]
    return merged.groupBy(*group).agg(F.max("all").alias("n"), F.struct(*bounds).alias("quartiles"))


def thresholds(measured: DataFrame) -> DataFrame:
    """``lang, source, quartiles`` from rows with ``lang``, ``source`` and the measures.

    Groups of fewer than ``MIN_GROUP`` documents take the quartiles of their language, and those
    of rare languages take the corpus's.
    """
    sketches = materialize(measured.sparkSession, _sketches(measured), "measure-sketches")
    own = _quartiles(sketches, "lang", "source").withColumnRenamed("quartiles", "own")
    languages = _quartiles(sketches, "lang").select(F.col("lang").alias("one_lang"), F.col("n").alias("n_lang"), F.col("quartiles").alias("by_lang"))
    corpus = _quartiles(sketches).select(F.col("quartiles").alias("by_corpus"))
    chosen = F.when(F.col("n") >= MIN_GROUP, F.col("own")).when(F.col("n_lang") >= MIN_GROUP, F.col("by_lang")).otherwise(F.col("by_corpus"))
    return (
        own.join(languages, F.col("lang").eqNullSafe(F.col("one_lang")))
        .join(corpus)  # one row
        .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), chosen.alias("quartiles"))
    )


def _usual(measure: str) -> Column:
    low, high = (F.element_at(F.col(f"quartiles.{measure}"), i) for i in (1, 2))
    reach = F.greatest(high - low, F.lit(MEASURES[measure])) * REACH
    within = F.col(measure) <= high + reach
    return within & (F.col(measure) >= low - reach) if measure == "chars_per_word" else within


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures every document and decides whether it is kept.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``. Null, empty and blank texts have no words and fail
    the fixed rules. Null languages and sources are groups of their own. An empty table
    gives an empty result.
    """
    counts = add_text_columns(
        docs.select("doc_id", "lang", "source", "text"),
        _measure,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long,"
        " n_capitals long, n_doubled long",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = materialize(
        docs.sparkSession,
        counts.select(
            "*",
            failed.alias("base_failed"),
            _share("n_symbols", "n_words").alias("symbols_per_word"),
            _share("n_dup_lines", "n_lines").alias("repeated_line_share"),
            _share("n_doubled", "n_words").alias("doubled_word_share"),
            _share("word_chars", "n_words").alias("chars_per_word"),
            _share("n_capitals", "word_chars").alias("capital_share"),
        ),
        "text-measures",
    )
    limits = thresholds(measured.where("not base_failed"))
    usual = F.lit(True)
    for measure in MEASURES:
        usual &= _usual(measure)
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return measured.join(limits, same_group, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality_verdicts(read_corpus_table(spark, tables_dir, "documents"))
