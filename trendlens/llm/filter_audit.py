"""How filters of a corpus interact: what each one removes in every order they can run in.

Each document passes or fails each of five filters, so a part of the corpus is fully described by
32 counts, one per combination: a tensor with five axes of length two. Whatever an order of
filters does at a step is a contraction of that tensor: along each axis, take the documents that
pass, those that fail, or all of them. The texts are read once; the 120 orders cost a few
thousand additions for each part.

The fifth filter removes texts that a document with a smaller id already has. That needs no join:
rows are counted by text, part and combination, and in each text's counts one row stands out, the
first. What is not a first text is a copy.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.texts import add_text_columns, read_corpus_table
from trendlens.session import ship_package

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = re.compile(rb"[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_CAPITALS = bytes(set(range(256)) - set(CAPITALS))

COPIES = 1 << FILTERS.index("E")
MEASURES = ("documents", "good", "toxic")
# What an axis of the tensor keeps: documents that pass the filter, that fail it, or both.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failures(text: bytes) -> int:
    """One bit per filter that the text itself fails, A first."""
    words = text.split()
    few = len(words) < MIN_WORDS
    repetitive = 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)
    loud = 100 * len(text.translate(None, NO_CAPITALS)) > MAX_CAPITALS_PERCENT * len(text.decode())
    return few | repetitive << 1 | loud << 2 | bool(SYMBOLS.search(text)) << 3


def _describe(texts: list[bytes]):
    return [failures(t) for t in texts], [hashlib.sha256(t).digest() for t in texts]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: documents per part and combination of filters."""
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    marks = marks.where("good = 1 or toxic = 1")
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    rows = add_text_columns(texts, _describe, "failed int, digest binary").join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    kind = F.struct("part", "failed", "good", "toxic")
    by_text = rows.groupBy("digest", kind.alias("kind")).agg(F.count("*").alias("n"), F.min(place).alias("place"))
    texts = by_text.groupBy("digest").agg(F.sum("n").alias("n"), F.min(F.struct("place", "kind")).alias("first"))
    # All rows count as copies, but for the first of each text, which moves to those that pass.
    copies = by_text.select("kind.*", F.lit(COPIES).alias("copy"), "n")
    firsts = texts.select("first.kind.*", F.explode(F.array(F.lit(0), F.lit(COPIES))).alias("copy"))
    firsts = firsts.withColumn("n", F.when(F.col("copy") == 0, 1).otherwise(-1).cast("long"))
    return (
        copies.union(firsts)
        .groupBy("part", (F.col("failed") + F.col("copy")).alias("failed"))
        .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def _contract(counts: np.ndarray, choices: list) -> np.ndarray:
    """Sums each tensor of ``counts`` over what every list of five choices keeps."""
    kept = np.array(choices, dtype=np.int64)
    axes = [kept[:, i] for i in range(len(FILTERS))]
    return np.einsum("pmabcde,sa,sb,sc,sd,se->pms", counts, *axes, optimize="greedy")


def audit_orders(counts: np.ndarray) -> list[tuple[str, int, np.ndarray]]:
    """For every order and step, the columns from ``kept`` to ``shapley`` of each part.

    ``counts`` has the axes part, measure, and one per filter (0: passed, 1: failed).
    """
    steps = [(order, at) for order in permutations(range(len(FILTERS))) for at in range(len(FILTERS))]

    def choices(pick):
        return [[pick(order, at, f) for f in range(len(FILTERS))] for order, at in steps]

    passed = _contract(counts, choices(lambda order, at, f: PASS if f in order[: at + 1] else ALL))
    removed = _contract(
        counts, choices(lambda order, at, f: PASS if f in order[:at] else FAIL if f == order[at] else ALL)
    )
    failing = _contract(counts, choices(lambda order, at, f: FAIL if f == order[at] else ALL))
    only = _contract(counts, choices(lambda order, at, f: FAIL if f == order[at] else PASS))
    own = np.array([order[at] for order, at in steps])
    shares = np.stack([removed[:, 0, own == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    columns = (passed[:, 0], removed[:, 0], failing[:, 0] - removed[:, 0], only[:, 0], removed[:, 1], removed[:, 2], shares[:, own])
    table = np.stack(columns, axis=-1)
    return [("".join(FILTERS[f] for f in order), at + 1, table[:, i]) for i, (order, at) in enumerate(steps)]


def _audit(batches):
    """Result rows for rows of ``part`` and its counts, ordered by measure and combination."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    for batch in batches:
        parts = batch.column("part").to_pylist()
        flat = batch.column("counts").flatten().to_numpy()
        # Combinations count filter A as the lowest bit, so its axis is the last one.
        counts = flat.reshape(len(parts), len(MEASURES), *[2] * len(FILTERS)).transpose(0, 1, 6, 5, 4, 3, 2)
        for order, step, table in audit_orders(counts):
            same = [pa.array([order] * len(parts)), pa.array([step] * len(parts), type=pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(parts, type=pa.string()), *same, *map(pa.array, table.T)], names=names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every order of the five filters does to each ``source`` of ``docs``, step by step.

    Failing are: A, texts under 50 words; B, those with under 65 % distinct words; C, those with
    over 5 % capitals A-Z; D, those with one of ``#$%&*|``; E, texts that a row with a smaller
    ``doc_id`` has, in any source. ``labels`` marks good (``quality`` 1) and ``toxic`` documents.

    Returns a row per ``part`` (source), ``filter_order`` and ``step``, with the documents ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` among the removed,
    and ``shapley``, what the filter removes summed over all orders.

    Null texts count as empty and null sources as the part ``''``. Null ids order after all
    others, and of rows that share text and id one counts as the first. Of repeated labels any 1
    counts. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    counts = failure_counts(docs, labels)
    cells = [
        F.coalesce(F.sum(F.when(F.col("failed") == i, F.col(m))), F.lit(0)) for m in MEASURES for i in range(2 ** len(FILTERS))
    ]
    return counts.groupBy("part").agg(F.array(*cells).alias("counts")).mapInArrow(_audit, RESULT)


def audit_filters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The effect of every order of the filters on the ``documents``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return audit_filters(docs, read_corpus_table(spark, tables_dir, "labels"))
