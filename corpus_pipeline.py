"""Turns a table of documents into training tokens, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)`` that returns a DataFrame. ``run``
writes what a stage keeps as Parquet and hands it to the next one, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import bpe, exact_dedup, simhash, source_mixing, toxicity
from trendlens.llm.texts import read_corpus_table, unused_name
from trendlens.sources.sinks import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that score below the toxicity threshold, learned from ``labels``.

    Null and empty texts have no toxic terms and stay. Repeated rows share their score, so all
    of them stay or go. An empty table stays empty.
    """
    model = toxicity.learn_toxicity(docs, read_corpus_table(spark, tables_dir, "labels"))
    score = unused_name(docs, "score")
    scored = toxicity.score_toxicity(docs, model, score, keep_text=True)
    return scored.where(F.col(score) < toxicity.THRESHOLD).select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame, number: str) -> DataFrame:
    """The documents with a number per row, written once so that it stays the same. Ids can
    be null or repeated; these numbers can't."""
    return materialize(spark, docs.withColumn(number, F.monotonically_increasing_id()), "numbered")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each text, the one with the smallest id.

    Null, empty and blank texts are copies of each other only if their white space is alike. A null
    id comes after all others, and of repeated rows one stays. An empty table stays empty.
    """
    number = unused_name(docs, "row_number")
    numbered = _numbered(spark, docs, number)
    copies = exact_dedup.exact_duplicates(numbered, row_id=number).where("not kept")
    return numbered.join(copies.select(number), number, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id.

    Texts without words form one group. A null id comes after all others, and of repeated rows
    one stays. An empty table stays empty.
    """
    number = unused_name(docs, "row_number")
    numbered = _numbered(spark, docs, number)
    groups = simhash.near_duplicates(numbered.select(F.col(number).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("of_group"))
    ids = numbered.select(F.col(number).alias("row"), F.struct(F.col("doc_id").isNull(), "doc_id", number).alias("place"))
    members = materialize(spark, groups.join(ids, "row"), "near-copies")
    first = members.groupBy("of_group").agg(F.min("place").alias("place"))
    firsts = first.select(F.col(f"place.{number}").alias(number))
    return numbered.join(firsts, number, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights.

    Null sources are a source of their own, and texts without words add nothing to any. What
    happens to a row follows from its id and its source's rate, so reruns agree. An empty table stays empty.
    """
    return source_mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian 32-bit integers.

    Null texts count as empty, which have no tokens. Repeated rows are all encoded. An empty table
    stays empty.
    """
    rows = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode_documents(rows, bpe.vocabulary_file(), keep_ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder of tables."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
