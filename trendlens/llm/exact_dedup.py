"""Exact de-duplication by composable polynomial fingerprints and a comparison of texts.

A text is read as a number in base ``r`` modulo a prime, for four bases at once. The
fingerprint of a joined text follows from those of its parts: shift the left one by the
length of the right one and add. So a huge document is hashed in blocks that are combined,
and blocks can come from anywhere.

Equal fingerprints only nominate copies. Their texts are then compared block by block: for
each fingerprint and block number, the smallest and the largest block must be the same.
That is a plain aggregation which every task starts on its own rows, so a group of copies
may hold any share of the table. Should different texts ever meet under one fingerprint,
the SHA-256 of the text joins the key and splits them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.texts import add_text_columns, read_corpus_table, single_spaced, small_batches, text_bytes
from trendlens.sources.sinks import materialize

PRIME = 2**31 - 1
BASES = (1_103_515_245, 1_664_525_013, 69_069_691, 1_812_433_253)
# 256 * 2**31 * 4096 < 2**53, so sums over a chunk are exact in floating point.
CHUNK = 4096
BLOCK = CHUNK * 256


def _powers(base: int, count: int, step: int = 1) -> list[int]:
    """base**(step * i) modulo the prime for i from count - 1 down to 0."""
    return [pow(base, step * i, PRIME) for i in reversed(range(count))]


_DIGIT_WEIGHTS = np.array([_powers(b, CHUNK) for b in BASES], dtype=np.float64).T.copy()
_CHUNK_WEIGHTS = np.array([_powers(b, BLOCK // CHUNK, CHUNK) for b in BASES], dtype=np.uint64).T.copy()


def block_fingerprint(block: bytes) -> np.ndarray:
    """Fingerprint of at most ``BLOCK`` bytes, one number per base."""
    digits = np.frombuffer(block, dtype=np.uint8) + 1.0
    head = len(digits) % CHUNK or min(len(digits), CHUNK)
    first = digits[:head] @ _DIGIT_WEIGHTS[CHUNK - head :]
    rest = digits[head:].reshape(-1, CHUNK) @ _DIGIT_WEIGHTS
    hashes = np.vstack([first, rest]).astype(np.uint64) % PRIME
    return (hashes * _CHUNK_WEIGHTS[-len(hashes) :] % PRIME).sum(axis=0) % PRIME


def combine(left: np.ndarray, right: np.ndarray, right_bytes: int) -> np.ndarray:
    """Fingerprint of two joined texts from their own fingerprints."""
    shift = np.array([pow(b, right_bytes, PRIME) for b in BASES], dtype=np.uint64)
    return (left * shift + right) % PRIME


def fingerprint(text: bytes) -> bytes:
    """Sixteen bytes that equal texts share; blocks are hashed apart and combined."""
    total = block_fingerprint(text[:BLOCK])
    for start in range(BLOCK, len(text), BLOCK):
        block = text[start : start + BLOCK]
        total = combine(total, block_fingerprint(block), len(block))
    return total.astype("<u4").tobytes()


def _describe(texts: list[bytes]):
    return (
        [fingerprint(t) for t in texts],
        [len(t) for t in texts],
        [hashlib.sha256(t).hexdigest() for t in texts],
    )


def _blocks(batches):
    """One row per text and block: what identifies the block's place, and the block."""
    for batch in small_batches(batches):
        rows = [
            (fingerprint(t), len(t), start // BLOCK, t[start : start + BLOCK])
            for t in text_bytes(batch.column("text"))
            for start in range(0, max(1, len(t)), BLOCK)
        ]
        columns = [pa.array(c, type=t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays(columns, names=["fingerprint", "n_bytes", "block_no", "block"])


def mixed_fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprints and block numbers under which the blocks of some texts differ."""
    blocks = docs.select(single_spaced(F.col("text"))).mapInArrow(
        _blocks, "fingerprint binary, n_bytes long, block_no long, block binary"
    )
    return (
        blocks.groupBy("fingerprint", "n_bytes", "block_no")
        .agg(F.min("block").alias("low"), F.max("block").alias("high"))
        .where(F.col("low") != F.col("high"))
    )


def exact_duplicates(docs: DataFrame, row_id: str | None = None) -> DataFrame:
    """Groups documents whose texts are equal up to the length of their white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``,
    ``text_sha256`` of the normalised text, and ``row_id`` if such a column is named.

    Null texts count as empty, and empty texts equal each other. Null ids order after all
    others. Of repeated rows with the same id and text exactly one is kept. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    carried = [F.col(row_id)] if row_id else []
    texts = docs.select("doc_id", *carried, F.monotonically_increasing_id().alias("_row"), single_spaced(F.col("text")))
    hashed = materialize(
        spark, add_text_columns(texts, _describe, "fingerprint binary, n_bytes long, text_sha256 string"), "fingerprints"
    )
    key = ["fingerprint", "n_bytes"]
    if not mixed_fingerprints(docs).isEmpty():
        key = [*key, "text_sha256"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("_first")
    groups = hashed.groupBy(*key).agg(first, F.count("*").alias("_size")).where(F.col("_size") > 1)
    # Read from a table of their own, they leave Spark free to split the rows of a large group.
    groups = materialize(spark, groups, "copy-groups")
    kept = F.coalesce(F.col("_first._row") == F.col("_row"), F.lit(True))
    return hashed.join(groups, key, "left").select(
        "doc_id",
        F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_first.doc_id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        kept.alias("kept"),
        "text_sha256",
        *carried,
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(read_corpus_table(spark, tables_dir, "documents"))
