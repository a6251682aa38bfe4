"""Shared pieces of the corpus operators: words, splits, samples and text batches.

White space is ``[\\x20\\x09-\\x0D]`` everywhere, which is also what ``bytes.split()``
splits at, and a word is a run of other characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trendlens.session import ship_package
from trendlens.sources.tables import read_table

ROWS_AT_ONCE = 500
WORD = r"[^\x20\x09-\x0D]+"
# Runs of white space other than one plain blank: replacing these by a blank gives the
# same text as replacing every run, with far fewer matches.
_UNEVEN_GAP = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder."""
    return read_table(spark, tables_dir, name)


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` is called that in any case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def single_spaced(text: Column) -> Column:
    """The text with each run of white space replaced by one blank; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_GAP, " ").alias("text")


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(-1))


def bounded_sample(rows: DataFrame, key: str, limit: int, partitions: int = 12) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``, in a fixed number of tasks.

    All rows are taken when there are no more than ``limit``. The choice does not depend
    on how the table is split into files.
    """
    ship_package(rows.sparkSession)
    total = rows.count()
    if total > limit:
        share = int(2**32 * limit / total)
        rows = rows.where(F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(2**32)) < share)
    return rows.repartition(partitions, key)


def add_text_columns(rows: DataFrame, compute, columns: str, keep_text: bool = False) -> DataFrame:
    """Appends columns that ``compute`` derives from the ``text`` column, batch by batch.

    ``compute`` gets a list of texts as UTF-8 bytes (null: empty) and returns one list or
    array per column of the DDL string ``columns``. ``text`` itself is dropped unless
    ``keep_text``.
    """
    ship_package(rows.sparkSession)
    added = T.StructType.fromDDL(columns).fields
    kept = [f for f in rows.schema.fields if keep_text or f.name != "text"]
    names = [f.name for f in kept + added]
    types = [to_arrow_type(f.dataType) for f in added]

    def run(batches):
        for batch in small_batches(batches):
            new = compute(text_bytes(batch.column("text")))
            old = [batch.column(f.name) for f in kept]
            arrays = old + [pa.array(x, type=t) for x, t in zip(new, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return rows.mapInArrow(run, T.StructType(kept + added))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that a Python worker holds the derived values of a
    few hundred texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of about ``limit`` documents at most that have one.

    The labels are sampled before the join, so that only their bounded number is broadcast.
    """
    chosen = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = F.broadcast(bounded_sample(chosen, "doc_id", limit))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
