"""Reading plain text files as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files below ``path``.

    Lines end at ``\\n`` only, so carriage returns and other separators stay inside the
    line, as the text stream delivers them.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
