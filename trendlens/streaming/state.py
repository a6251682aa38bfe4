"""Reading the open windows of a windowed streaming aggregation from its checkpoint.

When a finite stream ends, windows that the watermark has not passed are still held in
the state store and were never emitted. Every row that reached such a window counted
(the watermark never passed its end), so the state holds their final aggregates. The
state data source reads them as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def open_aggregates(spark: SparkSession, checkpoint: str, aggregated: DataFrame) -> DataFrame:
    """The state of the checkpoint's aggregation as rows shaped like ``aggregated``.

    The state's key holds the grouping columns and its value the aggregation buffers,
    in output order; for the count and sum aggregates used by the streaming jobs a
    buffer is the value. Buffers can share a field name, so both structs are re-typed by
    position to the output's names and types.
    """
    state = spark.read.format("statestore").load(checkpoint)
    n_keys = len(state.schema["key"].dataType.fields)
    fields = aggregated.schema.fields
    key_type = T.StructType(fields[:n_keys])
    value_type = T.StructType(fields[n_keys:])
    typed = state.select(F.col("key").cast(key_type).alias("k"), F.col("value").cast(value_type).alias("v"))
    return typed.select("k.*", "v.*")
