"""Running a streaming query over the files available now, with exact lateness."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendlens.session import ship_package

# With several stateful operators allowed, Spark drops late rows by the watermark of the
# batch before the previous one, so a row arriving right after the watermark passed it
# still counts everywhere. The jobs here run one stateful operator each and turn this
# off, so a batch's rows are judged by the watermark of all earlier batches.
_ALLOW_MULTIPLE = "spark.sql.streaming.statefulOperator.allowMultiple"
# A micro-batch takes hundreds of files, whose names the source has already listed. Above this many,
# each read of the batch would first start a job of one task per file to look them up again.
_LISTED_BY_TASKS = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Sets session settings for the duration of a block, then restores them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_available(
    spark: SparkSession,
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    extra_conf: dict | None = None,
) -> StreamingQuery:
    """Processes every file available now, one ``on_batch`` call per micro-batch.

    ``on_batch(batch_df, batch_id)`` must be idempotent for a given ``batch_id``: after
    a failure Spark replays the last uncommitted batch with the same id and rows.
    """
    ship_package(spark)
    conf = {_ALLOW_MULTIPLE: "false", _LISTED_BY_TASKS: "1000"}
    conf.update(extra_conf or {})
    with session_conf(spark, **conf):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query
