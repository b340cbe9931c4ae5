"""Streaming current-state tables: each micro-batch is folded into a keyed snapshot
table (``tallyfold.sources.tables``) where the row with the greatest ordering
columns wins.

Progress lives in the query's checkpoint folder, so a restarted query resumes
after the last committed batch. A batch that was merged but not yet committed is
replayed on restart; the merge is idempotent, so the replay changes nothing. Rows
are never dropped for lateness: a late load is compared with the stored row like
any other, whatever its event day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.tables import merge_latest


def parquet_stream(spark: SparkSession, path: str, schema: StructType, bytes_per_batch: int = 512 << 20) -> DataFrame:
    """A file stream over a Parquet table: a folder of part files, or a single file
    (streamed from its folder, filtered to that file name). A batch takes new files up to
    ``bytes_per_batch``, and one file at least, so that small files share a batch."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def start_latest(stream: DataFrame, table: str, key: list[str], order: list[str], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that merges every micro-batch into ``table``, which ``read_snapshot``
    reads: it holds the current state after each batch."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, table, batch, key, order)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
