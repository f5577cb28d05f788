"""Feed ingestion: decoded records to the live table, malformed ones aside.

One checkpointed query writes both tables from each micro-batch.  Each batch
lands in its own `batch=<id>` folder, written in replace mode, so a batch that
is replayed after a failure overwrites its own output instead of adding rows:
together with the offsets in the checkpoint this gives exactly-once tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .feed import decode_feed, decoded_rows, malformed_rows


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id}"


def read_batched_table(spark: SparkSession, table: str, columns) -> DataFrame:
    """All batches of a table written by these streams, without the batch column."""
    return spark.read.parquet(table).select(*columns)


def ingest_stream(records: DataFrame, live_table: str, quarantine_table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the ingestion query; returns the running StreamingQuery."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        decoded_rows(decoded).write.mode("overwrite").parquet(batch_folder(live_table, batch_id))
        malformed_rows(decoded).write.mode("overwrite").parquet(batch_folder(quarantine_table, batch_id))
        decoded.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
