"""One record per transaction from a feed that repeats and resends them.

Each micro-batch is reduced to one record per trans_num and added to the table,
which is merged by key as batches come in; reading picks the record per trans_num
over what is left unmerged.  The result does not depend on the order in which
records arrive, on batch sizes or on how late a record is, and forgets no key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import LIVE_COLUMNS
from .batches import MERGE_EVERY, read_batches, write_batch
from .feed import OK, decode_feed

FIELDS = tuple(c for c in LIVE_COLUMNS if c != "trans_num")
RECORD = ("timestamp", "partition", "offset") + FIELDS
DEDUP_COLUMNS = ("trans_num",) + FIELDS
UPSERT_COLUMNS = ("trans_num", "partition", "offset") + FIELDS
STORED = "trans_num string, timestamp timestamp, partition int, offset bigint, " + ", ".join(f"{c} string" for c in FIELDS)
EARLIEST, LATEST = "earliest", "latest"


def one_per_key(records: DataFrame, keep: str) -> DataFrame:
    """The record of each trans_num with the earliest or latest (timestamp, partition, offset)."""
    pick = F.min if keep == EARLIEST else F.max
    return records.groupBy("trans_num").agg(pick(F.struct(*RECORD)).alias("r")).select("trans_num", "r.*")


def _merge_stream(records: DataFrame, table: str, checkpoint: str, keep: str, available_now: bool,
                  merge_every: int) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_feed(batch).where((F.col("status") == OK) & F.col("trans_num").isNotNull())
        write_batch(one_per_key(decoded, keep), table, STORED, checkpoint, batch_id, partial(one_per_key, keep=keep), merge_every)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def dedup_stream(records: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the earliest record of each trans_num; read the result with `read_deduplicated`."""
    return _merge_stream(records, table, checkpoint, EARLIEST, available_now, merge_every)


def upsert_stream(records: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                  merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the latest record of each trans_num; read the result with `read_upserted`."""
    return _merge_stream(records, table, checkpoint, LATEST, available_now, merge_every)


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    return one_per_key(read_batches(spark, table, STORED), EARLIEST).select(*DEDUP_COLUMNS)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    return one_per_key(read_batches(spark, table, STORED), LATEST).select(*UPSERT_COLUMNS)

