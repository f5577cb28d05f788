"""Incremental scoring of feed transactions and the live dashboard summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import DEFAULT_AS_OF
from ..operators.features import Encoding
from ..operators.slot_forest import SlotForest
from ..plans.dashboard import summarize_predictions
from ..plans.scoring import score
from ..sources.schemas import LIVE_COLUMNS, PREDICTION_COLUMNS
from .feed import decode_feed, decoded_rows
from .ingest import batch_folder, read_batched_table


def score_stream(records: DataFrame, cardholders: DataFrame, encoding: Encoding,
                 forest: SlotForest, table: str, checkpoint: str,
                 as_of: str = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Score each new feed record once, into one folder of `table` for each micro-batch.

    Within a batch the card join is the one of batch scoring, which spreads cards
    with many records over tasks.  A batch that is replayed after a failure replaces
    its own folder; read the table with `read_predictions`.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        live = decoded_rows(decode_feed(batch)).select(*LIVE_COLUMNS)
        score(cardholders, live, encoding, forest, as_of).write.mode("overwrite").parquet(batch_folder(table, batch_id))

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_predictions(spark: SparkSession, table: str) -> DataFrame:
    """All predictions that `score_stream` has written."""
    return read_batched_table(spark, table, PREDICTION_COLUMNS)


SUMMARY_COLUMNS = ("day", "category", "transactions", "flagged", "flagged_amount")


def summary_stream(predictions: DataFrame, table: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keeps the per-day, per-category summary current (complete mode).

    The state is one row per day and category, so the complete result stays
    small; each batch replaces the summary table.
    """
    summary = summarize_predictions(predictions, day=F.to_date("trans_time")).select(*SUMMARY_COLUMNS)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (summary.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
