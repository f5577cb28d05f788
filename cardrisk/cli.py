"""Command line for the jobs: `python -m cardrisk <command> ...` or spark-submit.

Commands:
  ingest        raw cardholders and labelled transactions to typed tables
  train         fit and save the encoding and forest, print held-out quality
  score         score live transactions with saved models
  stream-ingest decode the message feed into the live table, continuously
  report NAME   write one report (see `report --help` for names)

Tables are read from a folder of `<name>.parquet` files unless a command takes
explicit paths.  Outputs replace what is at the target path.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from . import DEFAULT_AS_OF
from .operators import forest as RF
from .plans import dashboard, derivations, ingest, quality, reports, scoring, training
from .sources import tables
from .sources.csv import read_csv
from .sources.schemas import CUSTOMER_COLUMNS, LABELLED_COLUMNS, bind_schema
from .streaming.feed import read_feed_stream
from .streaming.ingest import ingest_stream
from .streaming.scoring import score_stream

REPORTS = {
    "fraud_rate_by_category": reports.fraud_rate_by_category,
    "fraud_rate_by_merchant": reports.fraud_rate_by_merchant,
    "fraud_rate_by_day": reports.fraud_rate_by_day,
    "fraud_rate_by_hour": reports.fraud_rate_by_hour,
    "fraud_rate_by_distance_band": reports.fraud_rate_by_distance_band,
    "fraud_rate_by_age_band": reports.fraud_rate_by_age_band,
    "fraud_rate_by_amount_band": reports.fraud_rate_by_amount_band,
    "card_profile": reports.card_profile,
    "merchant_profile": reports.merchant_profile,
    "top_fraud_merchants": reports.top_fraud_merchants,
    "top_cards_by_spend": reports.top_cards_by_spend,
    "far_from_home": reports.far_from_home,
    "amount_quantiles": reports.amount_quantiles,
    "distance_quantiles": reports.distance_quantiles,
    "distinct_cards_per_day": reports.distinct_cards_per_day,
    "distinct_merchants_per_category": reports.distinct_merchants_per_category,
    "label_counts": quality.label_counts,
    "duplicate_transactions": quality.duplicate_transactions,
    "customer_conflicts": quality.customer_conflicts,
    "unknown_cards": quality.unknown_cards,
    "value_problems": quality.value_problems,
    "customer_quarantine": quality.customer_quarantine,
    "category_mix_shift": quality.category_mix_shift,
    "live_quarantine": scoring.live_quarantine,
    "vocabulary_drift": scoring.vocabulary_drift,
    "prediction_summary": dashboard.prediction_summary,
    "flagged_cards": dashboard.flagged_cards,
    "live_enrich": derivations.live_enrich,
}


def _read_raw(spark: SparkSession, path: str, columns):
    if path.endswith(".csv") or path.endswith("/csv"):
        return read_csv(spark, path, columns)
    return bind_schema(spark.read.parquet(path), columns)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cardrisk", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="raw inputs to customer, history and quarantine tables")
    p.add_argument("--cardholders", required=True, help="customer file (Parquet, or CSV ending in .csv)")
    p.add_argument("--transactions", required=True, help="labelled transactions (Parquet or CSV)")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--as-of", default=DEFAULT_AS_OF, help="day ages are computed against")

    p = sub.add_parser("train", help="fit and save models from the tables of ingest, or from raw ones")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="output folder of ingest")
    source.add_argument("--data", help="folder with cardholders.parquet and card_txns.parquet, which are ingested first")
    p.add_argument("--out", required=True, help="run folder for the encoding and forest")
    p.add_argument("--as-of", default=DEFAULT_AS_OF, help="with --data: day ages are computed against")

    p = sub.add_parser("score", help="score live transactions with saved models")
    p.add_argument("--data", required=True, help="folder with cardholders.parquet and live_txns.parquet")
    p.add_argument("--models", required=True, help="run folder written by train")
    p.add_argument("--out", required=True, help="predictions table")
    p.add_argument("--as-of", default=DEFAULT_AS_OF, help="day ages are computed against; use the one the models were trained with")

    p = sub.add_parser("stream-score", help="score feed records with saved models as they arrive")
    p.add_argument("--feed", required=True, help="folder the feed records arrive in (Parquet)")
    p.add_argument("--data", required=True, help="folder with cardholders.parquet")
    p.add_argument("--models", required=True, help="run folder written by train")
    p.add_argument("--out", required=True, help="predictions table")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder")
    p.add_argument("--as-of", default=DEFAULT_AS_OF, help="day ages are computed against; use the one the models were trained with")
    p.add_argument("--once", action="store_true", help="process what is there and stop")

    p = sub.add_parser("stream-ingest", help="decode the feed continuously into the live table")
    p.add_argument("--feed", required=True, help="folder the feed records arrive in (Parquet)")
    p.add_argument("--live", required=True, help="live table")
    p.add_argument("--quarantine", required=True, help="quarantine table")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder")
    p.add_argument("--once", action="store_true", help="process what is there and stop")

    p = sub.add_parser("report", help="write one report")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--data", required=True, help="folder of input tables")
    p.add_argument("--out", required=True, help="output table")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cardrisk-{args.command}").getOrCreate()

    if args.command == "ingest":
        cards = _read_raw(spark, args.cardholders, CUSTOMER_COLUMNS)
        txns = _read_raw(spark, args.transactions, LABELLED_COLUMNS)
        print(json.dumps(ingest.ingest(cards, txns, args.out, args.as_of)))
    elif args.command == "train":
        models, test_side = training.train_stored(spark, args.tables or training.ingested(spark, args.data, args.as_of), args.out)
        metrics = RF.confusion(training.held_out(models, test_side)).first().asDict()
        print(json.dumps({"run": args.out, **metrics}))
    elif args.command == "score":
        encoding, forest = RF.load_models(args.models, spark)
        out = scoring.score(tables.cardholders(spark, args.data), tables.live_txns(spark, args.data),
                            encoding, forest, args.as_of)
        scoring.write_predictions(out, args.out)
    elif args.command == "stream-score":
        encoding, forest = RF.load_models(args.models, spark)
        query = score_stream(read_feed_stream(spark, args.feed), tables.cardholders(spark, args.data), encoding, forest,
                             args.out, args.checkpoint, as_of=args.as_of, available_now=args.once)
        query.awaitTermination()
    elif args.command == "stream-ingest":
        query = ingest_stream(read_feed_stream(spark, args.feed), args.live, args.quarantine, args.checkpoint,
                              available_now=args.once)
        query.awaitTermination()
    elif args.command == "report":
        REPORTS[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0
