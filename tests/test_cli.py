import os

from cardrisk import cli
from cardrisk.plans.ingest import stored_tables


def test_jobs_from_the_command_line(spark, small_dir, tmp_path):
    out = str(tmp_path)
    assert cli.main(["ingest", "--cardholders", os.path.join(small_dir, "cardholders.parquet"),
                     "--transactions", os.path.join(small_dir, "card_txns.parquet"),
                     "--out", f"{out}/ingest"]) == 0
    assert spark.read.parquet(stored_tables(spark, f"{out}/ingest")["fraud"]).count() > 0
    assert cli.main(["train", "--data", small_dir, "--out", f"{out}/raw-model", "--as-of", "2024-07-02"]) == 0
    assert cli.main(["train", "--tables", f"{out}/ingest", "--out", f"{out}/model"]) == 0
    assert cli.main(["score", "--data", small_dir, "--models", f"{out}/model", "--out", f"{out}/pred",
                     "--as-of", "2024-07-02"]) == 0
    assert spark.read.parquet(f"{out}/pred").count() > 0
    assert cli.main(["report", "fraud_rate_by_category", "--data", small_dir, "--out", f"{out}/rep"]) == 0
    assert spark.read.parquet(f"{out}/rep").count() > 0
    feed = spark.read.parquet(os.path.join(small_dir, "feed_messages.parquet"))
    feed.write.parquet(f"{out}/feed")
    assert cli.main(["stream-ingest", "--feed", f"{out}/feed", "--live", f"{out}/live",
                     "--quarantine", f"{out}/bad", "--checkpoint", f"{out}/ck", "--once"]) == 0
    assert spark.read.parquet(f"{out}/live").count() + spark.read.parquet(f"{out}/bad").count() == feed.count()
    assert cli.main(["stream-score", "--feed", f"{out}/feed", "--data", small_dir, "--models", f"{out}/model",
                     "--out", f"{out}/scored", "--checkpoint", f"{out}/ck2", "--once"]) == 0
    assert spark.read.parquet(f"{out}/scored").count() > 0
