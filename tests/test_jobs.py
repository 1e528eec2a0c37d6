"""The command-line jobs, run in this process against the smallest tables."""

from __future__ import annotations

from roadflow import jobs
from roadflow.plans import models


def test_training_and_publishing_jobs(spark, small_dir, tmp_path):
    out = str(tmp_path)
    jobs.main(["build-training-table", "--counts", f"{small_dir}/traffic_counts.parquet", "--out", f"{out}/training"])
    table = models.read_training_table(spark, f"{out}/training")
    assert table.count() > 0 and table.columns == models.TRAINING_COLUMNS
    jobs.main(["train-volume-models", "--training", f"{out}/training", "--models", f"{out}/models"])
    assert spark.read.parquet(f"{out}/models/volume_metrics").count() == 7
    jobs.main(["merge-readings", "--records", f"{small_dir}/reading_messages.parquet", "--models", f"{out}/models",
               "--warehouse", f"{out}/warehouse", "--quarantine", f"{out}/quarantine"])
    first = spark.read.parquet(f"{out}/warehouse").count()
    jobs.main(["merge-readings", "--records", f"{small_dir}/reading_messages.parquet", "--models", f"{out}/models",
               "--warehouse", f"{out}/warehouse", "--quarantine", f"{out}/quarantine"])
    assert spark.read.parquet(f"{out}/warehouse").count() == first > 0
    jobs.main(["publish-readings", "--warehouse", f"{small_dir}/prediction_log.parquet", "--target", f"{out}/pub"])
    assert spark.read.text(f"{out}/pub").count() > 0
