"""Command-line entry points: each job runs on its own with its locations as arguments.

    python -m roadflow.jobs load-counts --counts-csv PATH --out DIR
    python -m roadflow.jobs build-training-table (--counts PATH | --counts-csv PATH) --out DIR
    python -m roadflow.jobs train-volume-models --training DIR --models DIR
    python -m roadflow.jobs train-lane-model --training DIR --models DIR [--depth 12] [--name lane_forest]
    python -m roadflow.jobs retrain --warehouse PATH --models DIR [--start 2024-12-01]
    python -m roadflow.jobs forecast --training DIR --models DIR --out DIR --start DATE --end DATE
    python -m roadflow.jobs merge-readings --records PATH --models DIR --warehouse DIR --quarantine DIR
    python -m roadflow.jobs stream-to-warehouse --models DIR --warehouse DIR --quarantine DIR --checkpoint DIR
                                                (--records-folder DIR | --bootstrap-servers HOSTS)
    python -m roadflow.jobs stream-signal-control --observations-folder DIR --junctions PATH
                                                  --snapshot DIR --summary DIR --checkpoint DIR
    python -m roadflow.jobs stream-score-delimited --models DIR --out DIR --quarantine DIR --checkpoint DIR
                                                   (--records-folder DIR | --bootstrap-servers HOSTS)
    python -m roadflow.jobs stream-congestion-history --observations-folder DIR --out DIR --checkpoint DIR
    python -m roadflow.jobs publish-readings --warehouse PATH --target DIR [--bootstrap-servers HOSTS]

Cluster settings (master, executors, spark.checkpoint.dir) come from
spark-submit; streaming jobs run until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from roadflow.plans import messages, models, retraining
from roadflow.schema import JUNCTION_OBSERVATIONS, JUNCTIONS, PREDICTION_LOG
from roadflow.session import build_session
from roadflow.sources.bus import bus_stream, file_stream
from roadflow.sources.count_files import run_load_counts
from roadflow.streaming import history, scoring, signals


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roadflow.jobs")
    sub = p.add_subparsers(dest="job", required=True)
    s = sub.add_parser("load-counts")
    s.add_argument("--counts-csv", required=True)
    s.add_argument("--out", required=True)
    s = sub.add_parser("build-training-table")
    counts = s.add_mutually_exclusive_group(required=True)
    counts.add_argument("--counts")
    counts.add_argument("--counts-csv")
    s.add_argument("--out", required=True)
    s = sub.add_parser("train-volume-models")
    s.add_argument("--training", required=True)
    s.add_argument("--models", required=True)
    s = sub.add_parser("train-lane-model")
    s.add_argument("--training", required=True)
    s.add_argument("--models", required=True)
    s.add_argument("--depth", type=int, default=models.LANE_DEPTH)
    s.add_argument("--name", default="lane_forest")
    s = sub.add_parser("retrain")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--models", required=True)
    s.add_argument("--start", default=retraining.NEW_SINCE)
    s = sub.add_parser("forecast")
    for a in ("--training", "--models", "--out", "--start", "--end"):
        s.add_argument(a, required=True)
    s = sub.add_parser("merge-readings")
    for a in ("--records", "--models", "--warehouse", "--quarantine"):
        s.add_argument(a, required=True)
    for job, out in (("stream-to-warehouse", "--warehouse"), ("stream-score-delimited", "--out")):
        s = sub.add_parser(job)
        for a in ("--models", out, "--quarantine", "--checkpoint"):
            s.add_argument(a, required=True)
        s.add_argument("--records-folder")
        s.add_argument("--bootstrap-servers")
        s.add_argument("--trigger-seconds", type=int, default=3)
    s = sub.add_parser("stream-congestion-history")
    for a in ("--observations-folder", "--out", "--checkpoint"):
        s.add_argument(a, required=True)
    s.add_argument("--trigger-seconds", type=int, default=60)
    s = sub.add_parser("stream-signal-control")
    for a in ("--observations-folder", "--junctions", "--snapshot", "--summary", "--checkpoint"):
        s.add_argument(a, required=True)
    s.add_argument("--trigger-seconds", type=int, default=3)
    s = sub.add_parser("publish-readings")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--bootstrap-servers")
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    trigger = {"processingTime": f"{getattr(args, 'trigger_seconds', 0)} seconds"}
    if args.job == "load-counts":
        run_load_counts(spark, args.counts_csv, args.out)
    elif args.job == "build-training-table":
        counts = args.counts or run_load_counts(spark, args.counts_csv, f"{args.out}/loaded_counts")
        models.run_build_training_table(spark, counts, args.out)
    elif args.job == "train-volume-models":
        models.run_train_volume_models(spark, args.training, args.models).show(truncate=False)
    elif args.job == "train-lane-model":
        models.run_train_lane_model(spark, args.training, args.models, args.depth, args.name).show(truncate=False)
    elif args.job == "merge-readings":
        models.run_merge_readings(spark, args.records, args.models, args.warehouse, args.quarantine)
    elif args.job == "retrain":
        retraining.run_retrain(spark, args.warehouse, args.models, args.start).show(truncate=False)
    elif args.job == "forecast":
        retraining.run_forecast(spark, args.training, args.models, args.out, args.start, args.end)
    elif args.job in ("stream-to-warehouse", "stream-score-delimited"):
        delimited = args.job == "stream-score-delimited"
        if args.bootstrap_servers:
            records = bus_stream(spark, args.bootstrap_servers, [messages.DELIMITED_TOPIC if delimited else messages.JSON_TOPIC])
        else:
            records = file_stream(spark, args.records_folder)
        scorer, freq = models.load_volume_scorer(spark, args.models)
        start, out = (scoring.start_stream_score_delimited, args.out) if delimited else (scoring.start_stream_to_warehouse, args.warehouse)
        start(records, scorer, freq, out, args.quarantine, args.checkpoint, trigger).awaitTermination()
    elif args.job == "stream-congestion-history":
        observations = file_stream(spark, args.observations_folder, JUNCTION_OBSERVATIONS)
        history.start_congestion_history(observations, args.out, args.checkpoint, trigger).awaitTermination()
    elif args.job == "stream-signal-control":
        observations = file_stream(spark, args.observations_folder, JUNCTION_OBSERVATIONS)
        junctions = spark.read.schema(JUNCTIONS).parquet(args.junctions)
        signals.start_signal_control(observations, junctions, args.snapshot, args.summary, args.checkpoint,
                                     trigger).awaitTermination()
    elif args.job == "publish-readings":
        readings = spark.read.schema(PREDICTION_LOG).parquet(args.warehouse)
        messages.publish_messages(messages.reading_messages(readings), args.target,
                                  bootstrap_servers=args.bootstrap_servers)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"roadflow-{args.job}")
    run(spark, args)


if __name__ == "__main__":
    main()
