"""Models renewed from the warehouse, and forecasts for days to come."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import iso_weekday
from roadflow.operators import forests
from roadflow.operators.warehouse import utc_midnight
from roadflow.plans import models
from roadflow.schema import ACTUAL_COLUMNS, BUCKETS, FEATURES, PREDICTED_COLUMNS, PREDICTION_LOG, TARGETS
from roadflow.session import input_root
from roadflow.sources.model_store import save_model
from roadflow.sources.storage import files_version, write_table
from roadflow.sources.tables import table_path

NEW_SINCE = "2024-12-01"
FORECAST_START, FORECAST_END = "2024-01-01", "2024-01-07"
LANE = ["station_id", "direction_of_travel", "lane_of_travel"]
LANES_PER_FILE = 500_000


# ---------------------------------------------------------------- retraining

def run_retrain(spark: SparkSession, warehouse_path: str, model_dir: str, start: str = NEW_SINCE) -> DataFrame:
    """Job: fit new volume models on the warehouse's actuals and keep those that beat its stored predictions.

    Readings stored from ``start`` (UTC) on are held out; older ones, and those
    without a storage time, train. A model with a smaller error over the
    held-out rows is saved as ``traffic_model_<target>``, assembler included,
    and any other leaves what is stored there alone. Returns one row per target and
    saves it as ``retraining``. A target without rows to train on or to compare
    is not replaced.
    """
    log = spark.read.schema(PREDICTION_LOG).parquet(warehouse_path)
    total = sum((F.col(c) for c in ACTUAL_COLUMNS[1:]), F.col(ACTUAL_COLUMNS[0]))
    rows = log.select(*FEATURES, *[F.col(a).cast("double").alias(b) for a, b in zip(ACTUAL_COLUMNS, BUCKETS)], total.cast("double").alias("total_traffic"),
                      *[F.col(c).alias(f"stored_{c}") for c in PREDICTED_COLUMNS],
                      F.coalesce(F.col("created_at") >= utc_midnight(start), F.lit(False)).alias("held_out")).where(" AND ".join(f"{f} IS NOT NULL" for f in FEATURES))
    held_out = rows.where("held_out")
    columns = [F.col(f"`{c}`") for c in FEATURES + TARGETS]
    train = rows.where("NOT held_out").select(*columns)
    train_rows = train.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{t}`")).alias(t) for t in TARGETS]).first()
    train = forests.dealt_out(train, train_rows["rows"], columns)
    assembler, fitted = forests.fit_forests(train, FEATURES, [t for t in TARGETS if train_rows[t]], models.FOREST_TREES, models.VOLUME_DEPTH, models.VOLUME_SEED)
    new = {f.target: f.model for f in fitted}
    scored = forests.score(held_out, forests.combined_scorer(assembler, list(new.values()))) if new else held_out
    errors = []
    for i, t in enumerate(TARGETS):
        actual, stored = F.col(f"`{t}`"), F.col(f"stored_predicted_{t}")
        # Both errors are taken over the same rows.
        both = actual.isNotNull() & stored.isNotNull()
        fresh = F.col(f"predicted_{t}") if t in new else F.lit(None).cast("double")
        errors += [F.count(actual).alias(f"rows{i}"), F.avg(F.when(both, F.pow(actual - stored, 2))).alias(f"old{i}"), F.avg(F.when(both, F.pow(actual - fresh, 2))).alias(f"new{i}")]
    found, report = scored.agg(*errors).first(), []
    for i, t in enumerate(TARGETS):
        old_mse, new_mse = found[f"old{i}"], found[f"new{i}"]
        better = old_mse is not None and new_mse is not None and new_mse < old_mse
        if better:
            save_model(PipelineModel(stages=[assembler, new[t]]), f"{model_dir}/traffic_model_{t}")
        report.append((t, train_rows[t], found[f"rows{i}"], old_mse, new_mse, better))
    write_table(spark.createDataFrame(report, "target string, train_rows bigint, test_rows bigint, old_mse double, new_mse double, replaced boolean"), f"{model_dir}/retraining")
    return spark.read.parquet(f"{model_dir}/retraining")


def retrain_from_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How new volume models compare with the warehouse's stored predictions, and which were adopted."""
    path = table_path(tables_dir, "prediction_log")
    return run_retrain(spark, path, input_root(spark, tables_dir, f"warehouse-{files_version(spark, path)}", "retrained"))


# ---------------------------------------------------------------- forecasts

def run_forecast(spark: SparkSession, training_dir: str, model_dir: str, out_dir: str, start: str, end: str) -> DataFrame:
    """Job: forecast the volumes of every counted lane for each day from ``start`` to ``end``, both included.

    The table at ``out_dir`` is partitioned by date. Days in the range are
    replaced, other days stay. Returns the days asked for.

    A task sorts its rows by date before it writes them, so each day is dealt
    out in pieces of about ``LANES_PER_FILE`` lanes, however many there are.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    lanes = models.read_training_table(spark, training_dir).select(*LANE).distinct()
    days = lanes.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")) if first <= last else lanes.limit(0).withColumn("date", F.lit(first))
    days = days.withColumns({"day_of_data": F.dayofmonth("date"), "month_of_data": F.month("date"), "day_of_week": iso_weekday(F.col("date"))})
    scorer, frequencies = models.load_volume_scorer(spark, model_dir)
    forecast = models.score_readings(days, scorer, frequencies).select("date", *LANE, *PREDICTED_COLUMNS)
    pieces = 1 + lanes.count() // LANES_PER_FILE
    dealt = forecast.repartition(max(1, (last - first).days + 1) * pieces, "date", F.pmod(F.xxhash64(*LANE), F.lit(pieces)))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(out_dir)
    stored = spark.read.schema(forecast.schema).parquet(out_dir).where(F.col("date").between(first, last))
    return stored.select(forecast.columns)


def forecast_lane_volumes(spark: SparkSession, tables_dir: str, start: str = FORECAST_START, end: str = FORECAST_END) -> DataFrame:
    """Predicted volumes of every counted lane for each day of a range."""
    training, volume_models = models.ensure_training_table(spark, tables_dir), models.ensure_volume_models(spark, tables_dir)
    return run_forecast(spark, training, volume_models, models.trained_root(spark, tables_dir, "forecast"), start, end)
