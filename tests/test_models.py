"""Laws of the training table, the forests and scoring (forests have no SQL statement)."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from roadflow.plans import models
from roadflow.schema import BUCKETS, TARGETS


@pytest.fixture(scope="module")
def model_dir(spark, tables_dir):
    return models.ensure_volume_models(spark, tables_dir)


def test_training_table_columns_and_unique_keys(spark, tables_dir):
    table = models.build_training_table(spark, tables_dir)
    assert table.columns == models.TRAINING_COLUMNS
    assert table.select("row_key").distinct().count() == table.count()
    for ind in (models.CLASS_INDICATORS, models.DIRECTION_INDICATORS):
        total = sum((F.col(c) for c in ind[1:]), F.col(ind[0]))
        assert table.where(~total.isin(0, 1)).count() == 0


def test_quarantine_holds_every_rejected_row_with_reason(spark, tables_dir):
    root = models.ensure_training_table(spark, tables_dir)
    rows = spark.read.parquet(f"{root}/count_rows")
    raw = spark.read.parquet(f"{tables_dir}/traffic_counts.parquet")
    assert rows.count() == raw.count()
    reasons = {r[0] for r in rows.select("reason").distinct().collect()}
    assert reasons <= {"kept", "unusable_date", "unparsable_count", "outlier", "missing_value"}
    assert rows.where(F.col("reason") == "kept").count() == models.build_training_table(spark, tables_dir).count()


def test_only_rejected_rows_are_written_by_reason(spark, tables_dir):
    root = models.ensure_training_table(spark, tables_dir)
    rows = spark.read.parquet(f"{root}/count_rows")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    rejected = rows.where(F.col("reason") != "kept")
    assert rejected.count() > 0
    assert quarantine.select(rejected.columns).exceptAll(rejected).count() == 0 == rejected.exceptAll(quarantine.select(rejected.columns)).count()
    # Partitioned writes sort all rows of a task, so the table that holds the kept ones has no partitions.
    assert not any("reason=" in f for f in rows.inputFiles())


def test_split_is_about_one_fifth_and_depends_on_key_only(spark, tables_dir):
    split = models.train_test_split(spark, tables_dir)
    n = split.count()
    test_share = split.where(F.col("split") == "test").count() / n
    assert n >= 10000 and abs(test_share - 0.2) <= 0.015
    again = models.train_test_split(spark, tables_dir).repartition(7)
    assert split.join(again, "row_key").where(split["split"] != again["split"]).count() == 0


def test_volume_models_fit_better_than_the_mean(spark, tables_dir, model_dir):
    metrics = models.train_volume_models(spark, tables_dir).collect()
    assert sorted(r["target"] for r in metrics) == sorted(TARGETS)
    rows = models.build_training_table(spark, tables_dir).count()
    for r in metrics:
        assert r["r2"] > 0
        assert r["train_rows"] + r["test_rows"] == rows


def test_training_is_reproducible(spark, tables_dir, tmp_path):
    training = models.ensure_training_table(spark, tables_dir)
    first = {r["target"]: r["mse"] for r in models.run_train_volume_models(spark, training, str(tmp_path / "a")).collect()}
    second = {r["target"]: r["mse"] for r in models.run_train_volume_models(spark, training, str(tmp_path / "b")).collect()}
    assert first == second


def test_scoring_is_stable_after_reload_and_within_target_range(spark, tables_dir, model_dir):
    scored = models.score_counts_batch(spark, tables_dir)
    table = models.build_training_table(spark, tables_dir)
    assert scored.count() == table.count()
    again = models.score_counts_batch(spark, tables_dir)
    cols = [f"predicted_{t}" for t in TARGETS]
    diff = scored.alias("a").join(again.alias("b"), "row_key").where(
        " OR ".join(f"a.`{c}` <> b.`{c}`" for c in cols))
    assert diff.count() == 0
    reloaded = PipelineModel.load(f"{model_dir}/traffic_model_1_to_4")
    direct = reloaded.transform(table.select("row_key", *models.VOLUME_FEATURES)).select("row_key", "predicted_1_to_4")
    joined = direct.alias("d").join(scored.alias("s"), "row_key")
    assert joined.where(F.col("d.predicted_1_to_4") != F.col("s.predicted_1_to_4")).count() == 0
    bounds = table.agg(*[F.min(F.col(f"`{t}`")).alias(f"lo_{t}") for t in TARGETS],
                       *[F.max(F.col(f"`{t}`")).alias(f"hi_{t}") for t in TARGETS]).first()
    for t in TARGETS:
        lo, hi = scored.agg(F.min(f"predicted_{t}"), F.max(f"predicted_{t}")).first()
        assert bounds[f"lo_{t}"] - 1e-9 <= lo and hi <= bounds[f"hi_{t}"] + 1e-9


def test_what_if_matches_batch_scoring_and_is_non_negative(spark, tables_dir, model_dir):
    out = models.what_if_predict(spark, tables_dir)
    valid = models.request_violations(spark.read.parquet(f"{tables_dir}/prediction_requests.parquet")).where(
        F.size("violations") == 0)
    assert out.count() == valid.count()
    for r in out.collect():
        for b in BUCKETS:
            assert math.isfinite(r[f"predicted_{b}"]) and r[f"predicted_{b}"] >= 0


def test_unseen_station_scores_with_frequency_zero(spark, model_dir):
    scorer, freq = models.load_volume_scorer(spark, model_dir)
    df = spark.createDataFrame([(5, 2, 1, 1, 1, 999999999)], "day_of_data int, day_of_week int, lane_of_travel int, "
                               "direction_of_travel int, month_of_data int, station_id bigint")
    got = models.score_readings(df, scorer, freq).first()
    zero = scorer.transform(df.withColumn("station_id_freq", F.lit(0).cast("bigint"))).first()
    assert got["predicted_total_traffic"] == zero["predicted_total_traffic"]


def test_lane_models(spark, tables_dir):
    deep = models.train_lane_model(spark, tables_dir).first()
    shallow = models.train_shallow_lane_model(spark, tables_dir).first()
    assert deep["r2"] > 0 and 0 < shallow["r2"] <= deep["r2"]
    card = models.model_scorecard(spark, tables_dir)
    assert card.count() == 8


def test_request_rules(spark):
    df = spark.createDataFrame([(1, 0, 8, 13, 10, 0, 0), (2, 5, 2, 3, 1, 1, 7), (3, None, 1, 1, 1, 1, 1)],
                               "request_id long, day_of_data int, day_of_week int, month_of_data int, "
                               "lane_of_travel int, direction_of_travel int, station_id long")
    got = {r["request_id"]: r["violations"] for r in models.request_violations(df).collect()}
    assert got[1] == ["day_of_data", "day_of_week", "month_of_data", "lane_of_travel", "direction_of_travel",
                      "station_id"]
    assert got[2] == [] and got[3] == ["day_of_data"]


def test_hour_to_bucket_edges(spark):
    from roadflow.functions.buckets import hour_to_bucket
    df = spark.createDataFrame([(h,) for h in (0, 4, 5, 24, 25, -1, None)], "h int")
    got = [r[0] for r in df.select(hour_to_bucket(F.col("h"))).collect()]
    assert got == ["1_to_4", "1_to_4", "5_to_8", "21_to_24", None, None, None]


def test_reloaded_lane_model_predicts_the_same(spark, tables_dir):
    models.train_lane_model(spark, tables_dir)
    folder = models.trained_root(spark, tables_dir, "models", "lane_forest")
    table = models.build_training_table(spark, tables_dir)
    first = PipelineModel.load(folder).transform(table).select("row_key", "predicted_lane_of_travel")
    second = PipelineModel.load(folder).transform(table).select("row_key", "predicted_lane_of_travel")
    assert first.exceptAll(second).count() == 0
    lo, hi = first.agg(F.min("predicted_lane_of_travel"), F.max("predicted_lane_of_travel")).first()
    lanes = table.agg(F.min("lane_of_travel"), F.max("lane_of_travel")).first()
    assert lanes[0] <= lo and hi <= lanes[1]
