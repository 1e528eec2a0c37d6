"""Models renewed from a warehouse, forecasts by day, a history that late observations correct, and repeated publishing."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from roadflow.plans import models, retraining
from roadflow.schema import PREDICTION_LOG, TARGETS
from roadflow.streaming import history


def made_up_log(spark, stored_error: float):
    """Volumes that follow the lane, with stored predictions that are off by ``stored_error``."""
    rows = []
    for i in range(600):
        lane, created = i % 5 + 1, None if i % 50 == 0 else dt.datetime(2024, 11 if i % 4 else 12, 1 + i % 28, tzinfo=dt.timezone.utc)
        actual = [lane * 10] * 6
        if i % 97 == 0:
            actual[0] = None
        rows.append((1 + i % 28, 1 + i % 7, lane, 1, 5, 100, *actual, *[lane * 10.0 + stored_error] * 6, lane * 60.0 + stored_error, created))
    return spark.createDataFrame(rows, PREDICTION_LOG)


def files_of(folder: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if "retraining" not in d}


def test_only_better_models_are_adopted(spark, tmp_path):
    made_up_log(spark, 300.0).write.parquet(f"{tmp_path}/weak")
    made_up_log(spark, 0.0).write.parquet(f"{tmp_path}/exact")
    first = {r.target: r for r in retraining.run_retrain(spark, f"{tmp_path}/weak", f"{tmp_path}/models").collect()}
    assert set(first) == set(TARGETS) and all(r.replaced and r.old_mse == 90000 for r in first.values())
    log = spark.read.parquet(f"{tmp_path}/weak")
    late = log.where(F.col("created_at") >= "2024-12-01")
    assert first["total_traffic"].test_rows == late.where("traffic_1_to_4 IS NOT NULL").count()
    assert first["5_to_8"].train_rows + first["5_to_8"].test_rows == log.count()
    saved = files_of(f"{tmp_path}/models")
    second = retraining.run_retrain(spark, f"{tmp_path}/exact", f"{tmp_path}/models").collect()
    assert not any(r.replaced for r in second) and files_of(f"{tmp_path}/models") == saved
    model = models.load_model_set(f"{tmp_path}/models", ["1_to_4"])["1_to_4"]
    scored = model.transform(log.drop("predicted_1_to_4"))
    assert scored.agg(F.avg(F.pow(F.col("predicted_1_to_4") - F.col("traffic_1_to_4"), 2))).first()[0] < 200


def test_forecast_of_a_day_does_not_depend_on_the_range(spark, small_dir):
    week = retraining.forecast_lane_volumes(spark, small_dir)
    rows = {tuple(r[:4]): r for r in week.collect()}
    lanes = models.build_training_table(spark, small_dir).select(*retraining.LANE).distinct().count()
    assert len(rows) == week.count() == 7 * lanes
    day = retraining.forecast_lane_volumes(spark, small_dir, "2024-01-03", "2024-01-03").collect()
    assert len(day) == lanes and all(rows[tuple(r[:4])] == r for r in day)
    assert retraining.forecast_lane_volumes(spark, small_dir).count() == 7 * lanes  # the other days were kept
    scorer, frequencies = models.load_volume_scorer(spark, models.ensure_volume_models(spark, small_dir))
    wednesday = spark.createDataFrame([(3, 3, day[0].lane_of_travel, day[0].direction_of_travel, 1, day[0].station_id)],
                                      "day_of_data int, day_of_week int, lane_of_travel int, direction_of_travel int, month_of_data int, station_id long")
    assert models.score_readings(wednesday, scorer, frequencies).first()["predicted_total_traffic"] == day[0].predicted_total_traffic


def test_a_day_of_many_lanes_is_written_in_pieces(spark, small_dir, tmp_path, monkeypatch):
    training, volume_models = models.ensure_training_table(spark, small_dir), models.ensure_volume_models(spark, small_dir)
    forecast = lambda name: retraining.run_forecast(spark, training, volume_models, f"{tmp_path}/{name}", "2024-01-01", "2024-01-02")
    whole = forecast("whole")
    monkeypatch.setattr(retraining, "LANES_PER_FILE", 10, raising=False)
    pieces = forecast("pieces")
    assert len(whole.inputFiles()) == 2 and len(pieces.inputFiles()) > 4
    assert sorted(whole.collect()) == sorted(pieces.collect())


def test_history_is_the_same_in_any_order_and_after_replays(spark, tmp_path):
    at = lambda h, m: dt.datetime(2025, 1, 6, h, m, tzinfo=dt.timezone.utc)
    seen = [(1, 5, 0.1, at(7, 59)), (2, 5, 0.2, at(8, 0)), (3, 5, 0.7, at(8, 30)), (4, 6, 1.3, at(8, 59)), (5, 6, None, at(9, 0)), (2, 5, 0.2, at(8, 0)),
            (6, 999, -0.05, at(23, 59)), (7, 5, 0.3, at(8, 1)), (8, 5, float("nan"), at(8, 2))]
    frame = lambda rows: spark.createDataFrame(rows, "obs_id long, junction_id long, congestion double, observed_at timestamp")
    results = []
    for n, batches in enumerate(([seen], [seen[i:i + 3] for i in (6, 3, 0)], [seen[:5], seen[5:], seen[5:], []])):
        root = f"{tmp_path}/{n}"
        for i, rows in enumerate(batches):
            for _ in range(1 + i % 2):  # a replayed batch has its old number
                history.file_observations(frame(rows), i, root)
        results.append({(r.junction_id, r.hour_start.astimezone(dt.timezone.utc).hour): r[2:] for r in history.read_history(spark, root).collect()})
    assert results[0] == results[1] == results[2]
    assert results[0][5, 8] == (3, 1.2 / 3, 0.7) and len(results[0]) == 4
