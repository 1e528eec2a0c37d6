"""Count files as CSV: what is loaded, what is set aside, and training from them. The lines are made up for the tests."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from roadflow import jobs
from roadflow.plans import models
from roadflow.schema import HOURLY_COLUMNS, TRAFFIC_COUNTS
from roadflow.sources.count_files import read_loaded_counts, run_load_counts
from roadflow.sources.files import csv_sink

NAMES = TRAFFIC_COUNTS.fieldNames()
ROW = {"date": "2023-01-02", "day_of_data": "2", "day_of_week": "1", "direction_of_travel": "1", "direction_of_travel_name": "North", "fips_state_code": "6",
       "functional_classification": "1U", "functional_classification_name": "Urban", "lane_of_travel": "1", "month_of_data": "1", "record_type": "3",
       "restrictions": "", "station_id": "100003", "year_of_data": "23", **{c: "12" for c in HOURLY_COLUMNS}}


def write_csv(path, rows: list[dict], names: list[str] = NAMES) -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.DictWriter(f, names, extrasaction="ignore", lineterminator="\n")
        out.writeheader()
        out.writerows(rows)


def test_texts_columns_and_odd_lines(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    odd = [' lead, "quoted" \\ back\\', "two\nlines", "Ünïcode\ttab ", "NA", "", '"', "a\\\"b,"]
    write_csv(folder / "a.csv", [{**ROW, "station_id": str(i), "direction_of_travel_name": text} for i, text in enumerate(odd)])
    write_csv(folder / "b.csv", [{**ROW, "station_id": "50"}], NAMES[::-1])  # another order of columns
    write_csv(folder / "c.csv", [{**ROW, "station_id": "60"}, {**ROW, "station_id": "x"}, {**ROW, "lane_of_travel": "1.5"}])
    with open(folder / "c.csv", "a", encoding="utf-8") as f:
        f.write("too,few\n")
    (folder / "d.csv").write_text("station_id,date\n5,2023-01-01\n")
    for _ in range(2):  # loading again replaces the table
        run_load_counts(spark, str(folder), str(tmp_path / "out"))
    loaded = read_loaded_counts(spark, str(tmp_path / "out"))
    assert loaded.schema.simpleString() == TRAFFIC_COUNTS.simpleString()
    rows = {r.station_id: r for r in loaded.collect()}
    assert loaded.count() == len(rows) == len(odd) + 2
    assert [rows[i].direction_of_travel_name for i in range(len(odd))] == [text or None for text in odd]
    assert rows[50].asDict() == {**rows[60].asDict(), "station_id": 50} and rows[50].restrictions is None
    aside = spark.read.parquet(f"{tmp_path}/out/lines").where("outcome != 'loaded'").groupBy("outcome").agg(F.count("line").alias("n"))
    assert {r.outcome: r.n for r in aside.collect()} == {"bad_value:station_id": 1, "bad_value:lane_of_travel": 1, "wrong_field_count": 1, "no_header": 2}


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return spark.read.schema(TRAFFIC_COUNTS).parquet(f"{small_dir}/traffic_counts.parquet")


def test_any_split_into_files_gives_the_same_table(spark, raw, tmp_path):
    want = raw.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in raw.dtypes])
    for parts in (1, 5):
        csv_sink(raw.repartition(parts), f"{tmp_path}/csv{parts}")
        run_load_counts(spark, f"{tmp_path}/csv{parts}", f"{tmp_path}/out{parts}")
        loaded = read_loaded_counts(spark, f"{tmp_path}/out{parts}")
        assert loaded.exceptAll(want).count() == want.exceptAll(loaded).count() == 0


def test_training_table_from_csv_equals_that_from_parquet(spark, raw, small_dir, tmp_path):
    csv_sink(raw, f"{tmp_path}/csv")
    jobs.main(["build-training-table", "--counts-csv", f"{tmp_path}/csv", "--out", f"{tmp_path}/a"])
    jobs.main(["build-training-table", "--counts", f"{small_dir}/traffic_counts.parquet", "--out", f"{tmp_path}/b"])
    a, b = (models.read_training_table(spark, f"{tmp_path}/{x}").drop("row_key") for x in "ab")
    assert a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0
