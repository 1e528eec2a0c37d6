"""Property checks over generated rows, plus the station feature table and metric agreement."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from roadflow.functions.signals import signal_seconds
from roadflow.operators import cleaning, encoding
from roadflow.plans import stations
from roadflow.schema import HOURLY_COLUMNS

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

counts_text = st.one_of(st.integers(0, 5000).map(str),
                        st.tuples(st.integers(0, 5000), st.integers(0, 99)).map(lambda t: f"{t[0]}.{t[1]:02d}"))


@SETTINGS
@given(st.lists(st.lists(counts_text, min_size=24, max_size=24), min_size=1, max_size=5))
def test_bucket_totals_keep_the_daily_count(spark, days):
    df = spark.createDataFrame(days, ", ".join(f"{c} string" for c in HOURLY_COLUMNS))
    out = cleaning.bucket_means(cleaning.truncate_counts(df)).collect()
    for texts, row in zip(days, out):
        daily = sum(int(t.split(".")[0]) for t in texts)
        assert row["total_traffic"] * 4 == daily


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["1U", "3R", "7U", "x"])), min_size=1, max_size=12))
def test_one_hot_rows_sum_to_zero_or_one(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    out = encoding.one_hot(df, "c", ["1U", "3R", "7U"])
    sums = [r[0] for r in out.select(F.col("c_1U") + F.col("c_3R") + F.col("c_7U")).collect()]
    assert all(s in (0, 1) for s in sums)


@SETTINGS
@given(st.lists(st.floats(-0.5, 1.5, allow_nan=False), min_size=2, max_size=20))
def test_timing_never_falls_as_congestion_rises(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c double")
    pairs = sorted((r[0], r[1]) for r in df.select("c", signal_seconds(F.col("c"))).collect())
    seconds = [p[1] for p in pairs]
    assert seconds == sorted(seconds)


def test_station_feature_table_is_numeric_and_complete(spark, tables_dir):
    out = stations.prepare_station_features(spark, tables_dir)
    kept = stations.drop_null_station_rows(spark, tables_dir)
    assert out.count() == kept.count()
    text_columns = [c for c, t in out.dtypes if t == "string"]
    assert text_columns == []
    lowered = [c.lower() for c in out.columns]
    assert len(set(lowered)) == len(lowered)
    assert "lane_count" in out.columns and "number_of_lanes_in_direction_indicated" not in out.columns
