"""Count-file queries against their reference SQL, plus hand-sized edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadflow.functions.parsing import parse_iso_date, truncated_count
from roadflow.operators import cleaning, encoding, profiling
from roadflow.plans import counts
from tests.conftest import assert_same_rows

ORACLE_PAIRS = [
    (counts.parse_count_dates, counts.PARSE_COUNT_DATES_SQL),
    (counts.truncate_hourly_counts, counts.TRUNCATE_HOURLY_COUNTS_SQL),
    (counts.bucket_means, counts.BUCKET_MEANS_SQL),
    (counts.zscore_flags, counts.ZSCORE_FLAGS_SQL),
    (counts.zscore_filter, counts.ZSCORE_FILTER_SQL),
    (counts.calendar_features, counts.CALENDAR_FEATURES_SQL),
    (counts.code_name_lookup, counts.CODE_NAME_LOOKUP_SQL),
    (counts.one_hot_road_class, counts.ONE_HOT_ROAD_CLASS_SQL),
    (counts.volume_by_direction, counts.VOLUME_BY_DIRECTION_SQL),
    (counts.volume_by_lane, counts.VOLUME_BY_LANE_SQL),
    (counts.volume_by_road_class, counts.VOLUME_BY_ROAD_CLASS_SQL),
    (counts.volume_by_weekday, counts.VOLUME_BY_WEEKDAY_SQL),
    (counts.volume_by_urban_interstate, counts.VOLUME_BY_URBAN_INTERSTATE_SQL),
    (counts.volume_weekday_distribution, counts.VOLUME_WEEKDAY_DISTRIBUTION_SQL),
    (counts.route_advice, counts.ROUTE_ADVICE_SQL),
    (counts.count_distinct_lanes_stations, counts.COUNT_DISTINCT_LANES_STATIONS_SQL),
    (counts.describe_buckets, counts.DESCRIBE_BUCKETS_SQL),
    (counts.bucket_box_stats, counts.BUCKET_BOX_STATS_SQL),
    (counts.direction_histogram, counts.DIRECTION_HISTOGRAM_SQL),
    (counts.kernel_density, counts.KERNEL_DENSITY_SQL),
    (counts.value_counts, counts.VALUE_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_PAIRS, ids=[q.__name__ for q, _ in ORACLE_PAIRS])
def test_query_matches_reference_sql(spark, duck, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_bucket_law_four_times_total_is_daily_sum(spark, tables_dir):
    rows = counts.truncate_hourly_counts(spark, tables_dir)
    hourly = [c for c in rows.columns if c.startswith("traffic_volume")]
    daily = sum((F.col(c) for c in hourly[1:]), F.col(hourly[0]))
    both = cleaning.bucket_means(rows.withColumn("daily", daily), drop_hourly=True).where(F.col("daily").isNotNull())
    assert both.where(F.col("total_traffic") * 4 != F.col("daily")).count() == 0


def test_truncation_edge_cases(spark):
    df = spark.createDataFrame([("12.7",), ("-2.7",), (None,), ("117.0",), ("NA",), ("",), (" 5",), ("x",)], "s string")
    got = [r[0] for r in df.select(truncated_count(F.col("s"))).collect()]
    assert got == [12, -2, None, 117, None, None, None, None]


def test_date_edge_cases(spark):
    texts = ["2023-05-04", "2023/05/04", "05/04/2023", "2023-02-30", " 2023-05-04", "2023-05-04T00:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]
    assert [str(g) if g else None for g in got] == ["2023-05-04"] + [None] * 7


def test_bucket_means_of_hour_index(spark):
    from roadflow.schema import HOURLY_COLUMNS
    df = spark.createDataFrame([tuple(str(h) for h in range(24))], ", ".join(f"{c} string" for c in HOURLY_COLUMNS))
    out = cleaning.bucket_means(cleaning.truncate_counts(df)).first()
    assert [out[b] for b in ["1_to_4", "5_to_8", "9_to_12", "13_to_16", "17_to_20", "21_to_24"]] == \
        [1.5, 5.5, 9.5, 13.5, 17.5, 21.5]
    assert out["total_traffic"] == 69.0


def test_zscore_exactly_three_is_removed_but_not_flagged(spark):
    df = spark.createDataFrame([(10.0,), (1.0,)], "v double")
    stats = cleaning.ZScoreStats({"v": 1.0}, {"v": 3.0})
    assert cleaning.zscore_filter(df, stats).count() == 1
    assert cleaning.zscore_flags(df, stats, []).count() == 0


def test_constant_column_removes_nothing(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "v double")
    assert cleaning.zscore_filter(df, cleaning.fit_zscore(df, ["v"])).count() == 3


def test_one_hot_null_gives_zeros(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "c string")
    rows = encoding.one_hot(df, "c", ["a", "b"]).select("c_a", "c_b").collect()
    assert [tuple(r) for r in rows] == [(1, 0), (1, 0), (0, 0), (0, 1)]


def test_frequency_encode_null_stays_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "b")], "k int, c string")
    rows = encoding.frequency_encode(df, ["c"]).orderBy("k").select("c_freq").collect()
    assert [r[0] for r in rows] == [2, 2, None, 1]


def test_quartiles_linear_interpolation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    row = profiling.describe(df, ["v"]).first()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 3.0, 5.0)


def test_approx_quartiles_rank_error(spark, tables_dir):
    approx = {r["bucket"]: r for r in counts.bucket_quartiles_approx(spark, tables_dir).collect()}
    long = profiling.melt(counts.bucket_rows(spark, tables_dir), [], counts.BUCKETS, "bucket")
    for bucket, r in approx.items():
        values = sorted(x[0] for x in long.where(F.col("bucket") == bucket).select("value").collect())
        n = len(values)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_odd_tables_run(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert counts.volume_by_direction(spark, odd).count() > 0
    assert counts.describe_buckets(spark, odd).count() == 6


def test_column_droppers(spark):
    df = spark.createDataFrame([(1, None, 5, None), (2, None, 5, 1), (3, None, 5, None)],
                               "a int, empty string, constant int, sparse int")
    assert cleaning.drop_empty_columns(df).columns == ["a", "constant", "sparse"]
    assert cleaning.drop_constant_columns(df, keep=["a"]).columns == ["a", "empty", "sparse"]
    assert cleaning.drop_sparse_columns(df, 0.6).columns == ["a", "constant"]


def test_reports_follow_a_changed_count_file(spark, small_dir, tmp_path):
    import os
    import time

    import pyarrow.parquet as pq
    folder = tmp_path / "tables"
    folder.mkdir()
    source = pq.read_table(os.path.join(small_dir, "traffic_counts.parquet"))
    pq.write_table(source, folder / "traffic_counts.parquet")
    first = counts.bucket_means(spark, str(folder)).count()
    time.sleep(1.1)
    pq.write_table(source.slice(0, source.num_rows // 2), folder / "traffic_counts.parquet")
    second = counts.bucket_means(spark, str(folder)).count()
    assert second < first
    assert counts.volume_by_direction(spark, str(folder)).count() > 0
