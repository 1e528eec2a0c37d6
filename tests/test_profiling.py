"""Profiles of small tables against results worked out by hand."""

from __future__ import annotations

from roadflow.operators import aggregates, encoding, profiling


def test_box_stats_of_groups_with_null_keys_and_single_values(spark):
    values = [("a", float(v)) for v in (1, 2, 3, 4, 100)] + [(None, 7.0), (None, None), ("empty", None)]
    found = {r["g"]: tuple(r)[1:] for r in profiling.box_stats(
        spark.createDataFrame(values, "g string, value double"), ["g"]).collect()}
    assert found == {"a": (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), None: (1, 7.0, 7.0, 7.0, 7.0, 7.0, 0)}


def test_quantiles_do_not_depend_on_the_bin_width(spark):
    counted = profiling.counted_values(spark.range(-50, 51).selectExpr("'x' AS g", "id * 10 AS value"), ["g"])
    for width in (1.0, 64.0, 1e6):
        row = profiling.exact_quantiles(counted, ["g"], [0.0, 0.255, 1.0], bin_width=width).first()
        assert (row["n"], row["mean"], row["min"], row["max"]) == (101, 0.0, -500.0, 500.0)
        assert (row["q0"], round(row["q1"], 9), row["q2"]) == (-500.0, -245.0, 500.0)


def test_more_groups_than_any_driver_side_limit(spark):
    long = spark.range(30_000).selectExpr("id % 15000 AS g", "id AS value")
    out = profiling.box_stats(long, ["g"])
    assert out.count() == 15_000
    assert out.where("n <> 2 OR median <> g + 7500").count() == 0


def test_histogram_counts_agree_with_its_edges(spark):
    bins = profiling.histogram(spark.range(1, 16).selectExpr("id AS v"), "v", max_bins=50).collect()
    edges = [0.1 * k for k in range(31)]
    fine = profiling.histogram(spark.createDataFrame([(e,) for e in edges] + [(1.0,)] * 200, "v double"), "v").collect()
    for rows, values in ((bins, list(range(1, 16))), (fine, edges + [1.0] * 200)):
        for r in rows:
            last = r["bin"] == len(rows)
            assert r["count"] == sum(r["lower"] <= v and (last or v < r["upper"]) for v in values)
    assert profiling.histogram(spark.createDataFrame([], "v double"), "v").count() == 0


def test_grid_and_categories_take_any_number_of_values(spark):
    df = spark.range(1_200).selectExpr("id % 2 AS lane", "concat('n', id) AS name", "id AS v")
    grid = aggregates.complete_grid_sum(df, "lane", "name", "v")
    assert grid.count() == 2_400
    assert grid.agg({"total": "sum"}).first()[0] == sum(range(1_200))
    assert len(encoding.observed_categories(df, "name")) == 1_200
