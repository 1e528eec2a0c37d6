"""Loading small batches into a warehouse folder."""

from __future__ import annotations

from roadflow.plans.models import merge_into_warehouse


def test_only_new_message_positions_are_added(spark, tmp_path):
    path = str(tmp_path / "warehouse")

    def load(first: int, last: int) -> int:
        # Four topic partitions; a new day begins every ten offsets.
        rows = spark.range(first, last).selectExpr(
            "'readings' AS topic", "CAST(id % 4 AS INT) AS partition", "id AS offset",
            "timestamp'2025-01-06 12:00:00' + make_dt_interval(CAST(id DIV 10 AS INT)) AS created_at")
        merge_into_warehouse(spark, rows.union(rows), path)
        stored = spark.read.parquet(path)
        assert stored.count() == stored.select("topic", "partition", "offset").distinct().count()
        return stored.count()

    assert load(0, 30) == 30
    assert load(0, 30) == 30
    assert load(20, 50) == 50
    assert load(0, 0) == 50


def test_a_date_gets_few_files_and_rows_without_a_time_are_loaded_once(spark, tmp_path):
    path = tmp_path / "warehouse"
    rows = spark.range(0, 4000, 1, 16).selectExpr(
        "'readings' AS topic", "0 AS partition", "id AS offset",
        "CASE WHEN id % 4 > 0 THEN timestamp'2025-01-06 12:00:00' + make_dt_interval(CAST(id % 4 AS INT)) END AS created_at")
    for _ in range(2):
        merge_into_warehouse(spark, rows, str(path))
    assert spark.read.parquet(str(path)).count() == 4000
    folders = [f for f in path.iterdir() if f.is_dir()]
    assert len(folders) == 4
    assert all(len(list(f.glob("*.parquet"))) <= 2 for f in folders)
