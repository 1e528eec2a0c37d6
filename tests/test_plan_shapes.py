"""Physical plan shapes that matter at scale: pushdown, no hot-key windows, broadcast small sides."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from roadflow.plans import counts, network, warehouse


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_station_filter_reaches_the_scan(spark, tables_dir):
    plan = plan_text(warehouse.station_readings(spark, tables_dir))
    assert "EqualTo(station_id,100003)" in plan


def test_date_range_reaches_the_scan(spark, tables_dir):
    plan = plan_text(warehouse.history_range(spark, tables_dir))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_latest_per_station_is_an_aggregation_not_a_window(spark, tables_dir):
    plan = plan_text(warehouse.latest_per_station(spark, tables_dir))
    assert "Window" not in plan and "partial_max_by" in plan


def test_current_junction_state_is_partially_aggregated(spark, tables_dir):
    plan = plan_text(network.junction_status(spark, tables_dir))
    assert "partial_max_by" in plan and "Window" not in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = plan_text(network.signal_timing(spark, tables_dir))
    read = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "observed_at" not in read and "received_at" not in read


def test_box_plot_fences_are_broadcast(spark, tables_dir):
    plan = plan_text(warehouse.seasonal_box_stats(spark, tables_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_grid_joins_broadcast_the_junctions(spark, tables_dir):
    plan = plan_text(network.trip_positions(spark, tables_dir))
    assert plan.count("BroadcastHashJoin") >= 2


def test_route_advice_has_no_cross_join(spark, tables_dir):
    plan = plan_text(counts.route_advice(spark, tables_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
