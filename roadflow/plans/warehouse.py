"""Dashboard queries over the prediction warehouse (the prediction log).

Date ranges select rows by the UTC calendar day of ``created_at``, both end
days included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import profiling
from roadflow.operators import warehouse as wh
from roadflow.schema import ACTUAL_COLUMNS, BUCKETS, FEATURES, WAREHOUSE_COLUMNS
from roadflow.sources.tables import read_table

# Default dashboard ranges and choices.
HISTORY_START, HISTORY_END = "2024-06-01", "2024-06-07"
MONTH_START, MONTH_END = "2024-06-01", "2024-06-30"
CHOSEN_STATION = 100003
RECENT_ROWS = 1000
PREVIEW_ROWS = 5


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def latest_readings(spark: SparkSession, tables_dir: str, n: int = RECENT_ROWS) -> DataFrame:
    """The newest stored readings, newest first."""
    return wh.latest_readings(_log(spark, tables_dir), n)


def latest_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's most recently stored reading."""
    return wh.latest_per_key(_log(spark, tables_dir), "station_id")


def history_range(spark: SparkSession, tables_dir: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """All readings stored from ``start`` to ``end`` (UTC days, inclusive) over all stations."""
    return wh.stored_between(_log(spark, tables_dir), start, end)


def station_ranking(spark: SparkSession, tables_dir: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """Stations ranked by mean early-morning actual volume over a date range, highest first."""
    rows = wh.stored_between(_log(spark, tables_dir), start, end)
    return wh.key_ranking(rows, "station_id", "traffic_1_to_4", "mean_traffic_1_to_4")


def prediction_mae(spark: SparkSession, tables_dir: str, start: str = MONTH_START, end: str = MONTH_END) -> DataFrame:
    """Mean absolute prediction error per bucket over a date range."""
    return wh.absolute_errors(wh.stored_between(_log(spark, tables_dir), start, end))


def seasonal_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of predicted total traffic per month over the whole warehouse."""
    rows = _log(spark, tables_dir).select("month_of_data", F.col("predicted_total_traffic").alias("value"))
    out = profiling.box_stats(rows, ["month_of_data"])
    return out.withColumnRenamed("n", "readings")


def distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted stations present in the warehouse."""
    return _log(spark, tables_dir).select("station_id").distinct().orderBy("station_id")


def station_readings(spark: SparkSession, tables_dir: str, station_id: int = CHOSEN_STATION) -> DataFrame:
    """All readings of one station."""
    return _log(spark, tables_dir).where(F.col("station_id") == F.lit(station_id))


def history_preview(spark: SparkSession, tables_dir: str, start: str = HISTORY_START, end: str = HISTORY_END,
                    n: int = PREVIEW_ROWS) -> DataFrame:
    """The first readings of a date range by day, weekday and station."""
    rows = wh.stored_between(_log(spark, tables_dir), start, end)
    return wh.first_in_order(rows, ["day_of_data", "day_of_week", "station_id"], n)


def melt_warehouse_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading and actual-volume bucket, nulls kept."""
    return profiling.melt(_log(spark, tables_dir), ["station_id"], ACTUAL_COLUMNS)


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, actual minus predicted for each bucket."""
    return wh.prediction_errors(_log(spark, tables_dir), FEATURES + ["created_at"])


def evaluate_warehouse_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² and mean squared error of the stored predictions per target."""
    return wh.accuracy(_log(spark, tables_dir))


def prediction_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mean absolute prediction error per bucket over the whole warehouse, to see a model go stale."""
    return wh.weekly_absolute_errors(_log(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

def _range_sql(start: str, end: str) -> str:
    return f"CAST(created_at AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"


_ALL_COLUMNS_SQL = ", ".join(WAREHOUSE_COLUMNS)

HISTORY_RANGE_SQL = (f"SELECT {_ALL_COLUMNS_SQL} FROM prediction_log WHERE {_range_sql(HISTORY_START, HISTORY_END)}")

STATION_RANKING_SQL = f"""
SELECT station_id, mean_traffic_1_to_4, readings,
       CAST(row_number() OVER (ORDER BY mean_traffic_1_to_4 DESC NULLS LAST, station_id) AS INT) AS position
FROM (SELECT station_id, avg(traffic_1_to_4) AS mean_traffic_1_to_4, count(*) AS readings
      FROM prediction_log WHERE {_range_sql(MONTH_START, MONTH_END)} GROUP BY station_id)"""

PREDICTION_MAE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{b}' AS bucket, avg(abs(traffic_{b} - predicted_{b})) AS mae, count(traffic_{b}) AS readings "
    f"FROM prediction_log WHERE {_range_sql(MONTH_START, MONTH_END)}" for b in BUCKETS)

SEASONAL_BOX_STATS_SQL = """
WITH q AS (SELECT month_of_data, count(predicted_total_traffic) AS readings,
                  quantile_cont(predicted_total_traffic, 0.25) AS q1,
                  quantile_cont(predicted_total_traffic, 0.5) AS median,
                  quantile_cont(predicted_total_traffic, 0.75) AS q3
           FROM prediction_log GROUP BY month_of_data)
SELECT q.month_of_data, q.readings, q.q1, q.median, q.q3,
       min(CASE WHEN p.predicted_total_traffic >= q.q1 - 1.5 * (q.q3 - q.q1) THEN p.predicted_total_traffic END)
         AS lower_whisker,
       max(CASE WHEN p.predicted_total_traffic <= q.q3 + 1.5 * (q.q3 - q.q1) THEN p.predicted_total_traffic END)
         AS upper_whisker,
       count(*) FILTER (WHERE p.predicted_total_traffic < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR p.predicted_total_traffic > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN prediction_log p USING (month_of_data) GROUP BY ALL"""

DISTINCT_STATIONS_SQL = "SELECT DISTINCT station_id FROM prediction_log ORDER BY station_id"

STATION_READINGS_SQL = f"SELECT {_ALL_COLUMNS_SQL} FROM prediction_log WHERE station_id = {CHOSEN_STATION}"

MELT_WAREHOUSE_BUCKETS_SQL = "\nUNION ALL\n".join(
    f"SELECT station_id, 'traffic_{b}' AS variable, traffic_{b} AS value FROM prediction_log" for b in BUCKETS)

PREDICTION_ERRORS_SQL = ("SELECT day_of_data, day_of_week, lane_of_travel, direction_of_travel, month_of_data, "
                         "station_id, created_at, "
                         + ", ".join(f"CAST(traffic_{b} - predicted_{b} AS DOUBLE) AS error_{b}" for b in BUCKETS)
                         + " FROM prediction_log")

_TOTAL_ACTUAL_SQL = " + ".join(f"traffic_{b}" for b in BUCKETS)

EVALUATE_WAREHOUSE_PREDICTIONS_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{b}' AS target, count(traffic_{b}) AS readings,
       avg(pow(traffic_{b} - predicted_{b}, 2)) AS mse,
       CASE WHEN var_pop(traffic_{b}) <> 0 THEN 1 - avg(pow(traffic_{b} - predicted_{b}, 2)) / var_pop(traffic_{b})
       END AS r2 FROM prediction_log""" for b in BUCKETS]
    + [f"""SELECT 'total_traffic', count({_TOTAL_ACTUAL_SQL}),
       avg(pow(({_TOTAL_ACTUAL_SQL}) - predicted_total_traffic, 2)),
       CASE WHEN var_pop({_TOTAL_ACTUAL_SQL}) <> 0
            THEN 1 - avg(pow(({_TOTAL_ACTUAL_SQL}) - predicted_total_traffic, 2)) / var_pop({_TOTAL_ACTUAL_SQL}) END
       FROM prediction_log"""])

PREDICTION_ERROR_TREND_SQL = "SELECT week_start, bucket, avg(e) AS mae, count(*) AS readings FROM (" + \
    "\nUNION ALL\n".join(
        f"SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, '{b}' AS bucket, "
        f"abs(traffic_{b} - predicted_{b}) AS e FROM prediction_log WHERE created_at IS NOT NULL" for b in BUCKETS) + \
    ") WHERE e IS NOT NULL GROUP BY week_start, bucket"
