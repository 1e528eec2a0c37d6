"""Column groups and declared schemas of the road-traffic tables.

Every reader in the library uses these schemas, so nothing is inferred at a
boundary and a renamed or retyped source column fails fast.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Model inputs, in vector order.
FEATURES = [
    "day_of_data",
    "day_of_week",
    "lane_of_travel",
    "direction_of_travel",
    "month_of_data",
    "station_id",
]

# Four-hour buckets: the mean hourly count over hours 00-04, 04-08, ... 20-24.
BUCKETS = ["1_to_4", "5_to_8", "9_to_12", "13_to_16", "17_to_20", "21_to_24"]

# Model targets: the six buckets and their sum.
TARGETS = BUCKETS + ["total_traffic"]

# The 24 hourly count columns of the raw count file, hour 00-01 first.
HOURLY_COLUMNS = [
    f"traffic_volume_counted_after_{h:02d}00_to_{h + 1:02d}00" for h in range(24)
]


def hours_of_bucket(bucket: str) -> list[str]:
    """The four hourly columns whose mean makes up ``bucket``."""
    i = BUCKETS.index(bucket)
    return HOURLY_COLUMNS[4 * i : 4 * i + 4]



TRAFFIC_COUNTS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("day_of_data", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("direction_of_travel", T.IntegerType()),
        T.StructField("direction_of_travel_name", T.StringType()),
        T.StructField("fips_state_code", T.IntegerType()),
        T.StructField("functional_classification", T.StringType()),
        T.StructField("functional_classification_name", T.StringType()),
        T.StructField("lane_of_travel", T.IntegerType()),
        T.StructField("month_of_data", T.IntegerType()),
        T.StructField("record_type", T.IntegerType()),
        T.StructField("restrictions", T.StringType()),
        T.StructField("station_id", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in HOURLY_COLUMNS]
    + [T.StructField("year_of_data", T.IntegerType())]
)

_STATION_STRINGS = [
    "posted_signed_route_number",
    "concurrent_signed_route_number",
    "hpms_sample_identifier",
    "lrs_identification",
    "lrs_location_point",
    "shrp_site_identification",
    "calibration_of_weighing_system",
    "calibration_of_weighing_system_name",
    "algorithm_of_vehicle_classification",
    "algorithm_of_vehicle_classification_name",
    "method_of_traffic_volume_counting",
    "method_of_traffic_volume_counting_name",
    "method_of_data_retrieval_name",
    "sample_type_for_traffic_volume",
    "sample_type_for_traffic_volume_name",
    "sample_type_for_vehicle_classification",
    "sample_type_for_vehicle_classification_name",
    "sample_type_for_truck_weight",
    "sample_type_for_truck_weight_name",
    "hpms_sample_type",
    "national_highway_system",
    "previous_station_id",
]

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("fips_state_code", T.IntegerType()),
        T.StructField("direction_of_travel", T.IntegerType()),
        T.StructField("direction_of_travel_name", T.StringType()),
        T.StructField("lane_of_travel", T.IntegerType()),
        T.StructField("lane_of_travel_name", T.StringType()),
        T.StructField("number_of_lanes_in_direction_indicated", T.IntegerType()),
        T.StructField("functional_classification", T.StringType()),
        T.StructField("functional_classification_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("station_location", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in _STATION_STRINGS]
    + [
        T.StructField("year_station_established", T.IntegerType()),
        T.StructField("year_station_discontinued", T.IntegerType()),
        T.StructField("year_of_data", T.IntegerType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("type_of_sensor", T.StringType()),
        T.StructField("type_of_sensor_name", T.StringType()),
        T.StructField("second_type_of_sensor", T.StringType()),
        T.StructField("primary_purpose", T.StringType()),
        T.StructField("primary_purpose_name", T.StringType()),
        T.StructField("method_of_truck_weighing_name", T.StringType()),
        T.StructField("method_of_vehicle_classification_name", T.StringType()),
    ]
)

# A message-bus record, in the bus's own columns.
BUS_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Warehouse columns: features, actual buckets, predictions, storage time.
WAREHOUSE_FEATURE_FIELDS = [
    T.StructField("day_of_data", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("lane_of_travel", T.IntegerType()),
    T.StructField("direction_of_travel", T.IntegerType()),
    T.StructField("month_of_data", T.IntegerType()),
    T.StructField("station_id", T.LongType()),
]
ACTUAL_COLUMNS = [f"traffic_{b}" for b in BUCKETS]
PREDICTED_COLUMNS = [f"predicted_{t}" for t in TARGETS]

PREDICTION_LOG = T.StructType(
    WAREHOUSE_FEATURE_FIELDS
    + [T.StructField(c, T.LongType()) for c in ACTUAL_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in PREDICTED_COLUMNS]
    + [T.StructField("created_at", T.TimestampType())]
)
WAREHOUSE_COLUMNS = [f.name for f in PREDICTION_LOG.fields]

PREDICTION_REQUESTS = T.StructType(
    [T.StructField("request_id", T.LongType())]
    + WAREHOUSE_FEATURE_FIELDS
    + [
        T.StructField("travel_hour", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

JUNCTIONS = T.StructType(
    [
        T.StructField("junction_id", T.LongType()),
        T.StructField("junction_name", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("control_type", T.StringType()),
    ]
)

ROAD_EDGES = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("speed_limit_mph", T.IntegerType()),
    ]
)

JUNCTION_OBSERVATIONS = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("junction_id", T.LongType()),
        T.StructField("congestion", T.DoubleType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("progress", T.DoubleType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "traffic_counts": TRAFFIC_COUNTS,
    "stations": STATIONS,
    "reading_messages": BUS_RECORDS,
    "prediction_log": PREDICTION_LOG,
    "prediction_requests": PREDICTION_REQUESTS,
    "junctions": JUNCTIONS,
    "road_edges": ROAD_EDGES,
    "junction_observations": JUNCTION_OBSERVATIONS,
    "trips": TRIPS,
}
