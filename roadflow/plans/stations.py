"""Queries over the station metadata.

Station records are cleaned and encoded into a numeric feature table: the
lane-count column is renamed, columns more than 60 % null are dropped, as are
records without coordinates or location; rare codes are folded, long names
recoded, categories one-hot encoded, two-valued columns turned into flags and
high-cardinality columns replaced by their frequencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators import cleaning, encoding
from roadflow.schema import STATIONS
from roadflow.sources.tables import read_table

KEY_COLUMNS = ["station_id", "direction_of_travel", "lane_of_travel"]
LOCATION_COLUMNS = ["latitude", "longitude", "station_location"]
MAX_NULL_FRACTION = 0.6

# Whole-value recodes of station category names (long or spaced name -> short name).
DIRECTION_NAME_RECODES = {
    "North-South or Northeast-Southwest combined (ATR stations only)": "Northeast-Southwest",
    "East-West or Southeast-Northwest combined (ATR stations only)": "Southeast-Northwest",
}
LANE_NAME_RECODES = {
    "Outside (rightmost) lane": "Outside_rightmost_lane",
    "Data with lanes combined": "Data_with_lanes_combined",
    "Other lanes": "Other_lanes",
}
COUNTING_METHOD_RECODES = {
    "Permanent automatic traffic recorder (ATR)": "TVC_Automatic",
    "Portable traffic recording device": "TVC_Portable",
    "Human observation (manual)": "TVC_Manual",
}
ALGORITHM_RECODES = {"0": "A_0"}
RECODES = {
    "direction_of_travel_name": DIRECTION_NAME_RECODES,
    "lane_of_travel_name": LANE_NAME_RECODES,
    "method_of_traffic_volume_counting_name": COUNTING_METHOD_RECODES,
    "algorithm_of_vehicle_classification": ALGORITHM_RECODES,
}

# Low-frequency station codes folded into one 'other' value per column.
RARE_CODES = {
    "functional_classification": (["5U", "6R", "7U", "7R"], "other_functional_classifications"),
    "functional_classification_name": (
        ["Urban: Collector", "Rural: Minor Collector", "Urban: Local System", "Rural: Local System"],
        "other_functional_classification_name"),
    "calibration_of_weighing_system": (["D", "P", "B", "2", "S"], "other_calibration_of_weighing_system"),
    "algorithm_of_vehicle_classification": (["Z", "M", "N", "H", "C", "A", "1", "E"],
                                            "other_algorithm_of_vehicle_classification"),
}

# Two-valued station columns: (value encoded 1, value encoded 0). The sample
# type maps N to 1 on purpose.
BINARY_FLAGS = {
    "sample_type_for_traffic_volume_name": ("Station used for Traffic Volume Trends",
                                            "Station not used for Traffic Volume Trends"),
    "sample_type_for_vehicle_classification_name": (
        "Station used for Heavy Vehicle Travel Information System",
        "Station not used for Heavy Vehicle Travel Information System"),
    "method_of_data_retrieval_name": ("Automated (telemetry)", "Not automated (manual)"),
    "hpms_sample_type": ("N", "Y"),
    "national_highway_system": ("Y", "N"),
}

FREQUENCY_COLUMNS = ["year_station_established", "year_station_discontinued", "station_id",
                     "previous_station_id", "posted_signed_route_number"]

ONE_HOT_COLUMNS = ["calibration_of_weighing_system", "algorithm_of_vehicle_classification",
                   "direction_of_travel_name", "lane_of_travel_name", "functional_classification",
                   "method_of_traffic_volume_counting_name"]


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null share of every station column; columns above 60 % null are marked for dropping."""
    out = cleaning.null_fractions(_stations(spark, tables_dir), MAX_NULL_FRACTION)
    return out.select("column", F.col("fraction").alias("null_fraction"), "kept")


def drop_null_station_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station records that have latitude, longitude and location, all columns as stored."""
    return cleaning.drop_null_rows(_stations(spark, tables_dir), subset=LOCATION_COLUMNS)


def recode_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station category names replaced by their short forms, value by value."""
    df = _stations(spark, tables_dir)
    return df.select(*KEY_COLUMNS, *[encoding.recode_column(F.col(c), m).alias(c) for c, m in RECODES.items()])


def fold_rare_station_codes(df: DataFrame) -> DataFrame:
    """Fold the listed rare codes of four columns, then recode algorithm '0' as 'A_0'."""
    for col, (rare, label) in RARE_CODES.items():
        df = encoding.merge_rare_categories(df, col, rare, label)
    return encoding.recode_values(df, "algorithm_of_vehicle_classification", ALGORITHM_RECODES)


def merge_rare_station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station codes with the listed low-frequency values folded into one 'other' value per column."""
    folded = fold_rare_station_codes(_stations(spark, tables_dir))
    return folded.select(*KEY_COLUMNS, *RARE_CODES)


def encode_station_flags(df: DataFrame) -> DataFrame:
    """Turn the five two-valued columns into 1/0 flags (null for anything else)."""
    for col, (one, zero) in BINARY_FLAGS.items():
        df = encoding.binary_encode(df, col, one, zero)
    return df


def binary_encode_station_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five two-valued station columns as 1/0 flags."""
    return encode_station_flags(_stations(spark, tables_dir)).select(*KEY_COLUMNS, *BINARY_FLAGS)


def frequency_encode_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each value of five high-cardinality station columns occurs."""
    df = _stations(spark, tables_dir).select(*dict.fromkeys(KEY_COLUMNS + FREQUENCY_COLUMNS))
    out = encoding.frequency_encode(df, FREQUENCY_COLUMNS)
    return out.select(*KEY_COLUMNS, *[f"{c}_freq" for c in FREQUENCY_COLUMNS])


def prepare_stations(raw: DataFrame, max_null: float = MAX_NULL_FRACTION) -> DataFrame:
    """Clean and encode station records into a numeric feature table.

    Steps, in order: rename the lane count; drop columns more than
    ``max_null`` null; drop records without coordinates or location; fold
    rare codes; recode names; one-hot encode six category columns (their
    observed values); binary-encode five
    flags; frequency-encode five columns; drop all columns that are still text.
    """
    df = raw.withColumnsRenamed({"number_of_lanes_in_direction_indicated": "lane_count"})
    df = cleaning.drop_columns_not_kept(df, cleaning.null_fractions(df, max_null))
    df = cleaning.drop_null_rows(df, subset=[c for c in LOCATION_COLUMNS if c in df.columns])
    df = fold_rare_station_codes(df)
    for col, mapping in RECODES.items():
        if col in df.columns:
            df = encoding.recode_values(df, col, mapping)
    for col in ONE_HOT_COLUMNS:
        if col in df.columns:
            df = encoding.one_hot(df, col, encoding.observed_categories(df, col), drop_source=True)
    df = encode_station_flags(df)
    freq_cols = [c for c in FREQUENCY_COLUMNS if c in df.columns]
    df = encoding.frequency_encode(df, freq_cols)
    # What is still text has been encoded or only describes; the year is that of the delivery, not of a station.
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.drop(*texts, *[c for c in freq_cols if c != "station_id"], "year_of_data")


def prepare_station_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric station feature table."""
    return prepare_stations(_stations(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_STATION_COLUMNS = [f.name for f in STATIONS.fields]

DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) - count({c}) AS DOUBLE) / count(*) AS null_fraction, "
    f"CAST(count(*) - count({c}) AS DOUBLE) / count(*) <= {MAX_NULL_FRACTION} AS kept FROM stations"
    for c in _STATION_COLUMNS)

DROP_NULL_STATION_ROWS_SQL = """
SELECT * FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_location IS NOT NULL
"""


def _case_sql(col: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {whens} ELSE {col} END"


RECODE_STATION_NAMES_SQL = ("SELECT station_id, direction_of_travel, lane_of_travel, "
                            + ", ".join(f"{_case_sql(c, m)} AS {c}" for c, m in RECODES.items())
                            + " FROM stations")


def _rare_sql(col: str) -> str:
    rare, label = RARE_CODES[col]
    values = ", ".join("'" + v + "'" for v in rare)
    expr = f"CASE WHEN {col} IN ({values}) THEN '{label}' ELSE {col} END"
    if col == "algorithm_of_vehicle_classification":
        expr = f"CASE WHEN ({expr}) = '0' THEN 'A_0' ELSE ({expr}) END"
    return expr


MERGE_RARE_STATION_CODES_SQL = ("SELECT station_id, direction_of_travel, lane_of_travel, "
                                + ", ".join(f"{_rare_sql(c)} AS {c}" for c in RARE_CODES) + " FROM stations")

BINARY_ENCODE_STATION_FLAGS_SQL = "SELECT station_id, direction_of_travel, lane_of_travel, " + ", ".join(
    f"CAST(CASE WHEN {c} = '{one}' THEN 1 WHEN {c} = '{zero}' THEN 0 END AS INT) AS {c}"
    for c, (one, zero) in BINARY_FLAGS.items()) + " FROM stations"

FREQUENCY_ENCODE_STATIONS_SQL = "SELECT s.station_id, s.direction_of_travel, s.lane_of_travel, " + ", ".join(
    f"CASE WHEN s.{c} IS NULL THEN NULL ELSE (SELECT count(*) FROM stations t WHERE t.{c} = s.{c}) END AS {c}_freq"
    for c in FREQUENCY_COLUMNS) + " FROM stations s"
