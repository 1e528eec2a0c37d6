"""Queries over the raw hourly count file.

The shared cleaning recipe (:func:`clean_counts`) keeps the rows whose date
is a real ``yyyy-MM-dd`` date and whose 24 hourly counts all parse,
collapses the hours into six four-hour means, removes rows with a bucket
three or more population standard deviations from its mean, drops rows with
missing values, and shortens the two combined direction names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.buckets import bucket_for_hour
from roadflow.functions.calendar import calendar_features as add_calendar
from roadflow.operators import aggregates, cleaning, encoding, profiling
from roadflow.schema import BUCKETS, FEATURES, HOURLY_COLUMNS, TRAFFIC_COUNTS
from roadflow.session import input_root
from roadflow.sources.storage import files_version, table_exists, write_table
from roadflow.sources.tables import read_table, table_path

# The two combined-direction names of the count file and their short forms.
COMBINED_DIRECTION_NAMES = {
    "North-South or Northeast-Southwest combined (ATR stations only)": "Northeast-Southwest",
    "East-West or Southeast-Northwest combined (ATR stations only)": "Southeast-Northwest",
}
# Direction names after shortening, in compass order, for indicator columns.
DIRECTION_NAMES = ["North", "Northeast", "East", "Southeast", "South", "Southwest", "West", "Northwest",
                   "Northeast-Southwest", "Southeast-Northwest"]
# Road-class codes kept as their own category, and the rare ones folded together.
ROAD_CLASSES = ["1U", "3R", "3U", "1R", "2U", "4R", "5R", "4U"]
RARE_ROAD_CLASSES = ["5U", "6R", "7U", "7R"]
OTHER_ROAD_CLASS = "other_functional_classifications"
ROAD_CLASS_CATEGORIES = ROAD_CLASSES + [OTHER_ROAD_CLASS]

ID_COLUMNS = ["station_id", "date", "direction_of_travel", "lane_of_travel"]


def shorten_direction_names(df: DataFrame) -> DataFrame:
    """Replace the two combined direction names by their short forms (exact whole text)."""
    return encoding.recode_values(df, "direction_of_travel_name", COMBINED_DIRECTION_NAMES)


def fold_rare_road_classes(df: DataFrame, col: str = "functional_classification") -> DataFrame:
    """Fold the rare road-class codes into one 'other' category."""
    return encoding.merge_rare_categories(df, col, RARE_ROAD_CLASSES, OTHER_ROAD_CLASS)


@dataclass(frozen=True)
class CleanCounts:
    """Cleaned count rows and the bucket statistics their outlier filter used."""

    rows: DataFrame
    stats: cleaning.ZScoreStats


def clean_counts(raw: DataFrame, stats: cleaning.ZScoreStats | None = None) -> CleanCounts:
    """Parsed, bucketed, outlier-free, complete count rows with short direction names.

    Adds ``parsed_date``, the six buckets and ``total_traffic``; drops the
    hourly columns. The outlier statistics are fitted on every row with a
    valid date and parsable counts, repeats counting each time, unless
    fitted ``stats`` are given.
    """
    rows = cleaning.complete_bucket_rows(raw, require_date=True)
    stats = stats or cleaning.fit_zscore(rows)
    kept = cleaning.zscore_filter(rows, stats)
    kept = cleaning.drop_null_rows(kept, ignore=["restrictions"])
    return CleanCounts(shorten_direction_names(kept), stats)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_counts")


# Fitted outlier statistics per input, keyed by the input files' paths, sizes
# and modification times, so reports over unchanged files fit them once and a
# changed file is fitted again.
_FITTED: dict[tuple, cleaning.ZScoreStats] = {}


def counts_version(spark: SparkSession, tables_dir: str) -> str:
    """A short name for the present state of the count file, to keep what is derived from it apart."""
    return files_version(spark, table_path(tables_dir, "traffic_counts"))


def fitted_stats(spark: SparkSession, tables_dir: str, require_date: bool) -> cleaning.ZScoreStats:
    """Outlier statistics of the count rows of ``tables_dir`` (those with a valid date if asked)."""
    key = (require_date, counts_version(spark, tables_dir))
    if key not in _FITTED:
        _FITTED[key] = cleaning.fit_zscore(cleaning.complete_bucket_rows(_counts(spark, tables_dir), require_date))
    return _FITTED[key]


def _derived(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    """A table derived from the count file, written once per set of input files and read back."""
    path = input_root(spark, tables_dir, "derived", f"{name}-{counts_version(spark, tables_dir)}")
    if not table_exists(spark, path):
        write_table(build(), path)
    return spark.read.parquet(path)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned count rows, written once per input so reports read numbers instead of parsing text."""
    def build() -> DataFrame:
        raw = _counts(spark, tables_dir)
        return clean_counts(raw, fitted_stats(spark, tables_dir, require_date=True)).rows
    return _derived(spark, tables_dir, "clean_counts", build)


# ---------------------------------------------------------------- parsing

def parse_count_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count row with its date parsed, or null where the text is no real yyyy-MM-dd date."""
    raw = _counts(spark, tables_dir).select(*ID_COLUMNS)
    return cleaning.parse_dates(raw)


def truncate_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count row with its 24 hourly texts read as whole numbers (truncated toward zero)."""
    raw = _counts(spark, tables_dir).select(*ID_COLUMNS, *HOURLY_COLUMNS)
    return cleaning.truncate_counts(raw)


def _parsed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.complete_bucket_rows(_counts(spark, tables_dir).select(*ID_COLUMNS, *HOURLY_COLUMNS))


def bucket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose 24 counts all parse, as six bucket means and total_traffic (any date).

    Written once per input, like the cleaned rows, for reports that read them several times.
    """
    return _derived(spark, tables_dir, "bucket_rows", lambda: _parsed_buckets(spark, tables_dir))


def bucket_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six four-hour mean volumes and the daily total of every fully parsable count row."""
    return _parsed_buckets(spark, tables_dir)


def zscore_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bucket value more than three population standard deviations from its bucket mean."""
    return cleaning.zscore_flags(_parsed_buckets(spark, tables_dir), fitted_stats(spark, tables_dir, require_date=False), ID_COLUMNS)


def zscore_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket rows whose six values all lie within three standard deviations of their means."""
    return cleaning.zscore_filter(_parsed_buckets(spark, tables_dir), fitted_stats(spark, tables_dir, require_date=False))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, month, ISO weekday and yyyyMMdd key of every valid count date, with its row count."""
    dated = cleaning.parse_dates(_counts(spark, tables_dir).select("date"))
    per_day = dated.where(F.col("parsed_date").isNotNull()).groupBy(F.col("parsed_date").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"))
    return add_calendar(per_day, "date").select("date", "day", "month", "weekday", "date_key", "rows")


# ---------------------------------------------------------------- column checks

def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-file columns with their non-null counts; wholly null columns are marked for dropping."""
    return cleaning.non_null_counts(_counts(spark, tables_dir))


def drop_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-file columns holding one value throughout (features excepted), marked for dropping."""
    return cleaning.constant_columns(_counts(spark, tables_dir), keep=FEATURES)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and share of every count-file column."""
    return cleaning.null_fractions(_counts(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, positions and types of the count file, with its row count."""
    return profiling.table_profile(_counts(spark, tables_dir))


# ---------------------------------------------------------------- encodings

def code_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each road-class and direction code paired with the name most often found beside it."""
    return aggregates.code_name_lookup(_counts(spark, tables_dir), [
        ("functional_classification", "functional_classification_name"),
        ("direction_of_travel", "direction_of_travel_name"),
    ])


def one_hot_road_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 indicators of each count row's road class, the rare classes folded into 'other'."""
    raw = _counts(spark, tables_dir).select("station_id", "date", "functional_classification")
    folded = fold_rare_road_classes(raw.withColumn("__class", F.col("functional_classification")), "__class")
    out = encoding.one_hot(folded, "__class", ROAD_CLASS_CATEGORIES, prefix="functional_classification")
    return out.drop("__class")


# ---------------------------------------------------------------- volume summaries

def station_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each bucket per counting station beside the station's place, to compare sites.

    Counts are averaged before they meet the stations. A station listed at
    several places gives a row for each; without a complete record, none.
    """
    site = ["station_id", "latitude", "longitude", "station_location"]
    sites = cleaning.drop_null_rows(read_table(spark, tables_dir, "stations").select(site)).distinct()
    means = _clean(spark, tables_dir).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("count_rows"), *[F.avg(F.col(f"`{b}`")).alias(f"mean_{b}") for b in BUCKETS])
    return sites.join(means, "station_id")


def volume_by_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each bucket per direction name over the cleaned count rows."""
    return profiling.group_means(_clean(spark, tables_dir), ["direction_of_travel_name"], BUCKETS)


def volume_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each bucket per lane over the cleaned count rows."""
    return profiling.group_means(_clean(spark, tables_dir), ["lane_of_travel"], BUCKETS)


def volume_by_road_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each bucket per road-class name as stored (rare classes not folded)."""
    return profiling.group_means(_clean(spark, tables_dir), ["functional_classification_name"], BUCKETS)


def volume_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each bucket per day of week (Monday = 1)."""
    return profiling.group_means(_clean(spark, tables_dir), ["day_of_week"], BUCKETS)


def volume_by_urban_interstate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each bucket on urban interstates (class 1U) against all other classes."""
    rows = _clean(spark, tables_dir).withColumn(
        "urban_interstate", (F.col("functional_classification") == F.lit("1U")).cast("int"))
    return profiling.group_means(rows, ["urban_interstate"], BUCKETS)


def annual_average_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual average daily traffic per year and counted lane, whatever months and weekdays were counted most.

    Daily volumes are averaged for each month and weekday, then over the
    months of a weekday, then over the weekdays, each time without weights.
    """
    lane = ["year", "station_id", "direction_of_travel", "lane_of_travel"]
    day = F.col("parsed_date")
    # The six buckets are four-hour means, so a day's volume is four times their sum.
    rows = _clean(spark, tables_dir).select(F.year(day).alias("year"), *lane[1:], F.month(day).alias("month"), F.weekday(day).alias("weekday"),
                                            F.dayofmonth(day).alias("day"), (F.col("total_traffic") * 4).alias("volume"))
    # A month holds a weekday five times at most, so the set of its days is small.
    pairs = rows.groupBy(*lane, "month", "weekday").agg(F.avg("volume").alias("volume"), F.size(F.collect_set("day")).alias("days"))
    weekdays = pairs.groupBy(*lane, "weekday").agg(F.avg("volume").alias("volume"), F.sum("days").alias("days"))
    return weekdays.groupBy(*lane).agg(F.sum("days").alias("days"), F.avg("volume").alias("aadt"))


def volume_weekday_distribution(spark: SparkSession, tables_dir: str, width: float = 50.0) -> DataFrame:
    """Row counts per weekday and early-morning volume band of ``width`` vehicles per hour."""
    band = (F.floor(F.col("1_to_4") / F.lit(width)) * F.lit(width)).cast("double")
    return (_clean(spark, tables_dir).groupBy("day_of_week", band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("rows")))


def route_advice(spark: SparkSession, tables_dir: str, hour: int = 14) -> DataFrame:
    """Total volume of the travel hour's bucket for every lane and direction name, zeros where empty."""
    bucket = bucket_for_hour(hour)
    grid = aggregates.complete_grid_sum(_clean(spark, tables_dir), "lane_of_travel", "direction_of_travel_name",
                                        bucket)
    return grid.select("lane_of_travel", "direction_of_travel_name", F.lit(bucket).alias("bucket"), "total")


# ---------------------------------------------------------------- distributions

def count_distinct_lanes_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lanes and stations of the count file, and stations left after cleaning."""
    raw = _counts(spark, tables_dir).select("lane_of_travel", "station_id", F.lit(False).alias("clean"))
    clean = _clean(spark, tables_dir).select(F.lit(None).cast("int").alias("lane_of_travel"), "station_id",
                                             F.lit(True).alias("clean"))
    # One aggregation over both row sets, told apart by the flag.
    return raw.unionByName(clean).agg(
        F.count_distinct(F.when(~F.col("clean"), F.col("lane_of_travel"))).alias("lanes"),
        F.count_distinct(F.when(~F.col("clean"), F.col("station_id"))).alias("stations"),
        F.count_distinct(F.when(F.col("clean"), F.col("station_id"))).alias("clean_stations"),
    )


def describe_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each cleaned bucket."""
    return profiling.describe(_clean(spark, tables_dir), BUCKETS)


def bucket_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of each bucket before and after the outlier filter.

    Each parsed row yields its six values tagged 'before', and again tagged
    'after' when it passes the filter, so the file is parsed once per pass.
    """
    rows = bucket_rows(spark, tables_dir)
    stats = fitted_stats(spark, tables_dir, require_date=False)
    kept = F.lit(True)
    for b in BUCKETS:
        kept = kept & (cleaning.zscore(b, stats) < 3.0)
    cells = [F.struct(F.lit("before").alias("stage"), F.lit(b).alias("bucket"), F.col(f"`{b}`").alias("value"))
             for b in BUCKETS]
    cells += [F.when(kept, F.struct(F.lit("after").alias("stage"), F.lit(b).alias("bucket"),
                                    F.col(f"`{b}`").alias("value"))) for b in BUCKETS]
    long = rows.select(F.explode(F.array(*cells)).alias("c")).where(F.col("c").isNotNull()).select("c.*")
    return profiling.box_stats(long, ["stage", "bucket"])


def bucket_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed values at the quartiles of each bucket over all parsable rows, within one rank."""
    long = profiling.melt(bucket_rows(spark, tables_dir), [], BUCKETS, "bucket")
    return profiling.approx_quartiles(long, ["bucket"])


def direction_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histogram of the direction codes of the cleaned rows (Freedman-Diaconis bins)."""
    return profiling.histogram(_clean(spark, tables_dir), "direction_of_travel")


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of the cleaned rows' direction codes on a 200-point grid."""
    return profiling.kernel_density(_clean(spark, tables_dir), "direction_of_travel")


# ---------------------------------------------------------------- reference SQL
# The same results in plain SQL over a view named traffic_counts (and
# stations), used by the test suite as an independent statement of each query.

def _hour_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


_HOUR_ALIASES = [f"h{i}" for i in range(24)]
_BUCKET_SQL = ", ".join(
    f'CAST({" + ".join(_HOUR_ALIASES[4 * i:4 * i + 4])} AS DOUBLE) / 4 AS "{b}"' for i, b in enumerate(BUCKETS))
_TOTAL_SQL = " + ".join(f'"{b}"' for b in BUCKETS)


def _stats_sql(source: str) -> str:
    return "SELECT " + ", ".join(
        f'avg("{b}") AS m{i}, stddev_pop("{b}") AS s{i}' for i, b in enumerate(BUCKETS)) + f" FROM {source}"


def _z_sql(i: int, b: str, row: str = "r", stats: str = "s") -> str:
    return f'(CASE WHEN {stats}.s{i} = 0 THEN 0 ELSE abs({row}."{b}" - {stats}.m{i}) / {stats}.s{i} END)'


_ALL_Z_BELOW_3 = " AND ".join(f"{_z_sql(i, b)} < 3" for i, b in enumerate(BUCKETS))

# CTEs: bucket_rows (all 24 hours parse), bucket_stats, filtered_rows (z < 3
# over bucket_rows), clean_rows (valid date too, fitted on its own rows,
# complete, names shortened).
COUNT_ROWS_CTE = f"""
parsed_counts AS (
  SELECT station_id, date, direction_of_travel, lane_of_travel, direction_of_travel_name,
         functional_classification, functional_classification_name, day_of_data, day_of_week,
         month_of_data, fips_state_code, record_type, year_of_data,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS parsed_date,
         {", ".join(f"{_hour_sql(c)} AS h{i}" for i, c in enumerate(HOURLY_COLUMNS))}
  FROM traffic_counts),
bucket_base AS (
  SELECT * EXCLUDE ({", ".join(_HOUR_ALIASES)}), {_BUCKET_SQL}
  FROM parsed_counts WHERE {" AND ".join(f"{h} IS NOT NULL" for h in _HOUR_ALIASES)}),
bucket_rows AS (SELECT *, {_TOTAL_SQL} AS total_traffic FROM bucket_base),
bucket_stats AS ({_stats_sql("bucket_rows")}),
filtered_rows AS (SELECT r.* FROM bucket_rows r, bucket_stats s WHERE {_ALL_Z_BELOW_3}),
dated_rows AS (SELECT * FROM bucket_rows WHERE parsed_date IS NOT NULL),
dated_stats AS ({_stats_sql("dated_rows")}),
kept_rows AS (
  SELECT r.* FROM dated_rows r, dated_stats s
  WHERE {_ALL_Z_BELOW_3} AND r.direction_of_travel_name IS NOT NULL
    AND r.functional_classification IS NOT NULL AND r.functional_classification_name IS NOT NULL),
clean_rows AS (
  SELECT * REPLACE (CASE direction_of_travel_name
      {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in COMBINED_DIRECTION_NAMES.items())}
      ELSE direction_of_travel_name END AS direction_of_travel_name)
  FROM kept_rows)
"""

_BUCKET_COLS_SQL = ", ".join(f'"{b}"' for b in BUCKETS)
_MEANS_SQL = ", ".join(f'avg("{b}") AS "mean_{b}"' for b in BUCKETS)

PARSE_COUNT_DATES_SQL = """
SELECT station_id, date, direction_of_travel, lane_of_travel,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS parsed_date
FROM traffic_counts
"""

TRUNCATE_HOURLY_COUNTS_SQL = (
    "SELECT station_id, date, direction_of_travel, lane_of_travel, "
    + ", ".join(f"{_hour_sql(c)} AS {c}" for c in HOURLY_COLUMNS) + " FROM traffic_counts")

BUCKET_MEANS_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT station_id, date, direction_of_travel, lane_of_travel, {_BUCKET_COLS_SQL}, total_traffic FROM bucket_rows"""

ZSCORE_FILTER_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT station_id, date, direction_of_travel, lane_of_travel, {_BUCKET_COLS_SQL}, total_traffic FROM filtered_rows"""

ZSCORE_FLAGS_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"""  SELECT r.station_id, r.date, r.direction_of_travel, r.lane_of_travel, '{b}' AS bucket,
         r."{b}" AS value, {_z_sql(i, b)} AS z FROM bucket_rows r, bucket_stats s"""
    for i, b in enumerate(BUCKETS)) + "\n) WHERE z > 3"

CALENDAR_FEATURES_SQL = """
SELECT d AS date, CAST(day(d) AS INT) AS day, CAST(month(d) AS INT) AS month, CAST(isodow(d) AS INT) AS weekday,
       CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS date_key, count(*) AS rows
FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d FROM traffic_counts)
WHERE d IS NOT NULL GROUP BY d
"""

CODE_NAME_LOOKUP_SQL = """
WITH pairs AS (
  SELECT 'functional_classification' AS kind, functional_classification AS code,
         functional_classification_name AS name FROM traffic_counts
  UNION ALL
  SELECT 'direction_of_travel', CAST(direction_of_travel AS VARCHAR), direction_of_travel_name FROM traffic_counts),
counted AS (SELECT kind, code, name, count(*) AS n FROM pairs WHERE code IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind, code
                                       ORDER BY name IS NULL, n DESC, name COLLATE "C") AS rk FROM counted)
SELECT kind, code, name, n FROM ranked WHERE rk = 1
"""

ONE_HOT_ROAD_CLASS_SQL = "SELECT station_id, date, functional_classification, " + ", ".join(
    f"CAST(coalesce((CASE WHEN functional_classification IN ({', '.join(repr(r) for r in RARE_ROAD_CLASSES)}) "
    f"THEN '{OTHER_ROAD_CLASS}' ELSE functional_classification END) = '{c}', false) AS INT) "
    f"AS functional_classification_{c}" for c in ROAD_CLASS_CATEGORIES) + " FROM traffic_counts"

VOLUME_BY_DIRECTION_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT direction_of_travel_name, {_MEANS_SQL} FROM clean_rows GROUP BY direction_of_travel_name"""

ANNUAL_AVERAGE_DAILY_TRAFFIC_SQL = f"""WITH {COUNT_ROWS_CTE},
pairs AS (
  SELECT year(parsed_date) AS year, station_id, direction_of_travel, lane_of_travel, month(parsed_date) AS m,
         isodow(parsed_date) AS d, avg(4 * total_traffic) AS volume, count(DISTINCT parsed_date) AS days
  FROM clean_rows GROUP BY ALL),
weekdays AS (
  SELECT year, station_id, direction_of_travel, lane_of_travel, d, avg(volume) AS volume, sum(days) AS days
  FROM pairs GROUP BY ALL)
SELECT year, station_id, direction_of_travel, lane_of_travel, CAST(sum(days) AS BIGINT) AS days, avg(volume) AS aadt
FROM weekdays GROUP BY ALL"""

STATION_VOLUME_PROFILE_SQL = f"""WITH {COUNT_ROWS_CTE},
sites AS (SELECT DISTINCT station_id, latitude, longitude, station_location FROM stations
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_location IS NOT NULL),
means AS (SELECT station_id, count(*) AS count_rows, {_MEANS_SQL} FROM clean_rows GROUP BY station_id)
SELECT sites.*, means.* EXCLUDE (station_id) FROM sites JOIN means USING (station_id)"""

VOLUME_BY_LANE_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT lane_of_travel, {_MEANS_SQL} FROM clean_rows GROUP BY lane_of_travel"""

VOLUME_BY_ROAD_CLASS_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT functional_classification_name, {_MEANS_SQL} FROM clean_rows GROUP BY functional_classification_name"""

VOLUME_BY_WEEKDAY_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT day_of_week, {_MEANS_SQL} FROM clean_rows GROUP BY day_of_week"""

VOLUME_BY_URBAN_INTERSTATE_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT CAST(functional_classification = '1U' AS INT) AS urban_interstate, {_MEANS_SQL}
FROM clean_rows GROUP BY 1"""

VOLUME_WEEKDAY_DISTRIBUTION_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT day_of_week, CAST(floor("1_to_4" / 50) * 50 AS DOUBLE) AS band_start, count(*) AS rows
FROM clean_rows GROUP BY 1, 2"""

ROUTE_ADVICE_SQL = f"""WITH {COUNT_ROWS_CTE},
lanes AS (SELECT DISTINCT lane_of_travel FROM clean_rows),
names AS (SELECT DISTINCT direction_of_travel_name FROM clean_rows),
sums AS (SELECT lane_of_travel, direction_of_travel_name, sum("13_to_16") AS total FROM clean_rows GROUP BY 1, 2)
SELECT l.lane_of_travel, n.direction_of_travel_name, '13_to_16' AS bucket, CAST(coalesce(s.total, 0) AS DOUBLE) AS total
FROM lanes l CROSS JOIN names n
LEFT JOIN sums s ON s.lane_of_travel = l.lane_of_travel AND s.direction_of_travel_name = n.direction_of_travel_name"""

COUNT_DISTINCT_LANES_STATIONS_SQL = f"""WITH {COUNT_ROWS_CTE}
SELECT (SELECT count(DISTINCT lane_of_travel) FROM traffic_counts) AS lanes,
       (SELECT count(DISTINCT station_id) FROM traffic_counts) AS stations,
       (SELECT count(DISTINCT station_id) FROM clean_rows) AS clean_stations"""

DESCRIBE_BUCKETS_SQL = f"""WITH {COUNT_ROWS_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{b}' AS bucket, count("{b}") AS n, avg("{b}") AS mean, stddev_samp("{b}") AS std,
       CAST(min("{b}") AS DOUBLE) AS min, quantile_cont("{b}", 0.25) AS q1, quantile_cont("{b}", 0.5) AS median,
       quantile_cont("{b}", 0.75) AS q3, CAST(max("{b}") AS DOUBLE) AS max FROM clean_rows""" for b in BUCKETS)

_LONG_STAGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{stage}' AS stage, '{b}' AS bucket, "{b}" AS value FROM {src}"""
    for stage, src in (("before", "bucket_rows"), ("after", "filtered_rows")) for b in BUCKETS)

BUCKET_BOX_STATS_SQL = f"""WITH {COUNT_ROWS_CTE},
long AS ({_LONG_STAGES_SQL}),
q AS (SELECT stage, bucket, count(value) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1, 2)
SELECT q.stage, q.bucket, q.n, q.q1, q.median, q.q3,
       CAST(min(CASE WHEN l.value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.value END) AS DOUBLE) AS lower_whisker,
       CAST(max(CASE WHEN l.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.value END) AS DOUBLE) AS upper_whisker,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN long l USING (stage, bucket) GROUP BY ALL"""


def _histogram_sql(source: str, col: str) -> str:
    return f"""
vals AS (SELECT CAST({col} AS DOUBLE) AS x FROM {source} WHERE {col} IS NOT NULL),
st AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
              2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) * pow(count(*), -1.0 / 3) AS w FROM vals),
nb AS (SELECT *, CASE WHEN hi = lo OR w <= 0 THEN 1
                      ELSE CAST(least(greatest(ceil((hi - lo) / w), 1), 50) AS INT) END AS bins FROM st),
bw AS (SELECT *, (hi - lo) / bins AS width FROM nb),
binned AS (SELECT CASE WHEN bw.hi = bw.lo THEN 1
                       ELSE CAST(least(floor((v.x - bw.lo) / bw.width) + 1, bw.bins) AS INT) END AS bin, count(*) AS c
           FROM vals v, bw GROUP BY 1),
grid AS (SELECT CAST(g AS INT) AS bin FROM bw, generate_series(1, bw.bins) AS t(g))
SELECT g.bin, bw.lo + (g.bin - 1) * bw.width AS lower, bw.lo + g.bin * bw.width AS upper,
       coalesce(b.c, 0) AS count,
       CASE WHEN bw.hi = bw.lo THEN 1.0 ELSE coalesce(b.c, 0) / (bw.n * bw.width) END AS density
FROM grid g CROSS JOIN bw LEFT JOIN binned b ON b.bin = g.bin"""


DIRECTION_HISTOGRAM_SQL = f"WITH {COUNT_ROWS_CTE}, " + _histogram_sql("clean_rows", "direction_of_travel")

KERNEL_DENSITY_SQL = f"""WITH {COUNT_ROWS_CTE},
vals AS (SELECT CAST(direction_of_travel AS DOUBLE) AS x FROM clean_rows),
st AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM vals),
grid AS (SELECT CAST(k + 1 AS INT) AS point,
                CASE WHEN k = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + k * (((hi + 3 * h) - (lo - 3 * h)) / 199) END AS gx
         FROM st, generate_series(0, 199) AS t(k))
SELECT g.point, g.gx AS x, sum(exp(-pow((g.gx - v.x) / st.h, 2) / 2)) / (st.n * st.h * sqrt(2 * pi())) AS density
FROM grid g CROSS JOIN vals v CROSS JOIN st GROUP BY g.point, g.gx, st.n, st.h"""

_COUNT_COLUMN_LIST = ["functional_classification", "functional_classification_name", "fips_state_code",
                      "direction_of_travel", "direction_of_travel_name"]
_STATION_COLUMN_LIST = ["calibration_of_weighing_system", "calibration_of_weighing_system_name",
                        "algorithm_of_vehicle_classification", "algorithm_of_vehicle_classification_name"]

VALUE_COUNTS_SQL = f"""WITH {COUNT_ROWS_CTE},
kept_stations AS (SELECT * FROM stations
                  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_location IS NOT NULL),
long AS (
""" + "\nUNION ALL\n".join(
    [f"  SELECT 'traffic_counts' AS \"table\", '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM clean_rows"
     for c in _COUNT_COLUMN_LIST]
    + [f"  SELECT 'stations', '{c}', CAST({c} AS VARCHAR) FROM kept_stations" for c in _STATION_COLUMN_LIST]
) + """)
SELECT "table", "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL"""


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of five cleaned count columns and four columns of complete station records."""
    stations = read_table(spark, tables_dir, "stations")
    complete = cleaning.drop_null_rows(stations, subset=["latitude", "longitude", "station_location"])
    return profiling.value_counts(_clean(spark, tables_dir), _COUNT_COLUMN_LIST, "traffic_counts").unionByName(
        profiling.value_counts(complete, _STATION_COLUMN_LIST, "stations"))

_COUNT_FIELDS = [(f.name, f.dataType.simpleString()) for f in TRAFFIC_COUNTS.fields]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS nulls, "
    f"CAST(count(*) - count({c}) AS DOUBLE) / count(*) AS fraction FROM traffic_counts" for c, _ in _COUNT_FIELDS)

DROP_EMPTY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, count({c}) AS non_null, count({c}) > 0 AS kept "
    f"FROM traffic_counts" for i, (c, _) in enumerate(_COUNT_FIELDS))

DROP_CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS distinct_values, count(*) - count({c}) AS nulls, "
    + ("true" if c in FEATURES else f"NOT (count(DISTINCT {c}) = 1 AND count(*) - count({c}) = 0)")
    + " AS kept FROM traffic_counts" for c, _ in _COUNT_FIELDS)

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, "
    f"CASE typeof(any_value({c})) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' "
    f"WHEN 'BIGINT' THEN 'bigint' ELSE typeof(any_value({c})) END AS type, count(*) AS rows FROM traffic_counts"
    for i, (c, _) in enumerate(_COUNT_FIELDS))
