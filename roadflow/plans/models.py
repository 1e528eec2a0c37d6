"""Model training, batch scoring, what-if requests and the warehouse load.

Jobs (``run_*``) take their input and output locations as arguments and can
run on their own. The query functions of ``(spark, tables_dir)`` run the
jobs they depend on once per input folder, keeping the results under the
session's shared work folder, and read the results back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.buckets import hour_to_bucket as bucket_of_hour
from roadflow.functions.calendar import utc_date
from roadflow.operators import cleaning, encoding, forests, profiling
from roadflow.operators.numbering import numbered
from roadflow.plans import counts
from roadflow.plans.messages import JSON_TOPIC, RECORD_KEY, decode_json_records, distinct_records, ok_readings
from roadflow.schema import BUCKETS, BUS_RECORDS, FEATURES, HOURLY_COLUMNS, TARGETS, TRAFFIC_COUNTS, WAREHOUSE_COLUMNS
from roadflow.session import input_root
from roadflow.sources.model_store import load_model_set, save_model, save_model_set
from roadflow.sources.storage import read_partitions, table_exists, write_table
from roadflow.sources.tables import read_table, table_path

# Model inputs: the six features with the station entering as its row count.
VOLUME_FEATURES = ["day_of_data", "day_of_week", "lane_of_travel", "direction_of_travel", "month_of_data",
                   "station_id_freq"]
CLASS_INDICATORS = [encoding.indicator_name("functional_classification", c) for c in counts.ROAD_CLASS_CATEGORIES]
DIRECTION_INDICATORS = [encoding.indicator_name("direction_of_travel_name", d) for d in counts.DIRECTION_NAMES]

TRAINING_TABLE = T.StructType(
    [T.StructField("row_key", T.LongType()), T.StructField("station_id", T.LongType()),
     T.StructField("station_id_freq", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in
       ["day_of_data", "day_of_week", "month_of_data", "lane_of_travel", "direction_of_travel"]]
    + [T.StructField(t, T.DoubleType()) for t in TARGETS]
    + [T.StructField(c, T.IntegerType()) for c in CLASS_INDICATORS + DIRECTION_INDICATORS]
)
TRAINING_COLUMNS = [f.name for f in TRAINING_TABLE.fields]
LANE_FEATURES = [c for c in TRAINING_COLUMNS if c not in ("row_key", "station_id", "total_traffic", "lane_of_travel")]

VOLUME_SEED, LANE_SEED = 42, 0
FOREST_TREES, VOLUME_DEPTH, LANE_DEPTH, SHALLOW_DEPTH = 10, 5, 12, 3
TEST_FRACTION = 0.2
ALGORITHM = "random_forest_regressor"
KEPT = "kept"

# Request form bounds, in the order violations are reported.
REQUEST_RULES = [("day_of_data", 1, 31), ("day_of_week", 1, 7), ("month_of_data", 1, 12), ("lane_of_travel", 1, 9),
                 ("direction_of_travel", 1, 9), ("station_id", 1, None)]


# ---------------------------------------------------------------- training table job

def classify_count_rows(raw: DataFrame, stats: cleaning.ZScoreStats) -> DataFrame:
    """Every count row with its buckets and a ``reason``: 'kept' or why it is rejected.

    Reasons, first failing check first: unusable_date, unparsable_count,
    outlier, missing_value. Rejected rows keep their hourly texts as read.
    """
    texts = {f"text_{c}": F.col(c) for c in HOURLY_COLUMNS}
    rows = cleaning.bucket_means(cleaning.parse_counts(raw.withColumns(texts)))
    z_ok = F.lit(True)
    for b in BUCKETS:
        z_ok = z_ok & F.coalesce(cleaning.zscore(b, stats) < 3.0, F.lit(False))
    complete = cleaning.all_present([c for c in TRAFFIC_COUNTS.fieldNames()
                                     if c not in HOURLY_COLUMNS and c != "restrictions"])
    reason = (F.when(F.col("parsed_date").isNull(), F.lit("unusable_date"))
              .when(~cleaning.all_present(BUCKETS), F.lit("unparsable_count"))
              .when(~z_ok, F.lit("outlier"))
              .when(~complete, F.lit("missing_value"))
              .otherwise(F.lit(KEPT)))
    rows = rows.withColumn("reason", reason)
    return rows.withColumns({name: F.when(F.col("reason") != KEPT, F.col(name)) for name in texts})


def training_rows(kept: DataFrame, frequencies: DataFrame) -> DataFrame:
    """The training table from the kept count rows and their station frequencies."""
    rows = counts.shorten_direction_names(kept)
    rows = encoding.frequency_encode(rows, ["station_id"], frequencies={"station_id": frequencies})
    rows = counts.fold_rare_road_classes(rows.withColumn("__class", F.col("functional_classification")), "__class")
    rows = encoding.one_hot(rows, "__class", counts.ROAD_CLASS_CATEGORIES, prefix="functional_classification")
    rows = encoding.one_hot(rows, "direction_of_travel_name", counts.DIRECTION_NAMES)
    return rows.select(*TRAINING_COLUMNS)


FILE_ROWS = 1 << 40  # more than one file holds


def with_row_keys(raw: DataFrame, files_path: str) -> DataFrame:
    """Rows of Parquet files with a unique ``row_key``: the number of their file and their place in it.

    Files are numbered by their full path and listed at ``files_path``. Neither
    number changes with the way files are packed into partitions.
    """
    spark = raw.sparkSession
    files = raw.select(F.col("_metadata.file_path").alias("file")).distinct()
    write_table(numbered(files, [F.col("file")], "file_number"), files_path)
    # Read back, so that the planner knows how small the list is.
    files = spark.read.parquet(files_path)
    placed = raw.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("__index"))
    return placed.join(files, "file").withColumn("row_key", F.col("file_number") * FILE_ROWS + F.col("__index")).drop("file", "file_number", "__index")


def run_build_training_table(spark: SparkSession, counts_path: str, out_dir: str) -> None:
    """Job: raw count file -> training table, quarantine, bucket statistics and station frequencies.

    Writes, replacing earlier output: ``count_rows`` (every row with its
    reason), ``quarantine`` (the rejected rows, partitioned by reason),
    ``count_files``, ``bucket_stats``, ``station_frequencies`` and
    ``training_table``. The raw file is read with its declared schema.
    """
    raw = spark.read.schema(TRAFFIC_COUNTS).parquet(counts_path)
    stats = cleaning.fit_zscore(cleaning.complete_bucket_rows(raw, require_date=True))
    write_table(spark.createDataFrame(stats.as_rows(), "bucket string, mean double, std double"),
                f"{out_dir}/bucket_stats")
    write_table(classify_count_rows(with_row_keys(raw, f"{out_dir}/count_files"), stats), f"{out_dir}/count_rows")
    rows = spark.read.parquet(f"{out_dir}/count_rows")
    # Spark sorts the rows of a task before it writes them by partition. Only rejected rows
    # are, dealt out in parts of bounded size, so that the memory for it doesn't grow with the file.
    write_table(rows.where(F.col("reason") != KEPT).hint("rebalance", "reason"), f"{out_dir}/quarantine", ["reason"])
    kept = rows.where(F.col("reason") == KEPT)
    # The frequency table is written before it is joined back, so the planner
    # sees its real size and broadcasts it when small instead of shuffling
    # every kept row to meet it.
    write_table(encoding.value_frequencies(kept, "station_id"), f"{out_dir}/station_frequencies")
    freq = spark.read.parquet(f"{out_dir}/station_frequencies")
    write_table(training_rows(kept, freq), f"{out_dir}/training_table")


def read_training_table(spark: SparkSession, training_dir: str) -> DataFrame:
    """The written training table, read with its declared schema."""
    return spark.read.schema(TRAINING_TABLE).parquet(f"{training_dir}/training_table")


def trained_root(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for what depends on the count file; a changed file gets a new one, so nothing stale is read."""
    return input_root(spark, tables_dir, f"counts-{counts.counts_version(spark, tables_dir)}", *parts)


def ensure_training_table(spark: SparkSession, tables_dir: str) -> str:
    """Build the training table of ``tables_dir`` once per state of its count file; return its folder."""
    out = trained_root(spark, tables_dir, "training")
    if not table_exists(spark, f"{out}/training_table"):
        run_build_training_table(spark, table_path(tables_dir, "traffic_counts"), out)
    return out


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model training table built from the raw count file."""
    return read_training_table(spark, ensure_training_table(spark, tables_dir))


def count_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the count file per outcome of cleaning: kept, or the first reason for rejecting them."""
    raw = read_table(spark, tables_dir, "traffic_counts")
    return classify_count_rows(raw, counts.fitted_stats(spark, tables_dir, require_date=True)).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training or held-out side of every training row, 80/20 from a hash of its key."""
    table = build_training_table(spark, tables_dir)
    return table.select("row_key", forests.split_side(F.col("row_key"), TEST_FRACTION, VOLUME_SEED).alias("split"))


# ---------------------------------------------------------------- model jobs

def _split(table: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int, int]:
    sided = table.withColumn("__side", forests.split_side(F.col("row_key"), TEST_FRACTION, seed))
    sizes = {r[0]: r[1] for r in sided.groupBy("__side").count().collect()}
    train = forests.dealt_out(sided.where(F.col("__side") == "train").drop("__side"), sizes.get("train", 0), ["row_key"])
    test = sided.where(F.col("__side") == "test").drop("__side")
    return train, test, sizes.get("train", 0), sizes.get("test", 0)


def run_train_volume_models(spark: SparkSession, training_dir: str, model_dir: str) -> DataFrame:
    """Job: fit, evaluate and save the seven volume forests; returns and saves their metrics.

    Saves ``traffic_model_<target>`` (assembler and forest), the feature
    order, the station frequencies and ``volume_metrics``, overwriting.
    """
    table = read_training_table(spark, training_dir)
    train, test, n_train, n_test = _split(table, VOLUME_SEED)
    assembler, fitted = forests.fit_forests(train, VOLUME_FEATURES, TARGETS, FOREST_TREES, VOLUME_DEPTH, VOLUME_SEED)
    scorer = forests.combined_scorer(assembler, [f.model for f in fitted])
    metrics = forests.regression_metrics(forests.score(test, scorer), TARGETS).collect()
    seconds = {f.target: f.train_seconds for f in fitted}
    save_model_set({f.target: PipelineModel(stages=[assembler, f.model]) for f in fitted}, model_dir)
    write_table(spark.createDataFrame(list(enumerate(VOLUME_FEATURES)), "position int, feature string"),
                f"{model_dir}/feature_order")
    write_table(spark.read.parquet(f"{training_dir}/station_frequencies"), f"{model_dir}/station_frequencies")
    rows = [(m["target"], n_train, n_test, m["mse"], m["r2"], seconds[m["target"]]) for m in metrics]
    result = spark.createDataFrame(
        rows, "target string, train_rows bigint, test_rows bigint, mse double, r2 double, train_seconds double")
    write_table(result, f"{model_dir}/volume_metrics")
    return spark.read.parquet(f"{model_dir}/volume_metrics")


def run_train_lane_model(spark: SparkSession, training_dir: str, model_dir: str, max_depth: int = LANE_DEPTH,
                         name: str = "lane_forest") -> DataFrame:
    """Job: regress lane of travel on the other training columns; save the model and its metrics."""
    table = read_training_table(spark, training_dir)
    train, test, n_train, n_test = _split(table, LANE_SEED)
    assembler, fitted = forests.fit_forests(train, LANE_FEATURES, ["lane_of_travel"], FOREST_TREES, max_depth,
                                            LANE_SEED, feature_subset="all")
    scorer = forests.combined_scorer(assembler, [fitted[0].model])
    save_model(scorer, f"{model_dir}/{name}")
    m = forests.regression_metrics(forests.score(test, scorer), ["lane_of_travel"]).first()
    result = spark.createDataFrame([(name, n_train, n_test, m["mse"], m["r2"], fitted[0].train_seconds)],
                                   "model string, train_rows bigint, test_rows bigint, mse double, r2 double, "
                                   "train_seconds double")
    write_table(result, f"{model_dir}/{name}_metrics")
    return spark.read.parquet(f"{model_dir}/{name}_metrics")


def ensure_volume_models(spark: SparkSession, tables_dir: str) -> str:
    """Train the volume models of ``tables_dir`` once per state of its count file; return the model folder."""
    model_dir = trained_root(spark, tables_dir, "models")
    if not table_exists(spark, f"{model_dir}/volume_metrics"):
        run_train_volume_models(spark, ensure_training_table(spark, tables_dir), model_dir)
    return model_dir


def _lane_metrics(spark: SparkSession, tables_dir: str, depth: int, name: str) -> DataFrame:
    model_dir = trained_root(spark, tables_dir, "models")
    if not table_exists(spark, f"{model_dir}/{name}_metrics"):
        run_train_lane_model(spark, ensure_training_table(spark, tables_dir), model_dir, depth, name)
    return spark.read.parquet(f"{model_dir}/{name}_metrics")


def train_volume_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out fit and training time of the seven volume forests."""
    return spark.read.parquet(f"{ensure_volume_models(spark, tables_dir)}/volume_metrics")


def train_lane_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out fit of the lane regressor (depth 12)."""
    return _lane_metrics(spark, tables_dir, LANE_DEPTH, "lane_forest")


def train_shallow_lane_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out fit of the lane regressor at depth three, for inspection."""
    return _lane_metrics(spark, tables_dir, SHALLOW_DEPTH, "lane_forest_depth3")


def model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trained model: algorithm, held-out mse and r2, training seconds."""
    volume = train_volume_models(spark, tables_dir).select(
        F.concat(F.lit("traffic_model_"), F.col("target")).alias("model"), "mse", "r2", "train_seconds")
    lane = train_lane_model(spark, tables_dir).select("model", "mse", "r2", "train_seconds")
    return volume.unionByName(lane).select("model", F.lit(ALGORITHM).alias("algorithm"), "mse", "r2",
                                           "train_seconds")


# ---------------------------------------------------------------- scoring

# Loaded scorers per application and model folder, keyed by the files of the
# folder's metrics table, which training writes last: a retrained folder is
# loaded again.
_LOADED: dict[tuple, tuple[PipelineModel, DataFrame]] = {}


def load_volume_scorer(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, DataFrame]:
    """(one pipeline applying all seven forests, station frequencies) from a model folder."""
    listing = (spark.read.format("binaryFile").load(f"{model_dir}/volume_metrics")
               .select("path", "modificationTime").collect())
    key = (spark.sparkContext.applicationId, model_dir, tuple(sorted((r[0], r[1]) for r in listing)))
    if key not in _LOADED:
        models = load_model_set(model_dir, TARGETS)
        scorer = forests.combined_scorer(models[TARGETS[0]].stages[0], [models[t].stages[-1] for t in TARGETS])
        _LOADED[key] = (scorer, spark.read.parquet(f"{model_dir}/station_frequencies"))
    return _LOADED[key]


def score_readings(df: DataFrame, scorer: PipelineModel, frequencies: DataFrame) -> DataFrame:
    """Add the seven predictions to rows holding the six features (raw station id).

    The station enters as its training row count, looked up from the saved
    frequencies; stations unseen in training count 0.
    """
    withfreq = encoding.frequency_encode(df, ["station_id"], frequencies={"station_id": frequencies}, missing=0)
    return forests.score(withfreq, scorer).drop("station_id_freq")


def score_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven volume predictions for every training row, from the saved models, in one pass."""
    scorer, _ = load_volume_scorer(spark, ensure_volume_models(spark, tables_dir))
    table = build_training_table(spark, tables_dir).select("row_key", *VOLUME_FEATURES)
    return forests.score(table, scorer).select("row_key", *[f"predicted_{t}" for t in TARGETS])


def request_violations(requests: DataFrame) -> DataFrame:
    """Requests with the names of the form bounds they break (nulls break their rule), in rule order."""
    broken = []
    for col, low, high in REQUEST_RULES:
        ok = F.col(col) >= low if high is None else F.col(col).between(low, high)
        broken.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(col)))
    return requests.withColumn("violations", F.array_compact(F.array(*broken)))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every what-if request that breaks a form bound, with all the rules it breaks."""
    checked = request_violations(read_table(spark, tables_dir, "prediction_requests"))
    return checked.where(F.size("violations") > 0).select("request_id", "violations")


def hour_to_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's travel hour mapped to its four-hour bucket."""
    requests = read_table(spark, tables_dir, "prediction_requests")
    return requests.select("request_id", "travel_hour", bucket_of_hour(F.col("travel_hour")).alias("bucket"))


def what_if_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six bucket predictions for every valid what-if request."""
    scorer, freq = load_volume_scorer(spark, ensure_volume_models(spark, tables_dir))
    valid = request_violations(read_table(spark, tables_dir, "prediction_requests")).where(F.size("violations") == 0)
    scored = score_readings(valid.select("request_id", *FEATURES), scorer, freq)
    return scored.select("request_id", *[f"predicted_{b}" for b in BUCKETS])


# ---------------------------------------------------------------- training-table summaries

def station_frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histogram of the training rows' station frequencies."""
    return profiling.histogram(build_training_table(spark, tables_dir), "station_id_freq")


def station_frequency_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean frequency-encoded station per lane of travel."""
    return profiling.group_means(build_training_table(spark, tables_dir), ["lane_of_travel"], ["station_id_freq"])


def road_class_share_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each road class among the training rows of each lane."""
    table = build_training_table(spark, tables_dir)
    return table.groupBy("lane_of_travel").agg(*[
        F.avg(F.col(ind)).alias(f"share_{c}") for ind, c in zip(CLASS_INDICATORS, counts.ROAD_CLASS_CATEGORIES)])


# ---------------------------------------------------------------- warehouse load

WAREHOUSE_LOAD_COLUMNS = RECORD_KEY + WAREHOUSE_COLUMNS
NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a partition value


def warehouse_rows(records: DataFrame, scorer: PipelineModel, frequencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored warehouse rows, rejects) from bus records of the JSON topic.

    Rejects carry topic, partition, offset and the decode status as reason.
    """
    decoded = decode_json_records(records)
    rejects = decoded.where(F.col("status") != "ok").select(*RECORD_KEY, F.col("status").alias("reason"))
    ok = ok_readings(decoded).select(*RECORD_KEY, F.col("timestamp").alias("created_at"), *FEATURES,
                                     *[F.col(b).alias(f"traffic_{b}") for b in BUCKETS])
    scored = score_readings(ok, scorer, frequencies)
    return scored.select(*WAREHOUSE_LOAD_COLUMNS), rejects


def merge_into_warehouse(spark: SparkSession, rows: DataFrame, warehouse_path: str) -> None:
    """Insert rows whose (topic, partition, offset) is not yet stored; stored keys are left unchanged.

    The warehouse is partitioned by the UTC date of ``created_at``, and a
    stored copy of an incoming record has the same date and an offset between
    smallest and largest incoming ones. So only the incoming dates' folders
    are listed, and within them only row groups whose offsets overlap that
    range are read. Each date gets few files, however many tasks scored its
    rows. The incoming rows are kept (memory, then disk) while the range is
    gathered and they are written.
    """
    rows = rows.dropDuplicates(RECORD_KEY).withColumn("created_date", utc_date(F.col("created_at")))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        date = F.coalesce(F.col("created_date").cast("string"), F.lit(NO_DATE))
        incoming = rows.agg(F.collect_set(date).alias("dates"), F.min("offset").alias("first"), F.max("offset").alias("last")).first()
        if not incoming["dates"]:
            return
        keys = T.StructType([rows.schema[c] for c in RECORD_KEY])
        stored = read_partitions(spark, warehouse_path, "created_date", incoming["dates"], keys)
        new = rows
        if stored is not None:
            stored = stored.where(F.col("offset").between(incoming["first"], incoming["last"]))
            new = rows.join(stored.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        new.hint("rebalance", "created_date").write.mode("append").partitionBy("created_date").parquet(warehouse_path)
    finally:
        rows.unpersist()


def read_warehouse(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """The loaded warehouse in its column order (without the partition column)."""
    return spark.read.parquet(warehouse_path).select(*WAREHOUSE_LOAD_COLUMNS)


def run_merge_readings(spark: SparkSession, records_path: str, model_dir: str, warehouse_path: str,
                       quarantine_path: str) -> None:
    """Job: decode JSON reading records, score them and merge them into the warehouse; quarantine rejects."""
    records = spark.read.schema(BUS_RECORDS).parquet(records_path)
    records = distinct_records(records.where(F.col("topic") == JSON_TOPIC))
    scorer, freq = load_volume_scorer(spark, model_dir)
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, rejects = warehouse_rows(records, scorer, freq)
        rejects.write.mode("overwrite").parquet(quarantine_path)
        merge_into_warehouse(spark, rows, warehouse_path)
    finally:
        records.unpersist()


def merge_readings_into_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse after merging every JSON reading record, keyed by message position."""
    model_dir = ensure_volume_models(spark, tables_dir)
    root = trained_root(spark, tables_dir, "batch_load")
    run_merge_readings(spark, table_path(tables_dir, "reading_messages"), model_dir, f"{root}/warehouse",
                       f"{root}/quarantine")
    return read_warehouse(spark, f"{root}/warehouse")


# ---------------------------------------------------------------- reference SQL

_Z_FAILS = " OR ".join(
    f"coalesce(NOT ({counts._z_sql(i, b)} < 3), true)" for i, b in enumerate(BUCKETS))

COUNT_FILE_REJECTS_SQL = f"""WITH {counts.COUNT_ROWS_CTE},
all_rows AS (
  SELECT p.*, """ + ", ".join(
    f'CAST({" + ".join(f"h{4 * i + k}" for k in range(4))} AS DOUBLE) / 4 AS "{b}"' for i, b in enumerate(BUCKETS)) + \
    f""" FROM parsed_counts p),
classified AS (
  SELECT CASE WHEN r.parsed_date IS NULL THEN 'unusable_date'
              WHEN """ + " OR ".join(f'r."{b}" IS NULL' for b in BUCKETS) + f""" THEN 'unparsable_count'
              WHEN {_Z_FAILS} THEN 'outlier'
              WHEN r.direction_of_travel_name IS NULL OR r.functional_classification IS NULL
                   OR r.functional_classification_name IS NULL THEN 'missing_value'
              ELSE 'kept' END AS reason
  FROM all_rows r, dated_stats s)
SELECT reason, count(*) AS rows FROM classified GROUP BY reason"""
