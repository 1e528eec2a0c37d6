"""An hourly congestion history per junction that late observations correct.

Every micro-batch files its observations under the hour in which they were
made, then works out the touched hours anew from all that is filed there. So
an hour's row depends on its observations alone, not on when or how often they
arrived. A batch replayed after a failure rewrites its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EXACT = "decimal(38,18)"  # sums of such numbers don't depend on the order of adding
OBSERVATIONS = f"obs_id long, junction_id long, congestion {EXACT}, hour_start timestamp, hour string, batch long"
HISTORY = "junction_id long, hour_start timestamp, observations long, mean_congestion double, max_congestion double, hour string"


def hourly(observations: DataFrame) -> DataFrame:
    """Number, mean and maximum of the distinct observations of each junction and hour."""
    distinct = observations.dropDuplicates(["hour", "obs_id"])
    count = F.count(F.lit(1))
    return distinct.groupBy("junction_id", "hour_start", "hour").agg(
        count.alias("observations"), (F.sum("congestion").cast("double") / count).alias("mean_congestion"), F.max("congestion").cast("double").alias("max_congestion")
    ).select("junction_id", "hour_start", "observations", "mean_congestion", "max_congestion", "hour")


def file_observations(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one batch of observations and renew the history of the hours it touches."""
    spark = batch.sparkSession
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("observed_at") / 3600) * 3600)
    congestion = F.when(~F.isnan("congestion"), F.col("congestion")).try_cast(EXACT)
    rows = batch.select("obs_id", "junction_id", congestion.alias("congestion"), hour.alias("hour_start"))
    # Hours are named by their number, which no session time zone changes.
    rows = rows.where("congestion IS NOT NULL AND hour_start IS NOT NULL").withColumns(
        {"hour": F.concat(F.lit("h"), F.floor(F.unix_seconds("hour_start") / 3600).cast("string")), "batch": F.lit(batch_id).cast("long")})
    replace = {"partitionOverwriteMode": "dynamic"}
    rows.dropDuplicates(["obs_id"]).write.mode("overwrite").options(**replace).partitionBy("hour", "batch").parquet(f"{root}/observations")
    stored = spark.read.schema(OBSERVATIONS).parquet(f"{root}/observations")
    touched = [r["hour"] for r in stored.where(F.col("batch") == batch_id).select("hour").distinct().collect()]
    if touched:
        hourly(stored.where(F.col("hour").isin(touched))).write.mode("overwrite").options(**replace).partitionBy("hour").parquet(f"{root}/history")


def start_congestion_history(observations: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, name: str = "congestion_history") -> StreamingQuery:
    """Start the query that keeps the history under ``root`` current; by default it looks for observations every minute."""
    writer = observations.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, batch_id: file_observations(batch, batch_id, root)).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row for each junction and hour with an observation."""
    return spark.read.schema(HISTORY).parquet(f"{root}/history").drop("hour")
