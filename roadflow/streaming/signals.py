"""Keep junction congestion, band and signal timing current from a stream of observations.

The state is one row per junction: its current observation (latest
observed_at, ties to the larger obs_id), reduced with ``max_by`` in update
mode, so a late arrival with an older time changes nothing and the state
never grows beyond the number of junctions. Each micro-batch folds the
changed junctions into a stored snapshot of all junctions and refreshes the
network summary from it.

Snapshots alternate between two slots; every row carries the batch that
wrote it, and readers take the newest complete slot. A batch replayed after
a failure rewrites its own slot from the other one, which it never touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.operators import network as net
from roadflow.sources.storage import table_exists

SNAPSHOT_COLUMNS = ["junction_id", "congestion", "observed_at", "obs_id", "band", "signal_seconds"]


def junction_state(observations: DataFrame) -> DataFrame:
    """Streaming aggregate: each junction's current observation with band and timing."""
    return net.with_signal_plan(net.current_observations(observations))


def read_latest_slot(spark: SparkSession, root: str) -> DataFrame | None:
    """Rows of the newest slot under ``root`` (without slot columns), or None when nothing is stored."""
    if not table_exists(spark, root):
        return None
    stored = spark.read.parquet(root)
    newest = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == newest).drop("batch_id", "slot")


def _write_slot(df: DataFrame, root: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .parquet(f"{root}/slot={batch_id % 2}"))


def fold_changes(previous: DataFrame | None, changed: DataFrame) -> DataFrame:
    """The snapshot after replacing the changed junctions' rows.

    ``changed`` is used once, since every use of it runs the stream's state stage.
    """
    changed = changed.select(*SNAPSHOT_COLUMNS)
    if previous is None:
        return changed
    both = previous.select(*SNAPSHOT_COLUMNS, F.lit(False).alias("new")).unionByName(changed.withColumn("new", F.lit(True)))
    current = F.max_by(F.struct(*SNAPSHOT_COLUMNS), "new").alias("current")
    return both.groupBy("junction_id").agg(current).select("current.*")


def start_signal_control(observations: DataFrame, junctions: DataFrame, snapshot_path: str, summary_path: str,
                         checkpoint: str, trigger: dict | None = None,
                         name: str = "signal_control") -> StreamingQuery:
    """Start the update-mode query that keeps the junction snapshot and network summary current."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = read_latest_slot_before(spark, snapshot_path, batch_id)
        _write_slot(fold_changes(previous, changed), snapshot_path, batch_id)
        snapshot = spark.read.parquet(f"{snapshot_path}/slot={batch_id % 2}")
        summary = net.network_summary(net.junction_status(junctions, snapshot))
        _write_slot(summary, summary_path, batch_id)

    writer = (junction_state(observations).writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(handle))
    return writer.trigger(**(trigger or {"processingTime": "3 seconds"})).start()


def read_latest_slot_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The snapshot written by the batch before ``batch_id``, from the slot that batch does not overwrite."""
    other = f"{root}/slot={(batch_id - 1) % 2}"
    if batch_id == 0 or not table_exists(spark, other):
        return None
    stored = spark.read.parquet(other).where(F.col("batch_id") < batch_id)
    newest = stored.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return stored.where(F.col("batch_id") == newest).drop("batch_id")
