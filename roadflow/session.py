"""Spark session settings and the shared work folder.

Jobs that write intermediate tables, models or streaming checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``. On a cluster
that folder must be shared storage; only a local session without the setting
gets a private folder of its own.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

from roadflow import __version__

# Settings every roadflow job relies on: adaptive execution re-plans joins
# from runtime sizes (a small side becomes a broadcast only once its real size
# is known) and splits skewed shuffle partitions; all times are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "roadflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, models and checkpoints, the same in every session of a cluster.

    It is the folder that ``spark.checkpoint.dir`` names, so streams resume and
    stored tables are found again in a later session. Without the setting, the
    checkpoint directory set on the context counts, and a local session that has
    none gets a fresh private folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running roadflow jobs")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="roadflow-"))
    # Spark itself keeps a new subfolder for each application there.
    return (configured or sc.getCheckpointDir()).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`work_root`."""
    return "/".join([work_root(spark), *parts])


def input_tag(path: str) -> str:
    """A short stable tag for an input folder, to keep its derived tables apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


@functools.cache
def code_version() -> str:
    """The library's version and a digest of its code, so that no changed code reads what older code has derived."""
    digest = hashlib.sha1()
    for path in sorted(Path(__file__).parent.rglob("*.py")):
        digest.update(path.read_bytes())
    return f"{__version__}-{digest.hexdigest()[:12]}"


def input_root(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for what this state of the library derives from one input folder."""
    return work_path(spark, f"roadflow-{code_version()}", input_tag(tables_dir), *parts)
