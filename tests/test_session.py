"""The shared work folder comes from the session's checkpoint directory."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

from roadflow.session import input_tag, work_path, work_root


def test_work_root_is_the_configured_folder(spark):
    root = work_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    assert root == (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert work_path(spark, "a", "b") == f"{root}/a/b"


def test_input_tags_are_stable_and_distinct():
    assert input_tag("/data/x") == input_tag("/data/x/")
    assert input_tag("/data/x") != input_tag("/data/y")


SIGNALS_IN_A_SESSION_OF_ITS_OWN = """
import sys
from roadflow.plans import streams
from roadflow.session import build_session
spark = build_session(master="local[2]", conf={"spark.checkpoint.dir": sys.argv[1], "spark.sql.shuffle.partitions": "2"})
print(streams.stream_signal_control(spark, sys.argv[2]).count())
"""
