"""The shared work folder: read from the session, created only for local runs."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
from textlake.session import work_root, fresh_folder
first = work_root(spark)
assert spark.sparkContext.getCheckpointDir().startswith(first)
assert work_root(spark) == first
assert fresh_folder(spark, "x").startswith(first)
print("OK", first)
spark.stop()
"""


def test_work_root_without_a_configured_folder():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    empty_conf = tempfile.mkdtemp(prefix="textlake-conf-")
    env = dict(os.environ, SPARK_CONF_DIR=empty_conf)
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo)], env=env, capture_output=True, text=True, timeout=300
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "OK" in done.stdout


def test_work_root_uses_the_configured_folder(spark):
    from textlake.session import work_root

    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir")
