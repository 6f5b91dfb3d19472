"""A session started without a checkpoint folder still runs jobs that write intermediate tables."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

from tests.conftest import data_root

_SCRIPT = textwrap.dedent("""
    import sys
    from pyspark.sql import SparkSession
    from sensorwatch.plans import sequences
    from sensorwatch.session import checkpoint_root

    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    assert spark.conf.get("spark.checkpoint.dir", None) is None
    first, second = checkpoint_root(spark), checkpoint_root(spark)
    assert first == second, (first, second)
    assert spark.sparkContext.getCheckpointDir() is not None
    n = sequences.anomaly_streaks(spark, sys.argv[1]).count()
    print("streaks", n)
    spark.stop()
""")


def test_jobs_run_when_checkpoint_folder_is_unset():
    tables = os.path.join(data_root(), "sf0.001")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # An empty configuration folder, so no installed defaults name a checkpoint folder.
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="sensorwatch-conf-"),
               PYTHONPATH=os.pathsep.join(p for p in (repo, os.environ.get("PYTHONPATH")) if p))
    done = subprocess.run([sys.executable, "-c", _SCRIPT, tables], env=env, capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert "streaks" in done.stdout
