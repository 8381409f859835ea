"""Task-side Python reaches the executors without the package on their path."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-")).getOrCreate())
from cuadra.plans import cards, quality
print("rows", cards.card_running_balance(spark, {folder!r}).count(), quality.person_name_clean(spark, {folder!r}).count())
"""


def test_runs_from_another_directory(sf0001):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo, folder=sf0001)],
        cwd=tempfile.mkdtemp(prefix="cuadra-elsewhere-"), env=env, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows " in out.stdout
