"""Jobs with Python tasks must work when workers cannot import the package from their path."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
from paceline.plans import archives, summaries
n = archives.archive_table_row_counts(spark, {base!r}).count()
m = summaries.weight_trend_smoothing(spark, {base!r}).count()
print("ROWS", n, m)
"""


def test_python_tasks_run_from_foreign_working_directory():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cwd = tempfile.mkdtemp(prefix="paceline-cwd-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo, base=base)], cwd=cwd,
                         env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    line = [x for x in out.stdout.splitlines() if x.startswith("ROWS")][0]
    n, m = map(int, line.split()[1:])
    assert n > 0 and m > 0
