"""The command line runs a job in its own process and writes the result."""

import os
import subprocess
import sys
import tempfile

from quarry.plans import visit_jobs
from tests.helpers import assert_same_rows, data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_job_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    subprocess.run([sys.executable, "-m", "quarry.plans", "top_countries", "--data",
                    data_dir("sf0.001"), "--output", out, "--master", "local[2]"],
                   cwd=REPO, check=True, timeout=600, capture_output=True)
    written = spark.read.parquet(out).collect()
    assert_same_rows(written, visit_jobs.top_countries(spark, data_dir("sf0.001")).collect())


def test_stream_job_resumes_from_its_root(spark):
    logs = tempfile.mkdtemp(prefix="cli-logs-")
    root = os.path.join(tempfile.mkdtemp(prefix="cli-stream-"), "root")
    line = "1.2.3.4,u,2011-01-01,0.1,A,{},en,w,1\n"

    def run(out):
        subprocess.run([sys.executable, "-m", "quarry.plans", "country_counts_stream",
                        "--visit-logs", logs, "--stream-root", root, "--output", out,
                        "--master", "local[2]"], cwd=REPO, check=True, timeout=600,
                       capture_output=True)
        return sorted(map(tuple, spark.read.parquet(out).collect()))

    with open(os.path.join(logs, "part-00000"), "w") as fh:
        fh.write(line.format("USA") * 2 + line.format("DEU"))
    assert run(os.path.join(root + "-out", "1")) == [("DEU", 1), ("USA", 2)]
    with open(os.path.join(logs, "part-00001"), "w") as fh:
        fh.write(line.format("USA") + "junk\n")
    assert run(os.path.join(root + "-out", "2")) == [("DEU", 1), ("USA", 3)]
