"""The command-line entry point runs a named job and writes its result."""

from __future__ import annotations

import os

from emberlog.__main__ import main
from emberlog.session import run_dir


def test_cli_writes_the_job_result(spark, sf001):
    out = os.path.join(run_dir(spark, "test-cli"), "top")
    main(["reports.top_error_messages", sf001, out])
    got = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert 0 < len(got) <= 20
