"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from postpulse.__main__ import batch_jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(batch_jobs()) and "windowed_analytics" in listed
    assert all(fn.__doc__ for fn in batch_jobs().values())


def test_run_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "hourly")
    assert main(["run", "hashtag_counts", sf001, out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() == batch_jobs()["hashtag_counts"](spark, sf001).count()
