"""The command-line runner writes a job's result and builds the marts."""

from __future__ import annotations

import os
import tempfile

from mention_signals import run
from mention_signals.plans import core
from tests.compare import assert_same_rows, spark_rows


def test_runner_lists_and_runs_jobs(spark, sf_small, capsys):
    assert run.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "build_marts" in listed and "lag_days" in listed and "spike_event_study" in listed
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "lag")
    assert run.main(["lag_days", "--base", sf_small, "--out", out]) == 0
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(core.lag_days(spark, sf_small)))


def test_runner_builds_marts(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "marts")
    assert run.main(["build_marts", "--base", sf_small, "--out", out]) == 0
    assert sorted(os.listdir(out)) == ["anomaly_detection", "lag_analysis", "ticker_scorecard"]
