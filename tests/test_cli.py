"""The command-line runner lists every job and runs one."""

import tempfile

from revcycle.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "payer_performance" in listed and "quality_report" in listed
    assert listed == sorted(available_jobs())


def test_runs_a_job_to_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/rollup"
    assert main(["denial_reason_rollup", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
