"""The command line runs a job with run parameters and rejects unknown jobs."""

from __future__ import annotations

from datetime import date

import pytest

from tallyline import cli


def test_lists_every_job():
    names = cli.job_names()
    assert "daily_recon_run" in names and "stream_daily_tracker" in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_for_another_day(spark, out_dir, sf001):
    rows = cli.main(["daily_tracker", "--tables", sf001, "--day", "2024-01-14",
                     "--output", out_dir], spark=spark)
    assert [r.day for r in rows] == [date(2024, 1, 14)]


def test_unknown_job(spark, sf001):
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--tables", sf001], spark=spark)
