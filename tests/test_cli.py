"""The command-line runner lists the queries and writes a job's result."""

import os

import pytest

from tiffin.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(f"{name}:" in out for name in job_names())


def test_run_writes_result(spark, sf001, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["platform_kpis", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_settings_reach_the_query(spark, sf001, scratch):
    out = os.path.join(scratch, "page")
    assert main(["page_items", sf001, out, "--set", "offset=0", "--set", "limit=3"]) == 0
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(SystemExit):
        main(["page_items", sf001, out, "--set", "mood=Any"])
