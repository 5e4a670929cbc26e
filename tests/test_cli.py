"""The command-line runner writes a job's result and refuses an existing folder."""

import os

import pytest

from aerograph.cli import available_jobs, main


def test_cli_writes_result(spark, data_root, scratch_dir):
    target = os.path.join(scratch_dir, "top")
    assert main(["top_hubs", f"{data_root}/sf0.001", "--write", target]) == 0
    rows = spark.read.parquet(target).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    with pytest.raises(Exception):
        main(["top_hubs", f"{data_root}/sf0.001", "--write", target])


def test_cli_lists_jobs():
    names = available_jobs()
    assert "routes_to_hub" in names and "airport_graph_report" in names
