"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from ridelake import __main__ as cli
from tests.conftest import data_dir


def test_every_job_is_listed_with_a_description():
    lines = cli.describe().splitlines()
    assert len(lines) == len(cli.available()) > 70
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_to_parquet(spark, lake_root, tmp_path):
    out = str(tmp_path / "kpis")
    cli.main(["ingest_kpis", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1
