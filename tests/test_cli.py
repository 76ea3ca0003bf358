"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

from plotscout.cli import get_jobs, main


def test_help_does_not_require_spark_session():
    command = [sys.executable, "-m", "plotscout", "site-scores", "--help"]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert "--zone-radius" in process.stdout and "--output" in process.stdout


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in get_jobs().values())


def test_options_are_passed_to_job(spark, town, tmp_path):
    main(
        [
            "best-sites",
            town,
            "--count",
            "2",
            "--population-weight",
            "0",
            "--save",
            str(tmp_path / "best"),
        ],
        spark,
    )
    saved_df = spark.read.parquet(str(tmp_path / "best")).select(
        "place", "gid", "score"
    )
    assert sorted(saved_df.collect()) == [(1, 5, 2000), (2, 10, 2000)]
