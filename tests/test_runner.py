"""Test running the three jobs together through the Python API and the CLI."""

from __future__ import annotations

from dataclasses import replace

import pytest

from acopio.cli import main
from acopio.plans.runner import JobInputs, JobsFailed, read_manifest, run_jobs
from acopio.sources.store import Snapshot
from acopio.streaming.sales import CUSTOMER_SPEND
from tests.support import collect_sorted_rows, write_rows


@pytest.fixture
def inputs(data_dirs, tmp_path) -> JobInputs:
    (tmp_path / "batch.txt").write_bytes(b"HD\nDT1\nDT1\nTR\n")
    return JobInputs(data_dirs["awkward"], str(tmp_path / "batch.txt"))


def test_restart_reruns_only_failed_job(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(JobsFailed, match="batch_to_csv failed") as exc_info:
        run_jobs(
            spark,
            replace(inputs, batch_files=str(tmp_path / "absent")),
            str(output_dir),
        )
    assert list(exc_info.value.errors) == ["batch_to_csv"]
    exported_files = sorted(output_dir.glob("*_export/**/*.csv"))

    assert run_jobs(spark, inputs, str(output_dir)) == ["batch_to_csv"]
    assert run_jobs(spark, inputs, str(output_dir)) == []
    assert sorted(output_dir.glob("*_export/**/*.csv")) == exported_files
    row_counts = dict(
        collect_sorted_rows(
            read_manifest(spark, str(output_dir)).select("output_name", "row_count")
        )
    )
    assert (len(row_counts), row_counts["transacciones"], row_counts["rock"]) == (
        9,
        2,
        10,
    )


def test_each_market_runs_once_and_writes_separate_output(spark, inputs, tmp_path):
    namibia_inputs = replace(inputs, country="NA")
    for job_inputs, should_run in (
        (inputs, True),
        (namibia_inputs, True),
        (namibia_inputs, False),
    ):
        assert (
            bool(run_jobs(spark, job_inputs, str(tmp_path), "catalog_export"))
            == should_run
        )
    for market in ("CO", "NA"):
        (part_file,) = tmp_path.glob(f"catalog_export/{market}/pop/*.csv")
        assert part_file.read_text("utf-8").endswith(f",pop,{market}\n")


def test_unknown_job_raises_value_error(spark, inputs, tmp_path):
    with pytest.raises(ValueError, match="choose one of"):
        run_jobs(spark, inputs, str(tmp_path), "everything")


@pytest.fixture
def cli(configure):
    """Return the CLI entry point and restore the session time zone after the test."""
    configure({"spark.sql.session.timeZone": "UTC"})
    return main


def test_cli_runs_jobs_and_queries(spark, cli, inputs, tmp_path, capsys):
    path_args = ["--data", inputs.data_dir, "--output", str(tmp_path)]
    assert (
        cli(["run", "catalog_export", *path_args, "--country", "NA", "--genre", "pop"])
        == 0
    )
    assert capsys.readouterr().out.split()[:3] == ["catalog_export", "pop", "2"]
    assert cli(["run", "catalog_export", *path_args, "--genre", "rock", "--again"]) == 0
    assert capsys.readouterr().out.split()[:3] == ["catalog_export", "rock", "10"]

    assert cli(["run", "batch_to_csv", *path_args]) == 1
    assert "batch_to_csv failed" in capsys.readouterr().err

    assert cli(["query", "sales_top_products", *path_args]) == 0
    assert spark.read.parquet(str(tmp_path / "sales_top_products")).count() == 5
    assert cli(["list"]) == 0
    assert "sales_city_ranking" in capsys.readouterr().out


def test_cli_exports_markets_and_converts_single_files(cli, inputs, tmp_path, capsys):
    path_args = ["--data", inputs.data_dir, "--output", str(tmp_path / "out")]
    assert cli(["markets", *path_args, "--country", "NA", "--genre", "pop"]) == 0
    assert capsys.readouterr().out.split()[:2] == ["market=NA/catalog=pop", "2"]
    assert cli(["convert", *path_args, "--batch-files", inputs.batch_files]) == 0
    assert capsys.readouterr().out.split()[:2] == ["written", "2"]


def test_cli_runs_stream_and_reports_missing_tables(spark, cli, inputs, tmp_path):
    write_rows(tmp_path / "landing" / "first", "ventas", [(1, 1, 1, None, 2)])
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--store",
        str(tmp_path / "store"),
    ]
    assert cli(["watch", "customer_spend", "--data", str(tmp_path), *path_args]) == 1
    assert cli(["watch", "customer_spend", "--data", inputs.data_dir, *path_args]) == 0
    spend = Snapshot(spark, str(tmp_path / "store")).read(CUSTOMER_SPEND)
    assert collect_sorted_rows(spend) == [(1, "Mostrador", "Pasto", 1, 2, 2000)]
