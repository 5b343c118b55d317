"""Resumable runner for the three export jobs, which share one output directory.

Each completed job writes ``manifest/<job>.json`` with its parameters and outputs. A restart skips
jobs that completed with the same parameters and reruns the others from the beginning.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acopio.batch.layout import read_layout
from acopio.catalog.pages import HOME_MARKET
from acopio.plans.batch_export import export_batches
from acopio.plans.catalog_export import export_catalogs
from acopio.plans.sales_export import export_reports
from acopio.sources import filesystem
from acopio.sources.outputs import Output, archive_output
from acopio.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobInputs:
    """Job inputs: a directory of Parquet tables, the batch files, and the market to export.

    ``layout`` optionally overrides the layout table with a CSV or Parquet export of the workbook.
    """

    data_dir: str
    batch_files: str
    country: str = HOME_MARKET
    genres: Sequence[str] = ()
    layout: str | None = None


class JobsFailed(RuntimeError):
    """Raised at the end of a run if any job failed; ``errors`` maps job names to exceptions."""

    def __init__(self, errors: dict[str, Exception]):
        super().__init__(
            "; ".join(f"{job} failed: {error}" for job, error in errors.items())
        )
        self.errors = errors


def _run_catalog_job(
    spark: SparkSession, inputs: JobInputs, folder: str
) -> list[Output]:
    responses_path = table_path(inputs.data_dir, "search_pages")
    return export_catalogs(spark, responses_path, folder, inputs.country, inputs.genres)


def _run_batch_job(spark: SparkSession, inputs: JobInputs, folder: str) -> list[Output]:
    layout = read_layout(
        spark, inputs.layout or table_path(inputs.data_dir, "layout_rows")
    )
    return [export_batches(spark, inputs.batch_files, layout, folder)]


def _run_sales_job(spark: SparkSession, inputs: JobInputs, folder: str) -> list[Output]:
    return export_reports(spark, inputs.data_dir, folder)


JOBS: dict[str, Callable[[SparkSession, JobInputs, str], list[Output]]] = {
    "catalog_export": _run_catalog_job,
    "batch_to_csv": _run_batch_job,
    "sales_report_export": _run_sales_job,
}
_JOB_PARAMETERS = {
    "catalog_export": ("data_dir", "country", "genres"),
    "batch_to_csv": ("data_dir", "batch_files", "layout"),
    "sales_report_export": ("data_dir",),
}


def run_jobs(
    spark: SparkSession,
    inputs: JobInputs,
    output_dir: str,
    job: str = "all",
    force: bool = False,
) -> list[str]:
    """Run one or all of ``JOBS`` into ``<output_dir>/<job>`` and return the names of those run.

    ``force`` reruns jobs that already completed, for when new data arrives at the same paths.
    A failing job does not stop the others: ``JobsFailed`` is raised after the last one.
    """
    if job != "all" and job not in JOBS:
        raise ValueError(f"unknown job {job!r}; choose one of: all, {', '.join(JOBS)}")
    job_names = list(JOBS) if job == "all" else [job]
    if force:
        for name in job_names:
            archive_output(spark, f"{output_dir}/manifest", f"{name}.json")
    completed_jobs, errors = [], {}
    for name in job_names:
        parameters = json.dumps(
            {key: getattr(inputs, key) for key in _JOB_PARAMETERS[name]}
        )
        if _read_last_run_parameters(spark, output_dir, name) == parameters:
            log.info("%s has already finished", name)
            continue
        archive_output(spark, f"{output_dir}/manifest", f"{name}.json")
        try:
            outputs = JOBS[name](spark, inputs, f"{output_dir}/{name}")
        except Exception as error:
            log.error("%s failed: %s", name, error)
            errors[name] = error
        else:
            _write_job_manifest(spark, output_dir, name, parameters, outputs)
            completed_jobs.append(name)
    if errors:
        raise JobsFailed(errors) from next(iter(errors.values()))
    return completed_jobs


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per output of each completed job."""
    schema = "job string, outputs array<struct<output_name: string, row_count: long, path: string>>"
    jobs = spark.read.schema(schema).json(f"{output_dir}/manifest")
    return jobs.select("job", F.inline("outputs"))


def _manifest_path(output_dir: str, job: str) -> str:
    return f"{output_dir}/manifest/{job}.json"


def _read_last_run_parameters(
    spark: SparkSession, output_dir: str, job: str
) -> str | None:
    """Return the parameters of the job's last completed run as JSON, or ``None`` if unrecorded."""
    path = _manifest_path(output_dir, job)
    if not filesystem.exists(spark, path):
        return None
    return json.dumps(json.loads(filesystem.read_text(spark, path))["parameters"])


def _write_job_manifest(
    spark: SparkSession,
    output_dir: str,
    job: str,
    parameters: str,
    outputs: list[Output],
) -> None:
    entries = [
        {"output_name": name, "row_count": n, "path": path} for name, path, n in outputs
    ]
    manifest = {"job": job, "parameters": json.loads(parameters), "outputs": entries}
    filesystem.write_text(spark, _manifest_path(output_dir, job), json.dumps(manifest))
