"""The command line: run the end-to-end jobs, a query or a stream on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from acopio.batch import queries as batch_queries
from acopio.batch.layout import read_layout
from acopio.catalog import queries as catalog_queries
from acopio.catalog.pages import DEFAULT_GENRES, HOME_MARKET
from acopio.plans.batch_export import export_each_batch
from acopio.plans.market_exports import export_markets
from acopio.plans.runner import JOBS, JobInputs, JobsFailed, read_manifest, run_jobs
from acopio.sales import queries as sales_queries
from acopio.sales.loading import load_star_schema, profile_star_schema
from acopio.session import build_session
from acopio.sources.delimited import write_csv
from acopio.sources.outputs import replacing
from acopio.sources.scratch import scratch_scope
from acopio.sources.tables import table_path
from acopio.streaming.jobs import STREAMS, start_stream


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the three ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (sales_queries, batch_queries, catalog_queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list(_: argparse.Namespace) -> None:
    queries = discover_queries().items()
    print(
        "\n".join(f"{name:32}{inspect.getdoc(function)}" for name, function in queries)
    )


def _query(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    with scratch_scope(spark):
        result = discover_queries()[options.name](spark, options.data)
        if options.output is None:
            result.show(truncate=60)
            return
        with replacing(spark, options.output, options.name) as staging_path:
            if options.format == "csv":
                write_csv(result, staging_path)
            else:
                result.write.parquet(staging_path)
    print(f"wrote {options.output}/{options.name}")


def _run(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    batch_files = options.batch_files or f"{options.data}/batches"
    inputs = JobInputs(
        options.data, batch_files, options.country, options.genre, options.layout
    )
    run_jobs(spark, inputs, options.output, options.job, options.again)
    for row in (
        read_manifest(spark, options.output).orderBy("job", "output_name").collect()
    ):
        print(f"{row.job:22}{row.output_name:28}{row.row_count:>12,}  {row.path}")


def _markets(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    responses_path = table_path(options.data, "search_pages")
    genres = None if options.all_genres else options.genre or DEFAULT_GENRES
    exports = export_markets(
        spark, responses_path, options.output, options.country, genres
    )
    for row in exports.orderBy("folder").toLocalIterator():
        print(f"{row.folder:60}{row.tracks:>6}  run {row.run_id}")


def _convert(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    layout = read_layout(
        spark, options.layout or table_path(options.data, "layout_rows")
    )
    report = export_each_batch(
        spark, options.batch_files, layout, options.output, traceable=not options.plain
    )
    for row in report.orderBy("path").toLocalIterator():
        print(f"{row.status:8}{row.rows_written:>12,}  {row.path}")


def _watch(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    directories = (options.landing, options.data, options.store)
    start_stream(spark, options.name, *directories, options.interval).awaitTermination()


def _load(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    load_star_schema(spark, options.csv, options.data, escaped=not options.multiline)
    profile_star_schema(spark, options.data).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="acopio", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the queries").set_defaults(action=_list)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not give one"
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command(
        "run", _run, "run the end-to-end jobs, skipping those that have finished"
    )
    run.add_argument("job", nargs="?", default="all", choices=["all", *JOBS])
    run.add_argument(
        "--output", required=True, help="folder for the outputs and their manifest"
    )
    run.add_argument(
        "--batch-files", help="file, glob or folder; by default <data>/batches"
    )
    run.add_argument(
        "--layout", help="the workbook as CSV; by default the table layout_rows"
    )
    run.add_argument("--country", default=HOME_MARKET, help="market of the catalog")
    run.add_argument("--genre", action="append", default=[], help="may be repeated")
    run.add_argument(
        "--again", action="store_true", help="redo jobs that have finished"
    )

    markets = add_command(
        "markets", _markets, "export the changed catalogs of many markets"
    )
    markets.add_argument(
        "--output", required=True, help="folder for catalogs and manifest"
    )
    markets.add_argument(
        "--country", action="append", help="may be repeated; by default all"
    )
    markets.add_argument(
        "--genre", action="append", help="may be repeated; by default the usual"
    )
    markets.add_argument(
        "--all-genres", action="store_true", help="every genre that has tracks"
    )

    convert = add_command(
        "convert", _convert, "write each batch file as a CSV of its own, in order"
    )
    convert.add_argument("--batch-files", required=True, help="file, glob or folder")
    convert.add_argument(
        "--output", required=True, help="folder for one output per file"
    )
    convert.add_argument(
        "--layout", help="the workbook as CSV; by default the table layout_rows"
    )
    convert.add_argument(
        "--plain", action="store_true", help="leave out file_id and source_line"
    )

    query = add_command(
        "query", _query, "show a query's first rows, or write its whole result"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--output", help="write the result to <output>/<name>")
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    watch = add_command(
        "watch", _watch, "keep a store current from the files that land in a folder"
    )
    watch.add_argument("name", choices=STREAMS)
    watch.add_argument(
        "--landing", required=True, help="folder in which the input lands"
    )
    watch.add_argument(
        "--store", required=True, help="folder of the tables and the checkpoint"
    )
    watch.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )

    load = add_command(
        "load", _load, "load customers, products and sales from CSV into --data"
    )
    load.add_argument("--csv", required=True, help="folder of <table>.csv")
    load.add_argument(
        "--multiline", action="store_true", help="values hold raw line breaks"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("acopio").setLevel(logging.INFO)
    try:
        options.action(options)
    except (AnalysisException, JobsFailed, ValueError) as error:
        print(f"acopio: {error}", file=sys.stderr)
        return 1
    return 0
