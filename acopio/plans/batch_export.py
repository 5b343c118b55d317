"""Batch export job: convert fixed-width Latin-1 files to wide UTF-8 CSV, combined or per file."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acopio.batch.layout import BODY_SHEET, Field, get_sheet_fields
from acopio.batch.records import (
    NULL_TOKENS,
    parse_fields,
    filter_file_records,
    has_content,
)
from acopio.operators.sizing import fits_broadcast
from acopio.sources import filesystem
from acopio.sources.delimited import write_csv
from acopio.sources.latin1 import (
    count_splits,
    number_lines,
    read_lines,
    sortable_splits,
    deterministic_splits,
)
from acopio.sources.outputs import Output, replacing, replacing_together, archive_output
from acopio.sources.scratch import materialize, scratch_scope
from acopio.sources.tables import local_table

log = logging.getLogger(__name__)

OUTPUT_NAME = "transacciones"

_REPORT_SCHEMA = "file_id string, path string, status string, rows_written bigint"
_EXTENSION_PATTERN = r"\.[^.]*$"
# Part file names pad the task number to five digits, so beyond this they don't sort in task order.
_MAX_SORTABLE_TASKS = 100_000


def export_batches(
    spark: SparkSession,
    input_paths: str | list[str],
    layout_rows: DataFrame,
    output_dir: str,
    sheet: str = BODY_SHEET,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Output:
    """Parse batch files using a layout sheet and write ``<output_dir>/transacciones``.

    ``input_paths`` may be files, globs or directories. Each file's header, trailer and blank lines
    are dropped. Large files are split across tasks, and every part file has a CSV header.
    """
    fields = get_sheet_fields(layout_rows, sheet)
    with (
        deterministic_splits(spark),
        scratch_scope(spark),
        replacing(spark, output_dir, OUTPUT_NAME) as staging_dir,
    ):
        records = filter_file_records(read_lines(spark, input_paths), fields).select(
            "line_text"
        )
        row_count = write_csv(parse_fields(records, fields, null_tokens), staging_dir)
    output = Output(OUTPUT_NAME, f"{output_dir}/{OUTPUT_NAME}", row_count)
    log.info("wrote %d rows and %d columns to %s", row_count, len(fields), output.path)
    return output


def export_each_batch(
    spark: SparkSession,
    input_paths: str | list[str],
    layout_rows: DataFrame,
    output_dir: str,
    traceable: bool = True,
    sheet: str = BODY_SHEET,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Write each file's records, in source order, to ``<output_dir>/file=<file_id>``.

    ``file_id`` is the file name without its extension. A large file produces several part files,
    ordered by name. If ``traceable``, each record starts with the lineage columns ``file_id`` and
    ``source_line``. Only the partitions of the files that are read are replaced. Records are
    written by the tasks that read them, and are shuffled only when needed to preserve their order.

    Returns ``(file_id, path, status, rows_written)`` for every input file; the status is
    ``written``, ``empty`` or, for a hidden file that Spark skips, ``unread``.
    """
    fields = get_sheet_fields(layout_rows, sheet)
    input_files = list(filesystem.list_files(spark, input_paths))
    file_id_counts = Counter(
        _file_id(file.name) for file in input_files if not file.hidden
    )
    if duplicate_ids := [
        file_id for file_id, count in file_id_counts.items() if count > 1
    ]:
        raise ValueError(f"several input files are named {duplicate_ids[0]!r}")

    name = F.url_decode(
        F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    stem = F.regexp_replace(name, _EXTENSION_PATTERN, "").alias("file")
    with (
        sortable_splits(spark),
        scratch_scope(spark),
        replacing_together(spark, output_dir) as staging_dir,
    ):
        lines = read_lines(spark, input_paths, numbered=False)
        splits = _count_records_per_split(lines, fields)
        rows_per_file = dict(
            splits.where("records > 0").groupBy(stem).sum("records").collect()
        )
        records = filter_file_records(number_lines(lines, splits), fields).select(
            stem, F.col("line_no").alias("source_line"), "line_text"
        )
        sort_keys = ["file", "source_line"]
        if not _preserves_file_order(splits):
            records = materialize(records).repartitionByRange(*sort_keys)
        parsed = parse_fields(records, fields, null_tokens)
        parsed = parsed.sortWithinPartitions(*sort_keys).select(
            F.col("file").alias("file_id"), "*"
        )
        output_df = parsed if traceable else parsed.drop("file_id", "source_line")
        write_csv(output_df, staging_dir, ["file"], checksum_files=False)

    for folder in filesystem.list_names(spark, output_dir):
        file_id = unquote(folder.removeprefix("file="))
        if (
            folder.startswith("file=")
            and file_id in file_id_counts
            and file_id not in rows_per_file
        ):
            archive_output(spark, output_dir, folder)
    report = []
    for file in input_files:
        row_count = 0 if file.hidden else rows_per_file.get(_file_id(file.name), 0)
        status = "unread" if file.hidden else "written" if row_count else "empty"
        report.append((_file_id(file.name), file.path, status, row_count))
    return local_table(spark, report, _REPORT_SCHEMA)


def _count_records_per_split(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Extend ``count_splits`` with the ``task`` that reads each split and its ``records`` count."""
    splits = count_splits(
        lines.withColumns(
            {"task": F.spark_partition_id(), "content": has_content(fields)}
        ),
        F.max("task").alias("task"),
        F.count_if("content").alias("filled"),
        F.min_by("content", "place").alias("first_filled"),
        F.max_by("content", "place").alias("last_filled"),
    )
    header = "int(first_filled AND last_line_no = lines)"
    trailer = "int(last_filled AND last_line_no = line_count)"
    return splits.withColumn(
        "records", F.expr(f"greatest(0, filled - {header} - {trailer})")
    )


def _preserves_file_order(splits: DataFrame) -> bool:
    """Return whether writing directly from the read tasks preserves each file's record order.

    This requires that line numbering needs no shuffle, that a file's later splits are never
    assigned to earlier tasks, and that part file names sort in task order.
    """
    prev_task = F.lag("task").over(Window.partitionBy("path").orderBy("split"))
    out_of_order = splits.withColumn("prior", prev_task).where(
        f"task < prior OR task >= {_MAX_SORTABLE_TASKS}"
    )
    return fits_broadcast(splits) and out_of_order.isEmpty()


def _file_id(file_name: str) -> str:
    return re.sub(_EXTENSION_PATTERN, "", file_name)
