"""Read and write CSV in two dialects: spreadsheet-friendly and lossless."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acopio.functions.text import quoted

# RFC 4180 quoting. By default, Spark escapes with backslashes, trims values and quotes a
# leading '#'.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_ESCAPES = [("%", "%25"), ("\r", "%0D"), ("\n", "%0A")]
# On a local filesystem, Hadoop writes a hidden checksum file for each data file, which doubles the
# per-file overhead.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    checksum_files: bool = True,
) -> int:
    """Write CSV with both null and '' as empty fields, and return the row count.

    Part files are numbered in partition order, so sort order is preserved. Disable
    ``checksum_files`` when writing many small files; this only affects ``file:`` paths.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    # In single-column output, quote empty fields, or the record becomes a blank line and is lost.
    empty_value = "" if len(df.columns) - len(partition_by) > 1 else '""'
    writer = observed_df.write.options(
        **_CSV_OPTIONS, emptyValue=empty_value, nullValue=empty_value, comment="\n"
    )
    if not checksum_files:
        writer = writer.options(**_NO_CHECKSUM_FILES)
    writer.partitionBy(*partition_by).csv(path)
    return observation.get["rows"]


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output. Files are not splittable, and empty fields are read as null."""
    return _build_strict_reader(spark, schema, line_breaks=True).csv(paths)


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write CSV that distinguishes null (an empty field) from '' (a quoted empty field).

    ``%``, CR and LF are percent-encoded, so each record is one line and files are splittable.
    """
    _replace_in_string_columns(df, _ESCAPES).write.options(
        **_CSV_OPTIONS, emptyValue='""'
    ).csv(path)


def read_exact_csv(
    spark: SparkSession, path: str, schema: StructType | str, escaped: bool = True
) -> DataFrame:
    """Read ``write_exact_csv`` output, splitting large files across tasks.

    Disable ``escaped`` for external files, whose quoted values may span lines. Each such file
    must be read by a single task.

    Spark always reads an unquoted empty field as null, and a quoted one too unless ``nullValue`` is
    overridden. It is therefore set to a random sentinel that will not occur in the data.
    """
    reader = _build_strict_reader(spark, schema, line_breaks=not escaped).option(
        "nullValue", uuid.uuid4().hex
    )
    unescapes = [(encoded, char) for char, encoded in reversed(_ESCAPES)]
    return _replace_in_string_columns(reader.csv(path), unescapes if escaped else [])


def _replace_in_string_columns(
    df: DataFrame, replacements: Sequence[tuple[str, str]]
) -> DataFrame:
    columns = {name: df[quoted(name)] for name, dtype in df.dtypes if dtype == "string"}
    for old, new in replacements:
        columns = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in columns.items()
        }
    return df.withColumns(columns)


def _build_strict_reader(
    spark: SparkSession, schema: StructType | str, line_breaks: bool
):
    """Build a reader that fails on mismatched headers and malformed records."""
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=line_breaks, mode="FAILFAST", enforceSchema=False
    )
