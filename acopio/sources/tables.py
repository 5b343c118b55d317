"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "clientes": "id_cliente bigint, nombre string, edad bigint, ciudad string",
    "productos": "id_producto bigint, nombre_producto string, precio double",
    "ventas": "id_venta bigint, id_cliente bigint, id_producto bigint, fecha date, cantidad bigint",
    "ventas_carga": (
        "load_id bigint, row_no bigint, sent_at timestamp_ntz, id_cliente bigint, "
        "id_producto bigint, fecha string, cantidad string"
    ),
    "layout_rows": (
        "sheet string, row_no int, elm string, campo string, niv string, formato string, "
        "tipo string, pos_ini int, pos_fin int, longitud int"
    ),
    "batch_files": (
        "file_id bigint, file_name string, received_at timestamp_ntz, line_end string, "
        "last_line_ended boolean"
    ),
    "batch_lines": "file_id bigint, line_no bigint, line_text string",
    "search_runs": "run_id bigint, started_at timestamp_ntz, country string, genres array<string>",
    "search_pages": (
        "run_id bigint, country string, genre string, page_offset int, attempt int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
}


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate its columns and types against the declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"table {name}: " + "; ".join(errors))
    return df.select(*expected_schema.names)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
