"""Reading and validation of the layout workbook, which defines each field's start and end."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acopio.sources.delimited import read_csv
from acopio.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

BODY_SHEET = "Body"
HEADING_ROWS = 2
# Formats that mark a row as a container of other fields.
CONTAINER_FORMATS = ("Grupo", "GROUP", "GRP")
# The worksheet row limit, which bounds how much configuration is collected to the driver.
_MAX_SHEET_ROWS = 2**20


class Field(NamedTuple):
    """A named character range with 1-based, inclusive start and end positions."""

    name: str
    pos_ini: int
    pos_fin: int


class LayoutError(ValueError):
    """Raised when a layout cannot be used to run a job."""


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported workbook rows as CSV if the path ends in ``.csv``, otherwise as Parquet."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, SCHEMAS["layout_rows"])
    return spark.read.schema(SCHEMAS["layout_rows"]).parquet(path)


def validate_layout(layout_rows: DataFrame) -> DataFrame:
    """Return the field definitions of every sheet, each with a validation ``status``.

    Headings, notes and containers are excluded. A field is ``bad_bounds`` if its range is invalid
    and ``repeated_name`` if an earlier valid field has the same name. The ``ok`` fields are
    numbered in ``field_no``; they may overlap and leave gaps.
    """
    field_rows = layout_rows.where(
        (F.col("row_no") > HEADING_ROWS)
        & (F.isnull("formato") | ~F.col("formato").isin(*CONTAINER_FORMATS))
    ).dropna(subset=["elm", "pos_ini", "pos_fin"])
    has_valid_bounds = F.expr("pos_ini >= 1 AND pos_fin >= pos_ini")
    name_count = F.count_if(has_valid_bounds).over(
        Window.partitionBy("sheet", "elm").orderBy("row_no")
    )
    status = (
        F.when(~has_valid_bounds, "bad_bounds")
        .when(name_count > 1, "repeated_name")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    field_no = F.count_if(is_ok).over(Window.partitionBy("sheet").orderBy("row_no"))
    return (
        field_rows.repartition("sheet")
        .withColumn("status", status)
        .select(
            "sheet",
            "row_no",
            F.concat(F.lit("campo_"), "elm").alias("name"),
            "pos_ini",
            "pos_fin",
            "status",
            F.when(is_ok, field_no).cast("int").alias("field_no"),
        )
    )


def get_sheet_fields(layout_rows: DataFrame, sheet: str = BODY_SHEET) -> list[Field]:
    """Return a sheet's valid fields in row order, logging a warning for each invalid row."""
    rows = validate_layout(layout_rows.where(F.col("sheet") == sheet)).take(
        _MAX_SHEET_ROWS + 1
    )
    if len(rows) > _MAX_SHEET_ROWS:
        raise LayoutError(f"sheet {sheet!r} has more rows than a worksheet can hold")
    fields = []
    for row in sorted(rows, key=lambda row: row.row_no):
        if row.status == "ok":
            fields.append(Field(row.name, row.pos_ini, row.pos_fin))
        else:
            log.warning(
                "sheet %s, row %d: %s skipped, %s",
                sheet,
                row.row_no,
                row.name,
                row.status,
            )
    if not fields:
        sheet_names = sorted(
            row.sheet for row in layout_rows.select("sheet").distinct().collect()
        )
        reason = "has no usable field" if sheet in sheet_names else "is missing"
        raise LayoutError(
            f"sheet {sheet!r} {reason}; sheets present: {', '.join(sheet_names)}"
        )
    return fields
