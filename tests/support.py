"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from acopio.cli import discover_queries
from acopio.sources.tables import SCHEMAS, local_table

LARGE_STORE_SETTINGS = {
    "spark.acopio.store.period": "day",
    "spark.acopio.store.folderBytes": 2500,
}
# Force small inputs through the large-input code paths: shuffles, slicing, small store partitions.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    **LARGE_STORE_SETTINGS,
}
NOON = datetime(2025, 3, 9, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_table(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return local_table(spark, rows, SCHEMAS[table_name])


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table as Parquet; unspecified tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    rows = result.collect() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> list:
        return [
            (v is None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected), (actual[:5], expected[:5])
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        for a, b in zip(actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, rel_tol=1e-13) if both_floats else a == b, (
                actual_row,
                expected_row,
            )


def run_concurrently(tasks: Mapping[object, Callable]) -> dict[object, Future]:
    """Run small queries in a thread pool, since a single one leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}


def create_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def make_track(
    name="Song", artists=("Ana",), album="Album", popularity=50, duration_ms=1000
) -> dict:
    return {
        "name": name,
        "artists": [{"name": artist} for artist in artists],
        "album": {"name": album},
        "popularity": popularity,
        "duration_ms": duration_ms,
    }


def make_search_page(items: Sequence | None, total: int | None = 100) -> str:
    return json.dumps({"tracks": {"total": total, "items": items}})


def make_search_response(
    body, offset=0, run=1, country="CO", genre="pop", attempt=1, status=200, at=NOON
):
    return (run, country, genre, offset, attempt, at, status, body)


def search(items: Sequence, **where) -> list[tuple]:
    """Build the responses of a completed search: ten items per page, then an empty page."""
    pages = [items[start : start + 10] for start in range(0, len(items), 10)]
    return [
        make_search_response(make_search_page(page_items), 10 * n, **where)
        for n, page_items in enumerate([*pages, []])
    ]


def make_detail_line(
    ref,
    timestamp="20250309023000",
    kind="CP",
    parent="",
    cents=100,
    currency="COP",
    response="00",
    card="CARD-A",
    merchant="M1",
    sale="",
    seq=1,
    note="",
) -> str:
    """Build a 680-character fixed-width detail record. Card and merchant values are synthetic."""

    def format_numeric_field(value, width: int, sign: str = "") -> str:
        return (
            f"{value:{sign}0{width}d}" if isinstance(value, int) else value.ljust(width)
        )

    return (
        f"DT{format_numeric_field(seq, 7)}{format_numeric_field(ref, 14)}{timestamp:14}{kind:2}{format_numeric_field(parent, 14)}"
        f"{format_numeric_field(cents, 14, '+')}{currency:3}{response:2}{card:16}{merchant:10}"
        f"{'Peña':36}{format_numeric_field(sale, 15)}{'':20}{note}"
    ).ljust(680)


def make_batch_lines(file_id: int, *texts: str, step: int = 1) -> list[tuple]:
    """Build ``batch_lines`` rows for one file, using the lines exactly as given."""
    return [(file_id, 1 + step * n, text) for n, text in enumerate(texts)]


def make_batch_with_header_and_trailer(file_id: int, *texts: str) -> list[tuple]:
    """Build ``batch_lines`` rows for one file, adding a header and a trailer."""
    return make_batch_lines(file_id, "HD", *texts, "TR")


def layout(*fields: tuple, sheet: str = "Body") -> list[tuple]:
    """Build workbook rows from ``(elm, pos_ini, pos_fin[, formato])``, after two header rows."""
    rows = [("Elemento", None, None), ("1", 6, 7), *fields]
    return [
        (sheet, row_no, elm, "label", "10", *(rest or ["X"]), "A", start, end, 1)
        for row_no, (elm, start, end, *rest) in enumerate(rows, 1)
    ]


def run_named_queries(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[object, Future]:
    """Run the named queries concurrently and return a future of sorted rows for each."""

    def run(name: str) -> list[tuple]:
        return collect_sorted_rows(
            discover_queries()[name](spark.newSession(), data_dir)
        )

    return run_concurrently({name: partial(run, name) for name in names})
