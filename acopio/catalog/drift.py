"""Detect schema drift in the JSON paths and types of search responses."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acopio.functions.calendar import month_label
from acopio.operators.sizing import repartition_if_small
from acopio.sources.scratch import materialize_with_metrics

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_TYPE_KEY = ["fetch_month", "json_path", "json_type"]
_COUNTS_SCHEMA = "fetch_month string, json_path string, json_type string, occurrences long, answers long"


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return occurrence counts, response counts and drift status per month, JSON path and type.

    Only distinct successful responses whose body is a single JSON object are counted. Paths are
    JSON Pointers with ``*`` for every array index. ``drift`` is ``first``, ``appeared``, ``kept``
    or ``vanished``, relative to the most recent earlier month with responses.
    """
    successful = repartition_if_small(
        responses.where("http_status = 200"), "run_id", "genre"
    ).distinct()
    counts, metrics = materialize_with_metrics(
        successful.select(month_label("fetched_at").alias("month"), "body")
        .mapInArrow(_count_path_types, _COUNTS_SCHEMA)
        .groupBy(*_PATH_TYPE_KEY)
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("answers").alias("answers")
        ),
        months=F.collect_set("fetch_month"),
    )
    months = F.lit(sorted(metrics["months"])).cast("array<string>")
    observed = counts.where("json_path != ''")
    expected = observed.select(
        F.get(months, F.array_position(months, F.col("fetch_month"))).alias(
            "fetch_month"
        ),
        *_PATH_TYPE_KEY[1:],
        F.lit(True).alias("expected"),
    )
    drift = (
        F.when(F.col("fetch_month") == F.get(months, 0), "first")
        .when(F.col("answers") == 0, "vanished")
        .when(F.col("expected"), "kept")
        .otherwise("appeared")
    )
    return (
        observed.unionByName(expected.dropna(), allowMissingColumns=True)
        .groupBy(*_PATH_TYPE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("occurrences", "answers", "expected")
            )
        )
        .fillna(0)
        .select(*_PATH_TYPE_KEY, "occurrences", "answers", drift.alias("drift"))
    )


def _count_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count occurrences and responses per month, JSON path and type in each Arrow batch.

    The traversal runs in Python because Spark's JSON functions need a schema or a fixed depth.
    """
    for batch in batches:
        occurrences, response_counts = Counter(), Counter()
        for month, body in zip(batch["month"].to_pylist(), batch["body"].to_pylist()):
            keys = [(month, *path_type) for path_type in _iter_path_types(body)]
            occurrences.update(keys)
            response_counts.update(set(keys))
        if occurrences:
            rows = [
                (*key, count, response_counts[key])
                for key, count in occurrences.items()
            ]
            yield pa.record_batch(
                list(zip(*rows)), [*_PATH_TYPE_KEY, "occurrences", "answers"]
            )


def _iter_path_types(body: str | None) -> Iterator[tuple[str, str]]:
    """Yield ``(path, type)`` for a JSON object and all nested values; skip any other input."""
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        document = json.loads(body or "", parse_int=float, parse_constant=int)
    except (ValueError, RecursionError):
        return
    stack = [("", document)] if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += [
                (f"{path}/{_escape_pointer_token(key)}", child)
                for key, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}/*", child) for child in value]


def _escape_pointer_token(key: str) -> str:
    """Escape a key as a JSON Pointer token. Unpaired surrogates become ``?``, as in Spark."""
    return key.encode(errors="replace").decode().replace("~", "~0").replace("/", "~1")
