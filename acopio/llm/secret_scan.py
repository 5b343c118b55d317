"""Incremental secret scanning across document versions, deduplicated by content hash.

Each distinct text (blob) is identified by its SHA-256, and each rule version by a hash of the rule
definition. A ledger table records which rule versions have scanned each blob, along with their
findings. A run scans only the (blob, rule version) pairs missing from the ledger, so a new snapshot
scans only changed files and editing a rule reruns only that rule.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acopio.llm.arrays import to_python_strings, slice_batches
from acopio.llm.corpus import content_hash, row_struct, text_or_empty
from acopio.operators.joins import lookup_join, sparse_lookup_join
from acopio.operators.sizing import repartition_if_small
from acopio.sources.scratch import materialize, materialize_with_metrics, scratch_scope
from acopio.sources.store import Snapshot, StoredTable, transaction

LEDGER = StoredTable(
    "scans",
    "blob binary, rules array<string>, findings array<struct<"
    "rule: string, start: int, end: int, secret_start: int, secret_end: int>>",
)


@dataclass(frozen=True)
class Rule:
    """A regex rule whose capture group ``secret`` must have at least ``min_length`` characters.

    Matching is left to right and non-overlapping; a match rejected as too short still consumes its
    input. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    secret: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, secret_start, secret_end)`` for each match."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.secret]) >= self.min_length:
                yield *match.span(), *match.span(self.secret)


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Line breaks may be escaped, as in JSON. Short base64 lines match only directly before the END
# marker, which avoids false positives on prose that mentions the BEGIN marker.
_PRIVATE_KEY = r"""(?x)
    -----BEGIN\ [A-Z ]{0,20}PRIVATE\ KEY(?:\ BLOCK)?----- (?:\s|\\[rn])*
    (?: [\w-]{1,20}:\ [^\r\n\\]{0,200} (?:[\r\n]|\\[rn]) (?:\s|\\[rn])* ){0,4}  # headers
    (
        [A-Za-z0-9+/=]{32,} (?: (?:\s|\\[rn])+ [A-Za-z0-9+/=]{32,} )*           # full lines
        (?: (?: (?:\s|\\[rn])+ [A-Za-z0-9+/=]+ ){1,2} (?=(?:\s|\\[rn])*-----END) )?
    )
"""
RULES = (
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY, secret=1),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]+:(?!\*+@)([^\s/@]+)@", secret=1),
)


def scan_secrets(
    versions: DataFrame,
    ledger_dir: str,
    key_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger, then return ``key_cols`` and ``findings`` for every row.

    ``key_cols`` identifies a document version, e.g. ``("repository", "commit", "path")``. Each
    finding is ``(kind, start, end, secret_start, secret_end)``, with end-exclusive code point
    offsets. Findings are sorted by start, then by position in ``rules``. The ledger stores offsets,
    never the secret values.

    Null or empty texts have no findings. Rows with null or duplicate keys each get their own
    findings. Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    blob_index = _build_blob_index(versions, key_cols)
    _update_ledger(versions, blob_index, ledger_dir, key_cols, rules)
    findings_df = _read_findings(versions.sparkSession, ledger_dir, rules)
    return lookup_join(blob_index, findings_df, "blob", "left").select(
        "place.*", F.coalesce("findings", F.array()).alias("findings")
    )


def mask_secrets(
    versions: DataFrame,
    ledger_dir: str,
    key_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace every character of each secret detected by ``scan_secrets`` with ``*``.

    Lengths and offsets are preserved, and texts without findings, including nulls, are unchanged.
    All rows are kept, including duplicates. Other columns pass through regardless of their names.
    """
    with scratch_scope(versions.sparkSession):
        _update_ledger(
            versions, _build_blob_index(versions, key_cols), ledger_dir, key_cols, rules
        )
    findings_df = _read_findings(versions.sparkSession, ledger_dir, rules)
    joined_df = sparse_lookup_join(
        versions.select(row_struct(), content_hash()), findings_df, "blob", "left"
    )
    has_findings = F.col("findings").isNotNull()
    text = F.col("row.text")
    masked_text = F.arrow_udf(_mask_findings, "string")(
        F.when(has_findings, text), "findings"
    )
    masked_row = F.col("row").withField(
        "text", F.when(has_findings, masked_text).otherwise(text)
    )
    return joined_df.select(masked_row.alias("row")).select("row.*")


def _build_blob_index(versions: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return materialize(
        versions.select(F.struct(*key_cols).alias("place"), content_hash())
    )


def _update_ledger(
    versions: DataFrame,
    blob_index: DataFrame,
    ledger_dir: str,
    key_cols: Sequence[str],
    rules: Sequence[Rule],
) -> None:
    """Scan one representative document per blob with its pending rules and commit the results."""
    spark = versions.sparkSession
    rules_by_version = {rule.version: rule for rule in rules}
    scanned_df = (
        Snapshot(spark, ledger_dir)
        .read(LEDGER)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("rules")).alias("seen"))
    )
    all_rules = F.lit(list(rules_by_version))
    pending_rules = F.array_except(all_rules, F.coalesce("seen", F.array()))
    blob_refs = blob_index.select(F.xxhash64("place").alias("holder"), "blob")
    with scratch_scope(spark):
        pending_df, metrics = materialize_with_metrics(
            blob_refs.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned_df, "blob", "left")
            .select("holder", "blob", pending_rules.alias("rules"))
            .where(F.size("rules") > 0),
            blobs=F.count("*"),
            new_blobs=F.count_if(F.col("rules") == all_rules),
        )
        if not metrics["blobs"]:
            return
        texts = repartition_if_small(
            versions.select(
                F.xxhash64(F.struct(*key_cols)).alias("holder"), text_or_empty()
            )
        )
        texts = texts.select("*", content_hash())
        # To avoid shuffling the texts, join to the smaller set: rows to scan or rows to exclude.
        if 2 * metrics["new_blobs"] < blob_refs.count():
            to_scan_df = sparse_lookup_join(
                texts, pending_df, blob_refs.columns, skew_of=pending_df
            )
        else:
            to_scan_df = _select_pending_by_exclusion(
                texts, blob_refs, pending_df, all_rules
            )
        scan = partial(
            _scan, rules_by_version, to_arrow_schema(StructType.fromDDL(LEDGER.schema))
        )
        with transaction(spark, ledger_dir) as txn:
            txn.append(LEDGER, to_scan_df.mapInArrow(scan, LEDGER.schema).distinct())


def _select_pending_by_exclusion(
    texts: DataFrame, blob_refs: DataFrame, pending_df: DataFrame, all_rules: Column
) -> DataFrame:
    """Return pending texts and their rules by joining to the rows that do not need every rule."""
    overrides_df = materialize(
        blob_refs.distinct()
        .join(pending_df, blob_refs.columns, "left")
        .withColumn("rules", F.coalesce("rules", F.array()))
        .where(F.col("rules") != all_rules)
    )
    return (
        sparse_lookup_join(
            texts, overrides_df, blob_refs.columns, "left", skew_of=overrides_df
        )
        .withColumn("rules", F.coalesce("rules", all_rules))
        .where(F.size("rules") > 0)
    )


def _scan(
    rules: dict[str, Rule], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        findings = [
            [
                (version, *span)
                for version in rule_versions
                for span in rules[version].find(text)
            ]
            for text, rule_versions in zip(
                to_python_strings(batch["text"]), batch["rules"].to_pylist()
            )
        ]
        yield pa.record_batch([batch["blob"], batch["rules"], findings], schema=schema)


def _read_findings(
    spark: SparkSession, ledger_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return ``(blob, findings)`` for blobs with findings from the current rule versions."""
    rule_versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    offset_fields = ("start", "end", "secret_start", "secret_end")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule_no", *offset_fields[1:]))
    )
    findings = F.transform(
        sorted_findings,
        lambda finding: F.struct(
            F.element_at(kinds, finding["rule_no"]).alias("kind"),
            *(finding[name].alias(name) for name in offset_fields),
        ),
    )
    return materialize(
        Snapshot(spark, ledger_dir)
        .read(LEDGER)
        .select("blob", F.inline("findings"))
        .withColumn(
            "rule_no", F.array_position(rule_versions, F.col("rule")).cast("int")
        )
        .where("rule_no > 0")
        .groupBy("blob")
        .agg(findings.alias("findings"))
    )


def _mask_findings(texts: pa.Array, findings: pa.Array) -> pa.Array:
    masked = []
    for text, row_findings in zip(to_python_strings(texts), findings.to_pylist()):
        parts, cursor = [], 0
        for start, end in sorted(
            (f["secret_start"], f["secret_end"]) for f in row_findings or ()
        ):
            parts += [text[cursor:start], "*" * (end - max(start, cursor))]
            cursor = max(cursor, end)
        masked.append("".join(parts) + text[cursor:])
    return pa.array(masked, pa.string())
