from __future__ import annotations

import hashlib
import re
from dataclasses import replace

import pytest

from acopio.llm import queries
from acopio.llm.secret_scan import BASE_RULES, LEDGER, RULES, mask_secrets, scan_secrets
from acopio.sources.store import Snapshot
from acopio.sources.tables import local_table
from tests.llm.support import (
    make_documents,
    collect_texts,
    edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

# All credentials in this file are fake.
HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "TEST" * 4
MASKING_CASES = {
    "🙂 API_key\": 'made-up-value' end": "🙂 API_key\": '*************' end",
    f"token={HEX}": "token=" + "*" * 32,
    f"{ACCESS_KEY} AKIASHORT {HEX[1:]}": f"{'*' * 20} AKIASHORT {HEX[1:]}",
    "token: secret : abcdefghi": "token: secret : abcdefghi",
    "toKen=abcdefghi": "toKen=abcdefghi",
    "db://ana:made-up@host": "db://ana:*******@host",
    f"-----BEGIN PRIVATE KEY-----{'Zz' * 16}-----": f"-----BEGIN PRIVATE KEY-----{'*' * 32}-----",
    "eyJmadeupxx.eyJmadeupxx.madeupxx": "*" * 32,
}


def collect_spans(scanned_df):
    return collect_sorted_rows(
        (*row[:-1], [finding[:3] for finding in row.findings])
        for row in scanned_df.collect()
    )


def count_scanned_pairs(spark, ledger_dir):
    return sum(
        len(row.rules)
        for row in Snapshot(spark, str(ledger_dir)).read(LEDGER).collect()
    )


def test_findings_use_code_point_offsets_and_are_sorted(spark, tmp_path):
    assert collect_spans(
        scan_secrets(
            make_documents(spark, enumerate(list(MASKING_CASES)[:5])), str(tmp_path)
        )
    ) == [
        (0, [("assign", 2, 26)]),
        (1, [("assign", 0, 38), ("hex", 6, 38)]),
        (2, [("access", 0, 20)]),
        (3, []),
        (4, []),
    ]


def find_secrets(text):
    return [
        (rule.kind, text[start:end])
        for rule in RULES
        for *_, start, end in rule.find(text)
    ]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", "\n    "])
@pytest.mark.parametrize(
    "headers", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES,ZZ", ""]]
)
def test_detects_full_private_key_regardless_of_line_breaks_and_headers(
    line_break, headers
):
    body = line_break.join(["Zz" * 32, "Yy" * 32, "Xx=="])
    begin, end = (f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END"))
    assert find_secrets(line_break.join([begin, *headers, body, end])) == [
        ("private_key", body)
    ]


def test_ignores_prose_after_private_key_begin_marker():
    begin = "-----BEGIN PRIVATE KEY-----"
    prose = " is how such a file starts\nand so it goes on"
    assert find_secrets(begin + prose) == []
    assert find_secrets(f"{begin}\n{'Zz' * 32}{prose}") == [("private_key", "Zz" * 32)]
    assert find_secrets(f"{begin}Note: " * 10_000 + begin + " " * 1_000_000) == []


def test_scans_only_new_blobs_and_changed_rules(spark, tmp_path):
    def scan(rows, rules):
        versions_df = local_table(spark, rows, "commit int, path string, text string")
        return collect_spans(
            scan_secrets(versions_df, str(tmp_path), ("commit", "path"), rules)
        )

    history = [(1, "a", HEX), (1, "b", "clean"), (2, "moved", HEX)]
    findings = [("hex", 0, 32)]
    assert scan(history, BASE_RULES) == [
        (1, "a", findings),
        (1, "b", []),
        (2, "moved", findings),
    ]
    assert count_scanned_pairs(spark, tmp_path) == 6

    assert scan([(3, "copy", HEX)], BASE_RULES) == [(3, "copy", findings)]
    assert Snapshot(spark, str(tmp_path)).version == 1

    stricter_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40))
    assert scan([*history, (4, "a", HEX * 2)], stricter_rules) == [
        (1, "a", []),
        (1, "b", []),
        (2, "moved", []),
        (4, "a", [("hex", 0, 64)]),
    ]
    assert count_scanned_pairs(spark, tmp_path) == 6 + 2 + 3


def test_masks_all_secrets_and_preserves_edge_case_rows(shuffling, tmp_path):
    masking_rows = [(i, text) for text in MASKING_CASES for i in (1, 1, 2, None)]
    docs_df = make_documents(shuffling, masking_rows + edge_case_rows())
    masked_rows = collect_texts(mask_secrets(docs_df, str(tmp_path)), docs_df)
    assert_same_rows(
        masked_rows,
        [(i, MASKING_CASES[text]) for i, text in masking_rows] + edge_case_rows(),
    )
    rescanned_df = scan_secrets(make_documents(shuffling, masked_rows), str(tmp_path))
    assert_same_rows(rescanned_df, [(i, []) for i, _ in masked_rows])


def test_sample_matches_reference_regex_scan(spark, data_root):
    patterns = {
        "assign": r"""(?ai)(?:passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)",
        "hex": "([0-9a-f]+)",
    }
    expected = []
    for doc_id, text in read_sample_rows(data_root):
        findings = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, pattern) in enumerate(patterns.items())
            for match in re.finditer(pattern, text)
            if len(match[1]) >= 8 * 2**rule_index
        )
        serialized = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in findings
        )
        counts = (sum(span[2] == kind for span in findings) for kind in patterns)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_scan(spark, f"{data_root}/sf0.01"), expected)


def test_handles_empty_input(spark, tmp_path):
    docs_df = make_documents(spark, [])
    assert scan_secrets(docs_df, str(tmp_path)).collect() == []
    assert collect_texts(mask_secrets(docs_df, str(tmp_path)), docs_df) == []
