"""Tests for fixed-width file parsing, CSV export and rewriting. Malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
import tracemalloc
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acopio.batch.anomalies import rank_anomalies
from acopio.batch.cutting import extract_raw_fields, slice_batches
from acopio.batch.deliveries import (
    check_control_totals,
    quarantine_unbalanced_files,
    find_sequence_gaps,
)
from acopio.batch.inference import infer_layout
from acopio.batch.layout import Field, LayoutError, read_layout, get_sheet_fields
from acopio.batch.payments import publish_payment_exceptions
from acopio.batch.repair import classify_encoding, repair_encoding
from acopio.batch.rewriting import read_fixed_width, write_fixed_width
from acopio.batch.transactions import get_current_transactions, publish_typed_details
from acopio.plans.batch_export import (
    _preserves_file_order,
    export_batches,
    export_each_batch,
)
from acopio.sources.delimited import write_csv
from acopio.sources.tables import local_table, read_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    make_batch_lines,
    make_detail_line,
    make_batch_with_header_and_trailer,
    layout,
    collect_sorted_rows,
    make_table,
)

field_specs = st.tuples(st.integers(1, 14), st.integers(0, 6)).map(
    lambda s: Field("f", s[0], sum(s))
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("a ñ€😀\n\0", max_size=12), min_size=2),
    st.lists(field_specs, min_size=1),
)
def test_extracted_fields_match_python_slices(lines, fields):
    actual = [
        column.to_pylist() for column in extract_raw_fields(pa.array(lines)[1:], fields)
    ]
    assert actual == [
        [line[f.pos_ini - 1 : f.pos_fin] for line in lines[1:]] for f in fields
    ]


def test_field_extraction_does_not_allocate_per_character_index():
    lines = pa.array(["ñ" + "x" * 679] * 2000)
    tracemalloc.start()
    try:
        (column,) = extract_raw_fields(lines, [Field("f", 1, 2)])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert column.to_pylist() == ["ñx"] * 2000
    assert peak_bytes < 2 * lines.nbytes


def test_slice_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch({"line_text": [f"{n:0680}" for n in range(10_000)]})
    slices = list(slice_batches(iter([batch, batch.slice(0, 0)])))
    assert max(batch_slice.nbytes for batch_slice in slices) <= 2 * 2**20
    assert pa.Table.from_batches(slices) == pa.Table.from_batches([batch])


def read_csv_records(output_dir: str) -> list[list[str]]:
    records = []
    for part_file in Path(output_dir).glob("*.csv"):
        header, *rows = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == ["campo_a", "campo_b", "campo_c"]
        records += rows
    return sorted(records)


@pytest.mark.parametrize("split_bytes", [300, 2**27])
def test_csv_export_matches_pandas_read_fwf(spark, configure, tmp_path, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    fields = [("a", 1, 4), ("b", 3, 8), ("c", 11, 14)]
    fragments = [*'07 \t\xa0ñ,"#\\x', "  ", "    ", "NA", "null"]
    rng, expected = random.Random(3), []
    (tmp_path / "in").mkdir()
    line_endings = {"lf": ("\n", True), "crlf": ("\r\n", True), "open": ("\n", False)}
    for name, (line_end, has_final_newline) in line_endings.items():
        body = [
            "".join(rng.choices(fragments, k=rng.randint(0, 11))) for _ in range(150)
        ]
        path = tmp_path / "in" / name
        path.write_bytes(
            (line_end.join(["HD", *body, "TR"]) + line_end * has_final_newline).encode(
                "latin-1"
            )
        )
        pandas_df = pd.read_fwf(
            path,
            colspecs=[(start - 1, end) for _, start, end in fields],
            header=None,
            dtype=str,
            encoding="latin-1",
        )
        expected += [
            [value.strip() for value in row]
            for row in pandas_df.fillna("").values[1:-1]
        ]

    layout_df = make_table(spark, "layout_rows", layout(*fields))
    output = export_batches(spark, str(tmp_path / "in"), layout_df, str(tmp_path))
    assert read_csv_records(output.path) == sorted(expected)
    assert output.row_count == len(expected)


def test_trailer_is_exported_when_last_line_is_blank_and_rerun_overwrites(
    spark, tmp_path
):
    layout_df = make_table(
        spark, "layout_rows", layout(("a", 1, 2), ("b", 3, 6), ("c", 7, 8))
    )
    for content, expected in (
        (b"HD\nDT0001\nTR\n\n", [["DT", "0001", ""], ["TR", "", ""]]),
        (b"HD\nTR\n", []),
    ):
        (tmp_path / "file").write_bytes(content)
        output = export_batches(spark, str(tmp_path / "file"), layout_df, str(tmp_path))
        assert read_csv_records(output.path) == expected


def test_reports_layout_errors(spark, tmp_path, caplog):
    rows = layout(("a", 1, 2), ("a", 3, 4), ("b", 5, 4), ("c", 1, 9, "GRP")) + layout(
        sheet="Tail"
    )
    write_csv(make_table(spark, "layout_rows", rows), str(tmp_path / "layout.csv"))
    layout_df = read_layout(spark, str(tmp_path / "layout.csv"))
    assert get_sheet_fields(layout_df) == [Field("campo_a", 1, 2)]
    assert "row 4: campo_a skipped, repeated_name" in caplog.text
    assert "row 5: campo_b skipped, bad_bounds" in caplog.text
    with pytest.raises(
        LayoutError, match="'body' is missing; sheets present: Body, Tail"
    ):
        get_sheet_fields(layout_df, "body")
    with pytest.raises(LayoutError, match="'Tail' has no usable field"):
        get_sheet_fields(layout_df, "Tail")


def test_rewrites_multi_partition_batch_as_one_balanced_file(spark, tmp_path):
    def build_expected_file(details: list[str]) -> bytes:
        trailer = f"TR{len(details):09d}{sum(range(len(details) + 1)):+018d}"
        texts = ["HD", *(line[:67].ljust(169) + "señal" for line in details), trailer]
        return "".join(f"{text:180}\n" for text in texts).encode("latin-1")

    details = [make_detail_line(n, cents=n, note="  señal") for n in range(1, 3000)]
    lines_df = make_table(
        spark,
        "batch_lines",
        make_batch_with_header_and_trailer(1, *details)
        + make_batch_with_header_and_trailer(2, details[0], " "),
    )
    fields = [Field("head", 1, 67), Field("note", 170, 180)]
    output_dir = write_fixed_width(lines_df.repartition(40), fields, str(tmp_path))

    files = sorted(Path(output_dir).rglob("*.txt"))
    assert [file.read_bytes() for file in files] == [
        build_expected_file(details),
        build_expected_file(details[:1]),
    ]
    written_df = read_fixed_width(spark, output_dir)
    assert (
        collect_sorted_rows(check_control_totals(written_df).select("status"))
        == [("balanced",)] * 2
    )


@pytest.mark.parametrize("session", [{}, LARGE_INPUT_SETTINGS])
def test_reads_rewritten_files_with_null_and_duplicate_lines_in_one_scan(
    spark, configure, plans_run, tmp_path, session
):
    configure({**session, "spark.sql.files.maxPartitionBytes": 100})
    payment_line = make_detail_line(1, cents=7)[:67]
    rows = (
        make_batch_with_header_and_trailer(1, payment_line, None, "", " x") * 2
        + make_batch_with_header_and_trailer(2, " ")
        + make_batch_lines(-3, payment_line, payment_line, payment_line)
    )
    lines_df = make_table(spark, "batch_lines", rows)
    fields = [Field("a", 1, 67)]
    written_df = read_fixed_width(
        spark, write_fixed_width(lines_df, fields, str(tmp_path))
    )

    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    expected = make_batch_lines(-3, "HD", payment_line, f"TR{1:09d}{7:+018d}")
    expected += make_batch_lines(
        1, "HD", payment_line, payment_line, "x", "x", f"TR{2:09d}{14:+018d}"
    )
    assert collect_sorted_rows(written_df) == [
        (*key, text.ljust(67)) for *key, text in expected
    ]
    assert "".join(plans_run).count("FileScan text") == 1


def test_exports_ordered_csv_per_file_and_reports_every_file(
    spark, configure, tmp_path
):
    def run_export(input_dir: str, contents: dict[str, str], **options):
        (tmp_path / input_dir).mkdir()
        for name, content in contents.items():
            (tmp_path / input_dir / name).write_text(content)
        report_df = export_each_batch(
            spark, str(tmp_path / input_dir), layout_df, str(output_dir), **options
        )
        return collect_sorted_rows(report_df.drop("path"))

    def read_parts(file_id: str) -> list[list[str]]:
        part_files = sorted(output_dir.glob(f"file={file_id}/*.csv"))
        return [part_file.read_text().splitlines() for part_file in part_files]

    configure({**LARGE_INPUT_SETTINGS, "spark.sql.files.maxPartitionBytes": 300})
    layout_df = make_table(spark, "layout_rows", layout(("a", 1, 4)))
    output_dir = tmp_path / "out"
    values = [str(n * 37 % 1000) for n in range(300)]
    small_content = "HD\nx\n \nx\nTR\n"
    contents = {
        "big.txt": "\n".join(["HD", *values, "TR"]),
        "a+ b.txt": small_content,
        "c": small_content,
    }
    assert run_export(
        "first", {**contents, "none.txt": "", "_hidden.txt": small_content}
    ) == [
        ("_hidden", "unread", 0),
        ("a+ b", "written", 2),
        ("big", "written", 300),
        ("c", "written", 2),
        ("none", "empty", 0),
    ]
    assert read_parts("a+ b") == [
        ["file_id,source_line,campo_a", "a+ b,2,x", "a+ b,4,x"]
    ]

    run_export(
        "second", {"big.txt": contents["big.txt"], "c": "HD\nTR\n"}, traceable=False
    )
    assert (
        len(read_parts("big")) > 1
        and [line for part in read_parts("big") for line in part[1:]] == values
    )
    assert read_parts("c") == [] and len(read_parts("a+ b")) == 1


def test_export_writes_small_ordered_part_files_without_staging_or_shuffle(
    spark, configure, plans_run, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": 100})
    values = [str(n * 37 % 1000) for n in range(300)]
    (tmp_path / "big").write_text("\n".join(["HD", *values, "TR"]))
    layout_df = make_table(spark, "layout_rows", layout(("a", 1, 4)))
    settings_before = spark.conf.getAll
    export_each_batch(
        spark, str(tmp_path / "big"), layout_df, str(tmp_path / "out"), False
    )

    (write_plan,) = [plan for plan in plans_run if "MapInArrow" in plan]
    assert "FileScan text" in write_plan and "partitioning" not in write_plan
    parts = [
        part_file.read_text().splitlines()[1:]
        for part_file in sorted(tmp_path.glob("out/*/*.csv"))
    ]
    assert len(parts) > 10 and [line for part in parts for line in part] == values
    assert spark.conf.getAll == settings_before


@pytest.mark.parametrize("session", [{}, LARGE_INPUT_SETTINGS])
def test_report_matches_output_with_blank_long_or_missing_header_and_trailer(
    spark, configure, tmp_path, session
):
    configure({**session, "spark.sql.files.maxPartitionBytes": 40})
    files = {
        "none": [],
        "one": ["HD"],
        "two": ["HD", "TR"],
        "blank": ["HD", "", " \t", "    x", "TR"],
        "blank_ends": ["", "x", "x", ""],
        "long_ends": ["H" * 90, "x", "", "x" * 90, "x", "T" * 90],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    layout_df = make_table(spark, "layout_rows", layout(("a", 1, 1)))
    report_df = export_each_batch(
        spark, str(tmp_path / "in"), layout_df, str(tmp_path / "out")
    )

    expected_line_numbers = {"blank_ends": [2, 3], "long_ends": [2, 4, 5]}
    reported_counts = dict(report_df.select("file_id", "rows_written").collect())
    assert reported_counts == {
        name: len(expected_line_numbers.get(name, [])) for name in files
    }
    part_files = sorted(tmp_path.glob("out/*/*.csv"))
    written_lines = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert written_lines == [
        f"{name},{n},x"
        for name, line_numbers in expected_line_numbers.items()
        for n in line_numbers
    ]


@pytest.mark.parametrize(
    "tasks, in_order",
    [((3, 3, 7), True), ((3, 7, 5), False), ((3, 99_999, 100_000), False)],
)
def test_preserves_file_order_only_if_part_names_sort_in_split_order(
    spark, tasks, in_order
):
    rows = [("a", split, task) for split, task in enumerate(tasks)] + [("b", 0, 0)]
    splits_df = local_table(spark, rows, "path string, split bigint, task int")
    assert _preserves_file_order(splits_df) == in_order


def test_repairs_utf8_mojibake_only_if_decoded_length_matches_layout(spark, tmp_path):
    def to_mojibake(text: str) -> str:
        return text.encode().decode("latin-1")

    raw_lines = [
        to_mojibake("ñu€7"),
        to_mojibake("ñu7"),
        "ñu 7",
        "ab\xc0\xaf7",
        "ab\xed\xa0\x807",
        "Ã±u€7",
    ]
    lines_df = make_table(
        spark, "batch_lines", make_batch_with_header_and_trailer(1, *raw_lines)
    )
    result_df = repair_encoding(
        lines_df, [Field("a", 1, 3), Field("b", 4, 4)], str(tmp_path)
    )
    assert collect_sorted_rows(result_df.drop("file_id")) == [
        (2, "ñu€", "7", "repaired", 2),
        (3, "Ã±u", "7", "suspect", 0),
        (4, "ñu", "7", "unchanged", 0),
        (5, "ab\xc0", "\xaf", "unchanged", 0),
        (6, "ab\xed", "", "unchanged", 0),
        (7, "Ã±u", "€", "unchanged", 0),
    ]
    review_df = spark.read.parquet(str(tmp_path / "review_lines")).select(
        "status", "line_text"
    )
    assert collect_sorted_rows(review_df) == [
        ("repaired", raw_lines[0]),
        ("suspect", raw_lines[1]),
    ]


def test_sample_encoding_classification_matches_python_codecs(spark, data_dirs):
    def classify_with_python(line: str) -> tuple[str, str]:
        try:
            decoded = line.encode("latin-1").decode()
        except UnicodeError:
            decoded = line
        if decoded == line:
            return "unchanged", line
        return ("repaired", decoded) if len(decoded) == 680 else ("suspect", line)

    (lines_df,) = read_tables(spark, data_dirs["sample"], "batch_lines")
    classified_rows = classify_encoding(lines_df, 680).collect()
    assert any(row.status == "repaired" for row in classified_rows)
    assert all(
        (row.status, row.mended) == classify_with_python(row.line_text)
        for row in classified_rows
    )


def test_adjacent_duplicate_sequence_numbers_with_different_counts_form_one_range(
    spark,
):
    sequence_numbers = [3, 3, 4, 4, 4, 5, 9_999_999, 0]
    lines_df = make_table(
        spark,
        "batch_lines",
        make_batch_lines(1, *(make_detail_line(1, seq=n) for n in sequence_numbers)),
    )
    assert collect_sorted_rows(find_sequence_gaps(lines_df)) == [
        (1, 1, 2, "missing", 0),
        (1, 3, 4, "repeated", 5),
        (1, 6, 9_999_998, "missing", 0),
    ]


def test_writes_rejects_quarantined_files_and_payment_exceptions_to_separate_tables(
    spark, tmp_path
):
    def read_output_rows(table_name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / table_name)).select(*columns)
        )

    invalid_line = make_detail_line(3, cents="12")
    valid_lines = [
        make_detail_line(1, sale=1),
        make_detail_line(2, "20250401000000", sale=2),
    ]
    balanced_batch = make_batch_lines(2, "HD", f"TR{0:09}+{0:017}")
    lines_df = make_table(
        spark,
        "batch_lines",
        make_batch_with_header_and_trailer(1, *valid_lines, invalid_line)
        + balanced_batch,
    )
    publish_typed_details(lines_df, str(tmp_path))
    month_partitions = sorted(
        path.name for path in tmp_path.glob("transactions/txn_month=*")
    )
    assert month_partitions == ["txn_month=2025-03", "txn_month=2025-04"]
    assert read_output_rows("rejected_details", "status", "line_text") == [
        ("bad_amount", invalid_line)
    ]

    quarantine_unbalanced_files(lines_df, str(tmp_path))
    assert read_output_rows("held_back_files", "file_id", "status") == [
        (1, "no_trailer")
    ]

    sales_df = make_table(spark, "ventas", [(1, 1, 1, None, 2)])
    products_df = make_table(spark, "productos", [(1, "", 0.5)])
    publish_payment_exceptions(
        get_current_transactions(lines_df), sales_df, products_df, str(tmp_path)
    )
    assert read_output_rows("payment_exceptions", "id_venta", "status") == [
        (2, "unknown_sale")
    ]


def make_fixed_width_lines(num_lines: int) -> tuple[list[str], list[Field]]:
    """Generate lines and their layout: 12 independent fields, alternating words and zero-padded numbers."""
    rng = random.Random(4)
    words = ["ALFA", "BETO", "CU", "DIEZ", ""]
    lines = [
        "".join(f"{rng.choice(words):4}{rng.randrange(1000):06d}" for _ in range(6))
        for _ in range(num_lines)
    ]
    starts = [start + 10 * n for n in range(6) for start in (1, 5)]
    return lines, [Field(f"f{a}", a, b - 1) for a, b in zip(starts, [*starts[1:], 61])]


def test_malformed_records_rank_as_top_anomalies(spark):
    lines, fields = make_fixed_width_lines(1500)
    line_with_tab = lines[3][:16] + "\t" + lines[3][17:]
    malformed_lines = ["x" + lines[0], lines[1][:33], lines[2] + "EXTRA", line_with_tab]
    ranked_df = rank_anomalies(
        make_table(
            spark,
            "batch_lines",
            make_batch_with_header_and_trailer(1, *malformed_lines, *lines),
        ),
        fields,
    )
    ranked_rows = ranked_df.orderBy("place").collect()
    assert [row.place for row in ranked_rows] == list(range(1, 1505))
    assert sorted((row.line_no, row.finding) for row in ranked_rows[:4]) == [
        (2, "shifted"),
        (3, "cut_short"),
        (4, "overlong"),
        (5, "odd_value"),
    ]
    assert [row.first_odd_field for row in ranked_rows if row.line_no == 5] == ["f15"]
    assert {row.finding for row in ranked_rows[4:]} == {"usual"}


def test_inferred_layout_is_usable_by_downstream_jobs(spark):
    lines, fields = make_fixed_width_lines(600)
    inferred_df = infer_layout(
        make_table(
            spark,
            "batch_lines",
            make_batch_with_header_and_trailer(1, *lines, "short", ""),
        )
    )
    assert [field[1:] for field in get_sheet_fields(inferred_df)] == [
        field[1:] for field in fields
    ]
    format_rows = (
        inferred_df.where("sheet = 'Body'")
        .orderBy("row_no")
        .select("formato")
        .collect()
    )
    assert [row.formato for row in format_rows] == ["X(4)", "9(6)"] * 6


def test_infers_same_layout_for_trimmed_and_padded_lines(spark):
    def infer_layout_rows(texts):
        return collect_sorted_rows(
            infer_layout(
                make_table(
                    spark, "batch_lines", make_batch_with_header_and_trailer(1, *texts)
                )
            )
        )

    rng, (lines, fields) = random.Random(5), make_fixed_width_lines(900)
    padded_lines = [
        line + rng.choice(["", "", "", "CU", "ALFA", "BETO"]).ljust(4) for line in lines
    ]
    trimmed_layout = infer_layout_rows(line.rstrip() for line in padded_lines)
    assert trimmed_layout == infer_layout_rows(padded_lines)
    spans = [row[5:7] for row in trimmed_layout if row[0] == "Body"]
    assert spans == [*(field[1:] for field in fields), (61, 64)]


def test_inference_recovers_most_sample_field_boundaries(spark, data_dirs):
    lines_df, layout_df = read_tables(
        spark, data_dirs["sample"], "batch_lines", "layout_rows"
    )
    declared_starts = {field.pos_ini for field in get_sheet_fields(layout_df)}
    inferred_starts = {
        field.pos_ini for field in get_sheet_fields(infer_layout(lines_df))
    }
    assert len(declared_starts & inferred_starts) >= 0.9 * max(
        len(declared_starts), len(inferred_starts)
    )
