"""Tests for file I/O, output publishing and the state store."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from acopio.session import run_in_parallel
from acopio.sources import filesystem
from acopio.sources.delimited import (
    read_csv,
    read_exact_csv,
    write_csv,
    write_exact_csv,
)
from acopio.sources.latin1 import read_lines
from acopio.sources.outputs import (
    finish_publishing,
    replacing,
    replacing_together,
    write_table,
)
from acopio.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    release,
    scratch_folder,
    scratch_scope,
)
from acopio.sources.store import (
    Snapshot,
    StoredTable,
    bucket_partition_expr,
    text_partition_expr,
    make_sum_combiner,
    transaction,
)
from acopio.sources.tables import SchemaError, local_table, read_checked_table
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, collect_sorted_rows

TOTALS = StoredTable(
    "totals",
    "name string, total bigint",
    {"initial": text_partition_expr("left(name, 1)")},
    combine=make_sum_combiner("name"),
)
text = st.none() | st.text(' ,"\\\r\n\t#Nañ😀﻿\x1c', max_size=6)
text_lists = st.lists(text, min_size=30, max_size=60)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(text_lists)
def test_csv_round_trips(spark, values):
    schema = "first string, n int, last string"
    rows = [
        (value, n, value)
        for n, value in enumerate([*values, "", "\\N", "a\rb", "\r\n", '""'])
    ]
    rows.append(("%0A %25\n%", -1, "%%0D"))
    exact_dir = scratch_folder(spark, "exact")
    plain_dir = scratch_folder(spark, "plain")
    write_exact_csv(local_table(spark, rows, schema), exact_dir)
    assert_same_rows(read_exact_csv(spark, exact_dir, schema), rows)
    assert write_csv(local_table(spark, rows, schema), plain_dir) == len(rows)
    empty_as_null_rows = [(first or None, n, last or None) for first, n, last in rows]
    assert_same_rows(read_csv(spark, plain_dir, schema), empty_as_null_rows)


def test_reads_external_csv_with_unescaped_newlines(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(b'n,name\n1,"two\nlines %0A"\n')
    df = read_exact_csv(
        spark, str(tmp_path / "file.csv"), "n int, name string", escaped=False
    )
    assert collect_sorted_rows(df) == [(1, "two\nlines %0A")]


def test_csv_uses_minimal_quoting(spark, tmp_path):
    rows = [("#a", " b\\ ", 'c"d', "e,f", "", None)]
    schema = "a string, b string, c string, d string, e string, f string"
    write_csv(local_table(spark, rows, schema), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_bytes() == b'a,b,c,d,e,f\n#a, b\\ ,"c""d","e,f",,\n'


def test_single_column_csv_preserves_empty_records(spark, tmp_path):
    write_csv(
        local_table(spark, [("a",), ("",), (None,)], "only string"),
        str(tmp_path / "out"),
    )
    assert read_csv(spark, str(tmp_path / "out"), "only string").count() == 3


@pytest.mark.parametrize("split_bytes", [64, 2**27])
def test_line_numbers_are_independent_of_input_splits(
    spark, configure, tmp_path, split_bytes
):
    configure(
        {**LARGE_INPUT_SETTINGS, "spark.sql.files.maxPartitionBytes": split_bytes}
    )
    lines = [
        f"{n} señal\x85" + "x" * (n * 7 % 150) if n % 9 else "" for n in range(1, 40)
    ]
    contents = {"lf": "\n".join(lines) + "\n", "crlf": "\r\n".join(lines), "empty": ""}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode("latin-1"))
    df = read_lines(spark, str(tmp_path)).withColumn(
        "path", F.substring_index("path", "/", -1)
    )
    expected = [
        (name, n, 39, line)
        for name in ("lf", "crlf")
        for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(df, expected)


def test_read_lines_logs_hidden_files_and_preserves_session_config(
    spark, tmp_path, caplog
):
    for name, content in {
        "_late.txt": b"x\n",
        "_SUCCESS": b"",
        "usual.txt": b"y\n",
    }.items():
        (tmp_path / name).write_bytes(content)
    settings_before = spark.conf.getAll
    assert collect_sorted_rows(
        read_lines(spark, str(tmp_path)).select("line_text")
    ) == [("y",)]
    assert "_late.txt is hidden" in caplog.text and "_SUCCESS" not in caplog.text
    assert spark.conf.getAll == settings_before


def test_line_numbering_raises_if_input_splits_change_between_scans(
    spark, configure, tmp_path
):
    (tmp_path / "file").write_bytes(b"a line\n" * 100)
    lines = read_lines(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": 200})
    with pytest.raises(Exception, match="read differently the second time"):
        lines.where("line_no > 1 AND line_no < line_count").collect()


def test_overwrite_is_atomic_and_archives_previous_output(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(KeyboardInterrupt), replacing(
        spark, str(tmp_path), "numbers"
    ) as staging_dir:
        spark.range(1).write.parquet(staging_dir)
        raise KeyboardInterrupt
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3
    assert write_table(spark.range(5), str(tmp_path), "numbers").count() == 5
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("_replaced/*/numbers"))).count() == 3
    )


@pytest.mark.parametrize("moves_made", range(6))
def test_multi_output_publish_is_all_or_nothing_after_recovery(
    spark, tmp_path, moves_made
):
    def publish(content):
        with replacing_together(spark, str(tmp_path)) as staging_dir:
            for name in "ab":
                Path(staging_dir, name).mkdir(parents=True)
                Path(staging_dir, name, "data").write_text(content)

    def move_or_interrupt(
        *args, move=filesystem.move, remaining_moves=iter(range(moves_made))
    ):
        if next(remaining_moves, None) is None:
            raise KeyboardInterrupt
        move(*args)

    publish("old")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "move", move_or_interrupt)
        publish("new")
    finish_publishing(spark, str(tmp_path))
    expected = "new" if moves_made else "old"
    assert [(tmp_path / name / "data").read_text() for name in "ab"] == [expected] * 2


@pytest.fixture
def jvm_calls(spark, monkeypatch):
    """Record Py4J commands sent to the JVM, excluding background garbage collection commands."""
    client = spark.sparkContext._gateway._gateway_client
    commands = []

    def record_and_send(command, *args, send=client.send_command, **kwargs):
        if not command.startswith("m\n"):
            commands.append(command)
        return send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    return commands


def test_directory_listing_avoids_per_file_jvm_calls(spark, tmp_path, jvm_calls):
    names = sorted(["a, b%20+ñ.txt", "two\nlines", *map(str, range(200))])
    for name in names:
        (tmp_path / name).touch()
    assert filesystem.list_names(spark, str(tmp_path)) == names
    assert (
        sorted(file.name for file in filesystem.list_files(spark, str(tmp_path)))
        == names
    )
    assert 0 < len(jvm_calls) < len(names)


def test_publishing_uses_few_jvm_calls_per_new_output(spark, tmp_path, jvm_calls):
    names = [f"file={n}" for n in range(200)]
    (tmp_path / names[7]).write_text("old")
    with replacing_together(spark, str(tmp_path)) as staging_dir:
        Path(staging_dir).mkdir(parents=True)
        for name in names:
            Path(staging_dir, name).write_text(name)
    assert 0 < len(jvm_calls) < 5 * len(names)
    assert [(tmp_path / name).read_text() for name in names] == names
    assert [
        archived_file.read_text() for archived_file in tmp_path.glob("_replaced/*/*")
    ] == ["old"]


def test_csv_parts_can_be_written_without_checksum_files(spark, tmp_path):
    df = spark.range(3).selectExpr("id AS part", "id * 2 AS value")
    assert write_csv(df, str(tmp_path / "out"), ["part"], checksum_files=False) == 3
    contents = sorted(file.read_text() for file in tmp_path.glob("out/part=*/*"))
    assert contents == ["value\n0\n", "value\n2\n", "value\n4\n"]


def test_read_checked_table_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = spark.sql("SELECT 1L AS id_producto, '5' AS precio")
    invalid_df.write.parquet(str(tmp_path / "productos.parquet"))
    with pytest.raises(
        SchemaError, match="nombre_producto .* missing; precio .* but is string"
    ):
        read_checked_table(spark, str(tmp_path), "productos")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def exists(df) -> bool:
    return Path(urlparse(df.inputFiles()[0]).path).exists()


def test_cleanup_deletes_intermediates_and_release_rejects_untracked_tables(spark):
    intermediates = []
    result = materialize_with_cleanup(
        spark,
        lambda: intermediates.append(materialize(spark.range(2))) or intermediates[0],
    )
    assert result.count() == 2 and not exists(intermediates[0])
    with pytest.raises(KeyError):
        release(spark.read.parquet(*result.inputFiles()))
    assert exists(result)
    release(result)
    assert not exists(result)


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(spark.range(1)))
        assert exists(scoped_df)
    assert exists(outer_df) and not exists(scoped_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def add(store, *rows):
    store.append(TOTALS, local_table(store.spark, rows, TOTALS.schema))


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    with transaction(spark, str(tmp_path)) as store:
        add(store, ("ana", 1), ("beto", 2), ("", 3), (None, 4), ("/=%", 5), ("ñu", 6))
    paths_before = set(Snapshot(spark, str(tmp_path)).live_paths())
    with transaction(spark, str(tmp_path)) as store:
        add(store, ("ana", 10), (None, 10), ("ñu", 10), ("ceci", 10))

    snapshot = Snapshot(spark, str(tmp_path))
    assert paths_before < set(snapshot.live_paths())
    expected = [
        ("ana", 11),
        ("beto", 2),
        ("", 3),
        (None, 14),
        ("/=%", 5),
        ("ñu", 16),
        ("ceci", 10),
    ]
    assert_same_rows(snapshot.read(TOTALS), expected)


def make_totals_df(spark, num_rows: int):
    numbers = spark.range(num_rows, numPartitions=8)
    return numbers.selectExpr("'a' || md5(string(id)) AS name", "id AS total")


def test_compaction_merges_small_writes_and_skips_earlier_large_write(spark, tmp_path):
    with transaction(spark, str(tmp_path)) as store:
        store.append(TOTALS, make_totals_df(spark, 5000))
        (large_write_path,) = store.live_paths()
        for total, expected_path_count in enumerate([2, 3, 4, 2, 3], 1):
            add(store, ("ana", 1))
            assert collect_sorted_rows(store.read(TOTALS).where("name = 'ana'")) == [
                ("ana", total)
            ]
            assert (
                len(store.live_paths()) == expected_path_count
                and large_write_path in store.live_paths()
            )


def test_bucket_count_scales_with_data_size_and_rebucketing_is_lossless(
    spark, configure, tmp_path
):
    def check_rows_and_count_buckets(store) -> int:
        assert_same_rows(store.read(bucketed_table), make_totals_df(spark, 5000))
        return len({Path(path).name for path in store.live_paths()})

    bucketed_table = replace(TOTALS, folders={"bucket": bucket_partition_expr("name")})
    configure({"spark.acopio.store.folderBytes": 20_000})
    with transaction(spark, str(tmp_path)) as store:
        store.append(bucketed_table, make_totals_df(spark, 5000))
    assert check_rows_and_count_buckets(Snapshot(spark, str(tmp_path))) == 16
    with transaction(spark, str(tmp_path)) as store:
        store.rebucket(bucketed_table, 3)
    assert check_rows_and_count_buckets(Snapshot(spark, str(tmp_path))) == 3


def test_large_partition_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"})
    with transaction(spark, str(tmp_path)) as store:
        store.append(TOTALS, make_totals_df(spark, 5000))
        (partition_dir,) = store.live_paths()
    assert len(list(Path(partition_dir).glob("*.parquet"))) >= 4


def test_range_lookup_prunes_non_overlapping_files(spark, tmp_path):
    ordered_table = StoredTable("numbers", "id bigint", ordered_by="id")
    with transaction(spark, str(tmp_path)) as store:
        for start_id in (0, 10, 20):
            store.append(
                ordered_table, spark.range(start_id, start_id + 10, numPartitions=1)
            )
        _, stored_df = store.near(ordered_table, spark.range(12, 15))
        assert (
            collect_sorted_rows(stored_df) == [(12,), (13,), (14,)]
            and len(stored_df.inputFiles()) == 1
        )


def test_interrupted_transaction_commits_no_changes(spark, tmp_path):
    with transaction(spark, str(tmp_path)) as store:
        add(store, ("ana", 1))
    with pytest.raises(KeyboardInterrupt), transaction(spark, str(tmp_path)) as store:
        add(store, ("ana", 1))
        store.properties["seen"] = True
        assert collect_sorted_rows(store.read(TOTALS)) == [("ana", 2)]
        raise KeyboardInterrupt
    snapshot = Snapshot(spark, str(tmp_path))
    assert (collect_sorted_rows(snapshot.read(TOTALS)), snapshot.properties) == (
        [("ana", 1)],
        {},
    )


def test_second_commit_of_concurrent_transactions_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), transaction(spark, str(tmp_path)) as slow_txn:
        add(slow_txn, ("slow", 1))
        with transaction(spark, str(tmp_path)) as fast_txn:
            add(fast_txn, ("fast", 1))
    assert collect_sorted_rows(Snapshot(spark, str(tmp_path)).read(TOTALS)) == [
        ("fast", 1)
    ]
