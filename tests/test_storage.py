"""Tests for file formats, the table store, manifests and scratch storage."""

import json
from datetime import date, datetime
from functools import partial
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cupel.plans.exports import export_table
from cupel.storage.formats import CSV, JSON, PARQUET, write_files
from cupel.storage.manifest import build_manifest
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize, make_scratch_path
from cupel.storage.store import Commit, TableStore
from tests.comparing import assert_same_rows
from tests.made_up import NAN

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, value string")


def publish(store: TableStore, name: str, df, file_format: str = PARQUET) -> list[str]:
    with store.commit() as commit:
        commit.replace(name, df, file_format)
    return store.locations(name)


def test_csv_round_trip_preserves_strings(spark, store):
    tokens = ['"', "\\", ",", "\n", "\r", " ", "#", "\0", chr(0xFEFF), "é", "NA"]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(tokens, repeat=length)
    ]
    rows = [(text, number, text) for number, text in enumerate([*texts, "x" * 200_000])]
    df = spark.createDataFrame(rows, "first string, number int, last string")
    assert_same_rows(export_table(df, store.root, "texts", CSV).rows, rows)


def test_csv_writes_null_empty_and_nan_as_empty_fields(spark, store):
    df = spark.createDataFrame(
        [(None, "", NAN, 1)], "a string, b string, c double, d int"
    )
    path, exported_df = export_table(df.coalesce(1), store.root, "gaps", CSV)
    assert [file.read_text() for file in Path(path).glob("*.csv")] == [
        "a,b,c,d\n,,,1\n"
    ]
    assert_same_rows(exported_df, [(None, None, None, 1)])


def test_single_column_csv_preserves_blank_rows(spark, store):
    rows = [(None,), (" ",), ("x",)]
    df = spark.createDataFrame(rows, "a string")
    assert_same_rows(export_table(df, store.root, "a", CSV).rows, rows)


@pytest.mark.parametrize("file_format", [PARQUET, CSV, JSON])
def test_round_trip_preserves_typed_values(spark, store, file_format):
    rows = [
        (
            2**63 - 1,
            0.1,
            True,
            date(2024, 3, 7),
            datetime(2018, 11, 4, 0, 30),
            ["a", 'b"'],
        )
    ]
    df = spark.createDataFrame(
        rows,
        "`a.b` bigint, b double, c boolean, d date, e timestamp_ntz, f array<string>",
    )
    assert_same_rows(export_table(df, store.root, "typed", file_format).rows, rows)


def test_json_writes_explicit_nulls_and_truncates_timestamps_to_seconds(spark, store):
    rows = [(None, "", NAN, datetime(2024, 3, 7, 14, 5, 0, 999_999))]
    df = spark.createDataFrame(rows, "a string, b string, c double, d timestamp_ntz")
    (file,) = Path(export_table(df.coalesce(1), store.root, "j", JSON).path).glob(
        "*.json"
    )
    record = json.loads(file.read_text())
    assert record == {"a": None, "b": "", "c": None, "d": "2024-03-07 14:05:00"}


def test_external_readers_see_latest_successful_export(spark, tmp_path, pairs):
    exports = [
        export_table(pairs((n, "x")), str(tmp_path), "table", PARQUET) for n in (1, 2)
    ]
    failing_df = spark.range(1).selectExpr("int(raise_error('disk full')) AS key")
    with pytest.raises(Exception, match="disk full"):
        export_table(failing_df, str(tmp_path), "table", PARQUET)
    assert {export.path for export in exports} == {f"{tmp_path}/table"}
    assert pq.read_table(tmp_path / "table")["key"].to_pylist() == [2]


def test_export_does_not_overwrite_unrelated_directory(tmp_path, pairs):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileExistsError):
        export_table(pairs(), str(tmp_path), "table", PARQUET)


@pytest.mark.parametrize(
    ("name", "file_format"), [("../up", CSV), ("_commits", CSV), ("a", "xml")]
)
def test_export_rejects_invalid_names_and_formats(store, pairs, name, file_format):
    with pytest.raises(ValueError):
        export_table(pairs(), store.root, name, file_format)


def test_failed_write_rolls_back_commit(spark, store, pairs):
    publish(store, "a", pairs((1, "old")))
    with pytest.raises(Exception, match="disk full"), store.commit() as commit:
        commit.replace("a", pairs((2, "new")))
        commit.marks["done"] = True
        commit.replace(
            "b", spark.range(1).selectExpr("int(raise_error('disk full')) AS x")
        )
    for handle in (store, TableStore(spark, store.root)):
        assert (handle.names, handle.marks) == (["a"], {})
        assert_same_rows(handle.read("a"), [(1, "old")])


def test_second_concurrent_writer_to_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        slow_commit.marks["winner"] = "slower"
        with TableStore(spark, store.root).commit() as fast_commit:
            fast_commit.marks["winner"] = "faster"
    assert TableStore(spark, store.root).marks == {"winner": "faster"}


def test_new_store_instance_loads_latest_commit(spark, store):
    for number in range(12):
        with store.commit() as commit:
            commit.marks["number"] = number
        assert TableStore(spark, store.root).marks == {"number": number}


def test_append_allows_new_columns_but_rejects_type_changes(store, pairs):
    with store.commit() as commit:
        commit.append("t", pairs((1, "a")))
        commit.append("t", pairs((2, "b")).selectExpr("true AS extra", "key"))
        with pytest.raises(TypeError, match="'key'"):
            commit.append("t", pairs((3, "c")).selectExpr("value AS key"))
    assert_same_rows(store.read("t"), [(1, "a", None), (2, None, True)])


@pytest.mark.parametrize("max_changes", [2, 32])
def test_upserts_and_deletes_match_dict_semantics(
    store, pairs, monkeypatch, max_changes
):
    monkeypatch.setattr(Commit, "MAX_CHANGES", max_changes)
    expected = {}
    steps = [
        ([1, 2, 3, None], []),
        ([2, 4], []),
        ([None], [1, 4]),
        ([1, 3], [3]),
        ([], [2, 9]),
    ]
    for step, (upserted, deleted) in enumerate(steps):
        rows = dict.fromkeys(upserted, f"step {step}")
        deleted_keys_df = pairs(*dict.fromkeys(deleted).items()).select("key")
        with store.commit() as commit:
            commit.upsert("t", pairs(*rows.items()), ["key"], deleted_keys_df)
        expected = {
            key: value for key, value in expected.items() if key not in deleted
        } | rows
        assert_same_rows(store.read("t"), expected.items())
    keys_df = pairs((3, None), (3, None), (2, None)).select("key")
    assert_same_rows(store.lookup("t", keys_df), [(3, "step 3")])


def test_upsert_writes_only_changed_rows_and_compaction_yields_plain_parquet(
    spark, store, pairs
):
    publish(store, "t", pairs((1, "a"), (2, "b")))
    with store.commit() as commit:
        commit.upsert("t", pairs((2, "c")), ["key"])
    assert spark.read.parquet(store.locations("t")[-1]).count() == 1
    with store.commit() as commit:
        commit.compact("t")
    assert_same_rows(spark.read.parquet(*store.locations("t")), [(1, "a"), (2, "c")])


def test_lookup_prunes_by_key_and_shuffles_stored_rows_once(
    spark, store, as_if_large, capsys
):
    publish(store, "t", spark.range(100_000))
    with store.commit() as commit:
        commit.delete("t", spark.range(99_999, 100_000))
    keys_df = materialize(
        spark.sql("SELECT explode(array(5L, 99990L, 99999L)) AS id"), "wanted"
    )
    assert store.read_span("t", keys_df).count() < 20
    matched_df = store.lookup("t", keys_df)
    matched_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("FileScan") == 3
    assert_same_rows(matched_df, [(5,), (99_990,)])


def test_partitioned_write_does_not_buffer_entire_input(spark, store):
    root = Path(store.root)

    def add_part_file_count(batches):
        for batch in batches:
            yield batch.assign(files=len(list(root.rglob("part-*"))))

    df = spark.range(1_200_000, numPartitions=1)
    df = df.mapInPandas(add_part_file_count, "id bigint, files bigint")
    with store.commit() as commit:
        path = commit.write_split("t", df, {"third": F.col("id") % 3})
    grouped = spark.read.parquet(path).groupBy("third", F.col("id") % 3)
    expected = [(partition, partition, 400_000, 3) for partition in range(3)]
    assert_same_rows(grouped.agg(F.count("*"), F.max("files")), expected)


def test_partitioned_write_supports_more_partitions_than_max_open_files(spark, store):
    with store.commit() as commit:
        path = commit.write_split("t", spark.range(100), {"rest": F.col("id") % 20})
    assert_same_rows(
        spark.read.parquet(path), [(number, number % 20) for number in range(100)]
    )


def test_concurrent_or_failed_partitioned_writes_preserve_session_conf(
    spark, configure, tmp_path
):
    configure({MAX_OPEN_FILES_KEY: 2})
    df = spark.range(10).withColumn("half", F.col("id") % 2)
    writes = [
        partial(write_files, df, str(tmp_path / name), PARQUET, ["half"])
        for name in "abc"
    ]
    run_concurrently(spark, *writes)
    with pytest.raises(AnalysisException, match="already exists"):
        writes[0]()
    assert spark.conf.get(MAX_OPEN_FILES_KEY) == "2"
    for name in "abc":
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), df)


def test_manifest_reports_row_counts_and_file_sizes(store, pairs):
    (path,) = publish(store, "full", pairs((1, "two\nlines"), (2, None)), CSV)
    with store.commit() as commit:
        commit.leave_empty("none", pairs().schema)
    size = sum(file.stat().st_size for file in Path(path).glob("part-*"))
    expected = [("full", path, 2, size, "success"), ("none", None, 0, 0, "skipped")]
    assert_same_rows(build_manifest(store), expected)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")
