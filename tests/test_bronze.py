"""Tests that the bronze layer preserves every row, column and value."""

from datetime import datetime

from cupel import Roles, TableStore, refine_uploads
from cupel.columns import LINEAGE_COLUMNS
from cupel.incremental.bronze_load import load_new_uploads
from cupel.layers import bronze, bronze_uploads
from cupel.plans import bronze_job
from tests import made_up
from tests.comparing import assert_same_rows

NOW = datetime(2026, 1, 1)
STAMP = "2026-01-01T00:00:00Z"


def test_writes_source_tables_merged_table_and_summaries(spark, store):
    customers_df = spark.createDataFrame(
        [(1, "Ann"), (2, "Bob")], "id bigint, name string"
    )
    sources = [
        ("list.csv", customers_df),
        ("list.csv", spark.createDataFrame([], "city string")),
    ]
    with store.commit() as commit:
        merged_df = bronze_job.write_tables(commit, sources, NOW)
    lineage = (STAMP, "uploaded_files", "list.csv", "bronze")
    assert merged_df.columns == ["id", "name", *LINEAGE_COLUMNS, "city"]
    assert_same_rows(
        merged_df, [(1, "Ann", *lineage, None), (2, "Bob", *lineage, None)]
    )
    assert store.read(bronze_job.get_source_table_name(2, "list.csv")).columns == [
        "city",
        *LINEAGE_COLUMNS,
    ]
    assert_same_rows(
        store.read(bronze_job.FILE_SUMMARY),
        [
            (
                1,
                "list.csv",
                2,
                6,
                ["id", "name", *LINEAGE_COLUMNS],
                STAMP,
                "uploaded_files",
            ),
            (2, "list.csv", 0, 5, ["city", *LINEAGE_COLUMNS], STAMP, "uploaded_files"),
        ],
    )
    assert_same_rows(store.read(bronze_job.BATCH_SUMMARY), [(2, 2, 7)])


def test_empty_input_returns_lineage_columns(spark, store):
    with store.commit() as commit:
        from_uploads_df = bronze_job.write_uploads(commit, made_up.uploads(spark))
        from_tables_df = bronze_job.write_tables(commit, [], NOW)
    assert from_tables_df.columns == list(LINEAGE_COLUMNS) and from_tables_df.isEmpty()
    assert (
        set(LINEAGE_COLUMNS) < set(from_uploads_df.columns)
        and from_uploads_df.isEmpty()
    )
    assert_same_rows(store.read(bronze_job.BATCH_SUMMARY), [(0, 0, 4)])


def test_input_columns_are_never_overwritten(spark):
    df = spark.sql("SELECT 1 AS Status, 2 AS status_raw, 3 AS layer")
    row = bronze.stamp(df, "a.csv", NOW).first()
    assert (row.Status_raw_raw, row.status_raw, row.layer_raw, row.layer) == (
        1,
        2,
        3,
        "bronze",
    )


def test_row_order_sorts_by_source_then_position(spark):
    dfs = [
        spark.sql(f"SELECT explode(array({n})) AS n")
        for n in (f"{2**63 - 1}, 5", -(2**63))
    ]
    (_, first_df), (_, second_df) = bronze.assign_row_order(
        [("a", dfs[0]), ("b", dfs[1])], order="n"
    )
    ordered_rows = first_df.union(second_df).orderBy("_row_order").collect()
    assert [row.n for row in ordered_rows] == [5, 2**63 - 1, -(2**63)]


def test_uploads_are_unioned_by_name_and_readable_individually(spark, store):
    files = [("a.csv", b"Id,Status,x,X\n1,open,2,3\n"), ("a.csv", b"a.b,id\n4,5\n")]
    with store.commit() as commit:
        merged_df = bronze_job.write_uploads(commit, made_up.uploads(spark, *files))
    business_df = merged_df.drop(*LINEAGE_COLUMNS, "_row_order", "_sent_columns")
    assert business_df.columns == [
        "upload_id",
        "row_no",
        "id",
        "status_raw",
        "x",
        "a.b",
    ]
    assert_same_rows(
        business_df, [(1, 1, "1", "open", "2", None), (2, 1, "5", None, None, "4")]
    )
    upload_df = bronze_job.read_upload(store, 1)
    assert upload_df.columns[:4] == ["Id", "Status_raw", "x", "X"]
    assert upload_df.first()[:4] == ("1", "open", "2", "3")


def test_wide_file_does_not_drop_columns_of_later_files(spark, store):
    wide_file = ("wide.csv", ",".join(f"c{index}" for index in range(600)).encode())
    uploads_df = made_up.uploads(
        spark, wide_file, ("orders.csv", b"order_id,name,amount\n7,Ann,30\n")
    )
    refine_uploads(uploads_df, store, Roles(imputed=[]))
    incremental_store = TableStore(spark, f"{store.root}-loaded")
    for snapshot_df in (uploads_df.filter("upload_id = 1"), uploads_df):
        load_new_uploads(incremental_store, snapshot_df)
    for table_store in (store, incremental_store):
        merged_df = table_store.read(bronze_job.MERGED).select(
            "c599", "order_id", "name", "amount"
        )
        assert_same_rows(merged_df, [(None, "7", "Ann", "30")])
    assert store.read("gold_entity_summary").first()[:2] == ("ann", 30.0)


def test_renamed_reserved_columns_avoid_name_collisions(spark, store):
    content = b"Status,status_raw,row_no\nvalidated,open,9\n"
    with store.commit() as commit:
        merged_df = bronze_job.write_uploads(
            commit, made_up.uploads(spark, ("a.csv", content))
        )
    for df in (merged_df, bronze_job.read_upload(store, 1)):
        actual_df = df.select("status_raw_raw", "status_raw", "row_no_raw")
        assert_same_rows(actual_df, [("validated", "open", "9")])


def test_distinguishes_empty_cell_from_missing_source_column(spark, store):
    uploads_df = made_up.uploads(
        spark, ("a.csv", b"a,b\n1,\n"), ("b.csv", b"c,a\n2,3\n")
    )
    with store.commit() as commit:
        merged_df = bronze_job.write_uploads(commit, uploads_df)
    with_b_df = bronze_uploads.filter_by_source_column(merged_df, "b")
    assert_same_rows(with_b_df.select("a", "b"), [("1", None)])
    assert bronze_uploads.collect_source_columns(with_b_df) == ["a", "b"]
    assert bronze_uploads.filter_by_source_column(merged_df, "d").isEmpty()
