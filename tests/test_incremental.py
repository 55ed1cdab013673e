"""Incremental jobs match a full rebuild despite repeated, out-of-order or interrupted loads."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from cupel import TableStore
from cupel.incremental import (
    backfill,
    bronze_load,
    current_records,
    daily,
    gold_refresh,
    history,
    replay,
    withdrawal,
)
from cupel.layers import gold
from cupel.plans import bronze_job, silver_job
from cupel.plans.gold_job import write_gold
from cupel.queries import gold_tables, increments
from cupel.sources.feeds import read_feed
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows

RUN_TIMESTAMP_COLUMNS = ("timestamp", "export_timestamp")


def test_split_by_batch_keeps_batches_intact_and_preserves_row_count(spark, odd_folder):
    df = read_feed(spark, odd_folder, "bronze_orders")
    parts = [
        part.select("_ingestion_timestamp").collect()
        for part in backfill.split_by_batch(df)
    ]
    assert len(parts) == 3 and sum(map(len, parts)) == df.count()
    assert max(parts[0]) < min(parts[1]) and max(parts[1]) < min(parts[2])


def test_bronze_load_skips_duplicate_files_and_evolves_schema(
    spark, store, stopped_halfway
):
    files = [
        ("a.txt", b"x\n1\n"),
        ("a.csv", b"x\n1\n"),
        ("b.csv", b"x\n1\n"),
        ("a.csv", b"y\n2\n"),
    ]
    bronze_load.load_new_uploads(store, made_up.uploads(spark, *files[:2]))
    with stopped_halfway():
        bronze_load.load_new_uploads(store, made_up.uploads(spark, *files))
    for _ in range(2):
        bronze_load.load_new_uploads(store, made_up.uploads(spark, *files))
    assert store.version == 2
    assert_same_rows(
        store.read(bronze_load.LEDGER).drop("file_name", "digest"),
        [
            (1, "unsupported", None, 0),
            (2, "loaded", None, 1),
            (3, "resent", 2, 0),
            (4, "loaded", None, 1),
        ],
    )
    assert_same_rows(
        store.read(bronze_job.MERGED).select("x", "y"), [("1", None), (None, "2")]
    )


def test_upsert_handles_out_of_order_overlapping_and_interrupted_loads(
    spark, store, odd_folder, stopped_halfway
):
    df = read_feed(spark, odd_folder, "bronze_orders")
    first, _, last = backfill.split_by_batch(df)
    current_records.merge_batches(store, last)
    with stopped_halfway():
        current_records.merge_batches(store, first)
    for increment in (df, first):
        current_records.merge_batches(store, increment)
    current_df = store.read(current_records.CURRENT_TABLE)
    assert_matches_sql(current_df, increments.SILVER_UPSERT_ORDERS_SQL, odd_folder)
    non_null_keys_df = df.dropna(
        subset=["order_id", "customer_id", "store_id", "product_id"]
    )
    quarantined_df = store.read(current_records.QUARANTINE_TABLE).drop("error_reason")
    assert_same_rows(quarantined_df, df.exceptAll(non_null_keys_df))


def test_history_creates_scd2_version_for_each_change(spark, store, stopped_halfway):
    def merge(*rows):
        schema = "_row_order int, _ingestion_timestamp string, id int, name string, city string"
        history.merge_batches(
            store, spark.createDataFrame(rows, schema), "id", ["name", "city"]
        )

    merge(
        (1, "b", 7, "Ann", None), (2, "b", 7, "Ann", "ignored"), (3, "b", 8, "Bob", "X")
    )
    changes = (
        (4, "c", 7, " ANN", None),
        (5, "d", 7, "Ann", "Y"),
        (6, "e", 7, "Ann", None),
    )
    with stopped_halfway():
        merge(*changes)
    merge(*changes, (7, "e", 8, "Bob", "X"))
    merge(*changes)
    assert_same_rows(
        store.read(history.HISTORY_TABLE),
        [
            (7, 1, "ann", None, "b", "d", False),
            (7, 2, "ann", "Y", "d", "e", False),
            (7, 3, "ann", None, "e", None, True),
            (8, 1, "bob", "X", "b", None, True),
        ],
    )
    with pytest.raises(ValueError, match="too late"):
        merge((8, "a", 7, "Ann", None))


def test_gold_refresh_handles_out_of_order_overlapping_and_interrupted_loads(
    spark, store, odd_folder, stopped_halfway
):
    df = read_feed(spark, odd_folder, "silver_receipts")
    first, _, last = backfill.split_by_batch(df)
    gold_refresh.apply_increment(store, last, "receipt_id")
    with stopped_halfway():
        gold_refresh.apply_increment(store, first, "receipt_id")
    for increment in (df, first):
        gold_refresh.apply_increment(store, increment, "receipt_id")
    summary_df = store.read(gold.ENTITY_SUMMARY)
    assert_matches_sql(summary_df, increments.GOLD_INCREMENTAL_REFRESH_SQL, odd_folder)
    assert store.version == 2
    assert store.read(gold.FACTS).count() == df.select("receipt_id").distinct().count()


def test_resent_receipt_is_retracted_from_previous_entity(spark, store):
    schema = "_row_order int, id int, name string, amount double, date string"
    initial = [
        (1, 1, "A", 5.0, "2024-01-01"),
        (2, 2, "B", 6.0, "2024-01-01"),
        (3, 3, "B", 1.0, None),
    ]
    updates = [(4, 1, "C", 7.0, None), (5, 2, "C", 1.0, None)]
    for rows in (initial, updates):
        gold_refresh.apply_increment(store, spark.createDataFrame(rows, schema), "id")
    summary_df = store.read(gold.ENTITY_SUMMARY).select(
        "entity_id", "total_revenue", "first_seen"
    )
    assert_same_rows(summary_df, [("B", 1.0, None), ("C", 8.0, None)])


def test_correcting_extreme_amounts_restores_exact_total(spark, store):
    schema = "_row_order int, id int, name string, amount double"
    # The first value is a fake card number entered in the wrong field.
    bad_amounts = [4111111111111111.0, 1e300, float("inf"), float("-inf")]
    initial = [
        (0, 0, "A", 19.35),
        *[(n, n, "A", amount) for n, amount in enumerate(bad_amounts, start=1)],
    ]
    for rows in (initial, [(10 + n, n, "A", 1.0) for n in range(1, 5)]):
        gold_refresh.apply_increment(store, spark.createDataFrame(rows, schema), "id")
    assert store.read(gold.ENTITY_SUMMARY).first().total_revenue == 23.35


def test_restate_is_append_only_and_matches_daily_metrics(
    spark, store, odd_folder, stopped_halfway
):
    first, last = backfill.split_by_batch(
        read_feed(spark, odd_folder, "silver_receipts"), 2
    )
    daily.restate(store, first)
    initial_revisions = set(store.read(daily.REVISIONS_TABLE).collect())
    with stopped_halfway():
        daily.restate(store, last)
    for increment in (last, last, first):
        daily.restate(store, increment)
    assert initial_revisions < set(store.read(daily.REVISIONS_TABLE).collect())
    current_df = gold.with_trend(store.read(daily.CURRENT))
    assert_matches_sql(current_df, gold_tables.GOLD_DAILY_METRICS_SQL, odd_folder)
    rewritten_df = spark.read.parquet(store.locations(daily.CURRENT)[-1]).select(
        "metric_date"
    )
    assert_same_rows(
        rewritten_df, last.select(F.col("sale_date").cast("date")).dropna().distinct()
    )


def test_withdraw_files_matches_full_rebuild(spark, store, odd_folder, stopped_halfway):
    df = read_feed(spark, odd_folder, "silver_receipts")
    rebuilt_store = TableStore(spark, f"{store.root}-rebuilt")
    with store.commit() as commit, rebuilt_store.commit() as rebuild_commit:
        write_gold(commit, df, file_format="csv")
        write_gold(rebuild_commit, df.filter("source_file = 'a.csv'"))
    files_df = spark.sql(
        "SELECT explode(array('A.csv', 'é b', 'never sent')) AS source_file"
    )
    with stopped_halfway():
        withdrawal.withdraw_files(store, files_df)
    for _ in range(2):
        withdrawal.withdraw_files(store, files_df)
    assert store.version == 2
    for name in rebuilt_store.names:
        parquet_df = spark.read.parquet(*store.locations(name))
        assert_same_rows(
            parquet_df.drop(*RUN_TIMESTAMP_COLUMNS),
            rebuilt_store.read(name).drop(*RUN_TIMESTAMP_COLUMNS),
        )
    assert_same_rows(store.read(f"{gold.KPIS}.csv"), store.read(gold.KPIS))
    withdrawn_df = df.filter("source_file <> 'a.csv'").groupBy("source_file").count()
    assert_same_rows(store.read(withdrawal.WITHDRAWN_FILES), withdrawn_df)


def test_quarantine_replay_loads_each_repaired_row_once(spark, store, stopped_halfway):
    # These email addresses are synthetic test data.
    ann_email = "ann@example.com"
    shared_email = "office@example.com"
    contacts = [(7, ann_email), (7, shared_email), (8, shared_email)]
    people_df = spark.createDataFrame(contacts, "buyer_id int, email string")
    rows = [
        (1, None, ann_email, 5.0),
        (1, 7, None, 4.0),
        (2, None, " ANN@example.com ", None),
        (2, None, ann_email, 9.0),
        (3, None, shared_email, 1.0),
        (None, None, ann_email, 1.0),
    ]
    bronze_df = spark.createDataFrame(
        [(row_order, *row) for row_order, row in enumerate(rows, start=1)],
        "_row_order int, id int, buyer_id int, email string, price double",
    ).withColumn("_ingestion_timestamp", F.lit("monday"))
    with store.commit() as commit:
        write_gold(commit, silver_job.write_silver(commit, bronze_df))
    repair = partial(replay.fill_from_email, people=people_df, key="buyer_id")
    with stopped_halfway():
        replay.replay_quarantine(store, bronze_df, repair)
    for _ in range(2):
        replay.replay_quarantine(store, bronze_df, repair)

    assert store.version == 2
    valid_df = store.read(silver_job.VALID).select(
        "_row_order", "buyer_id", "price", "error_reason"
    )
    assert_same_rows(valid_df, [(2, 7, 4.0, ""), (3, 7, 4.0, "Imputed price")])
    quarantined_df = store.read(silver_job.REJECTED)
    assert_same_rows(
        quarantined_df.select("_row_order", "kept_row_order", "error_reason"),
        [
            (1, 2, "Duplicate record"),
            (4, 3, "Duplicate record"),
            (5, None, "NULL in primary key 'buyer_id'"),
            (6, None, "NULL in primary key 'id'"),
        ],
    )
    assert store.read(silver_job.QUALITY_SUMMARY).first().total_records == 2
    assert (
        store.read(gold.FACTS).count(),
        store.read(gold.KPIS).first().total_revenue,
    ) == (2, 8.0)
