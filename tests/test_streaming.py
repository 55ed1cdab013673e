"""Tests that streaming jobs process each row exactly once across failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cupel.incremental import backfill
from cupel.layers.gold import DAILY_METRICS, LIFETIME_VALUE
from cupel.plans import bronze_job, silver_job
from cupel.queries import streams
from cupel.sources.feeds import read_feed
from cupel.storage.folders import Folder
from cupel.streaming import bronze, gold, silver, sink
from cupel.streaming.landing import read_landing, replay
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture
def replay_with_stops(store, monkeypatch):
    """Replay three batches, injecting one failure just before a commit and one just after."""
    original_publish_text = Folder.publish_text

    def fail_before_commit(*_):
        raise OSError("stopped")

    def fail_after_commit(*args):
        original_publish_text(*args)
        raise OSError("stopped")

    def run(batches, job):
        for batch_df, failing_publish in zip(
            batches, (fail_before_commit, fail_after_commit)
        ):
            with monkeypatch.context() as patch:
                patch.setattr(Folder, "publish_text", failing_publish)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    replay([batch_df], store, job)
        replay(batches[2:], store, job)

    return run


@pytest.fixture
def portions(spark, odd_folder):
    return lambda feed: backfill.split_by_range(
        read_feed(spark, odd_folder, feed), "_row_order"
    )


def test_uploads_are_appended_exactly_once_with_schema_evolution(
    spark, store, replay_with_stops
):
    files = [("a.csv", b"x\n1\n"), ("b.pdf", b"x"), ("c.csv", b"Y,x\n2,3\n")]
    batches = [
        made_up.uploads(spark, file, first_id=index) for index, file in enumerate(files)
    ]
    replay_with_stops(batches, bronze.ingest_uploads)
    assert_same_rows(
        store.read(bronze_job.MERGED).select("x", "y"), [("1", None), ("3", "2")]
    )
    skipped_df = store.read(bronze_job.SKIPPED).select("file_name", "status")
    assert_same_rows(skipped_df, [("b.pdf", "unsupported")])


def test_every_order_line_is_routed_to_silver_or_quarantine(
    spark, store, odd_folder, portions, replay_with_stops
):
    replay_with_stops(portions("bronze_orders"), silver.clean_rows)
    assert_matches_sql(
        store.read(silver_job.MERGED), streams.STREAM_SILVER_ORDERS_SQL, odd_folder
    )
    output_dfs = map(
        store.read, (silver_job.VALID, silver_job.INVALID, silver_job.REJECTED)
    )
    actual = [row for df in output_dfs for row in df.select("_row_order").collect()]
    assert_same_rows(
        actual, read_feed(spark, odd_folder, "bronze_orders").select("_row_order")
    )


def test_late_update_does_not_overwrite_newer_row(
    store, odd_folder, portions, replay_with_stops
):
    replay_with_stops(portions("bronze_customers")[::-1], silver.keep_latest_valid)
    latest_df = store.read(silver.LATEST_VALID)
    assert_matches_sql(latest_df, streams.STREAM_CUSTOMER_UPSERT_SQL, odd_folder)
    rejected_rows = store.read(silver.REJECTED_UPDATES).collect()
    assert len({row._row_order for row in rejected_rows}) == len(rejected_rows)
    reasons = {row.error_reason for row in rejected_rows}
    assert {"NULL in primary key 'customer_id'", "Invalid email format"} <= reasons
    assert "" not in reasons


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (gold.keep_daily_metrics, DAILY_METRICS, streams.STREAM_DAILY_METRICS_SQL),
        (gold.keep_lifetime_values, LIFETIME_VALUE, streams.STREAM_LIFETIME_VALUE_SQL),
        (
            gold.monitor_quality,
            gold.QUALITY_MONITOR,
            streams.STREAM_QUALITY_MONITOR_SQL,
        ),
    ],
    ids=["daily", "lifetime", "quality"],
)
def test_streaming_metrics_match_batch_results(
    store, odd_folder, portions, replay_with_stops, job, table, statement
):
    replay_with_stops(portions("silver_receipts")[::-1], job)
    assert_matches_sql(store.read(table), statement, odd_folder)


def test_single_partition_input_is_distributed_across_tasks(spark, store):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS note"
    )
    row_counts = []

    def count_by_partition(_, batch_df):
        row_counts.extend(
            n for _, n in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    replay(
        [df],
        store,
        lambda stream, store: sink.start(stream, store, "n", count_by_partition),
    )
    assert sum(row_counts) == 400_000
    assert max(row_counts) < 300_000


def test_job_with_trigger_interval_keeps_running(
    spark, store, odd_folder, portions, tmp_path
):
    first_batch_df, *remaining_batches = portions("silver_receipts")
    landing_path = str(tmp_path / "landing")
    first_batch_df.write.parquet(landing_path)
    stream = read_landing(spark, landing_path, first_batch_df.schema)
    query = gold.keep_lifetime_values(stream, store, interval="100 milliseconds")
    try:
        for batch_df in remaining_batches:
            batch_df.write.mode("append").parquet(landing_path)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        store.read(LIFETIME_VALUE), streams.STREAM_LIFETIME_VALUE_SQL, odd_folder
    )
