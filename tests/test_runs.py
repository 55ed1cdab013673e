"""End-to-end pipeline tests: stopping, resuming, rebuilding, reconciliation and the CLI."""

from datetime import date, datetime

import pytest

from cupel import (
    Roles,
    TableStore,
    cli,
    read_upload_folder,
    refine_separately,
    refine_tables,
    refine_uploads,
)
from cupel.layers import gold, silver
from cupel.plans import bronze_job, gold_job, silver_job
from cupel.plans.bundle import export_bundle
from cupel.plans.reconcile import ReconciliationError, reconcile
from cupel.plans.run_history import RUN_HISTORY
from cupel.plans.runs import get_layer_status
from cupel.reports import bi
from cupel.sources.feeds import read_feed
from tests import by_hand, made_up
from tests.comparing import assert_same_rows

PRODUCTS = ("products.csv", b"product_id,product_name\n10,Pen\n11,Ink\n")
SALES = (
    "sales.csv",
    b"sale_id,product_id,amount,sale_date\n1,10,5,2024-01-01\n2,11,7,1/2/2024\n3,11,,x\n3,11,6,x\n",
)


def get_layer_statuses(store: TableStore) -> list[str]:
    return list(get_layer_status(TableStore(store.spark, store.root)).values())


def test_run_stops_resumes_and_marks_downstream_layers_stale(spark, store, monkeypatch):
    uploads_df = made_up.uploads(spark, PRODUCTS, SALES, ("notes.txt", b"x"))
    refine_uploads(uploads_df, store, stop_after="bronze")
    assert get_layer_statuses(store) == ["current", "missing", "missing"]
    bronze_paths = store.locations(bronze_job.MERGED)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold_job, "deliver", lambda *_: 1 / 0)
        refine_uploads(uploads_df, store)
    assert (
        get_layer_statuses(store) == ["current", "current", "missing"]
        and gold.FACTS not in store
    )

    report_df = refine_uploads(uploads_df, TableStore(spark, store.root))
    row_counts = dict(report_df.select("output_name", "row_count").collect())
    table_names = [
        bronze_job.MERGED,
        bronze_job.SKIPPED,
        silver_job.REJECTED,
        gold.FACTS,
        gold.KPIS,
    ]
    assert [row_counts[name] for name in table_names] == [6, 1, 3, 3, 1]
    store.refresh()
    assert store.locations(bronze_job.MERGED) == bronze_paths
    assert_same_rows(
        store.read(gold.ENTITY_SUMMARY).select(
            "entity_id", "total_revenue", "first_seen"
        ),
        [("10", 5.0, date(2024, 1, 1)), ("11", 13.0, date(2024, 1, 2))],
    )

    refine_uploads(uploads_df, store, stop_after="bronze", rebuild="bronze")
    assert get_layer_statuses(store) == ["current", "stale", "stale"]


def test_changed_settings_rebuild_affected_and_downstream_layers(spark, store):
    df = spark.sql(
        "SELECT inline(array((1, 'a', 2), (1, 'b', 3))) AS (id, name, amount)"
    )
    refine_tables([("table", df)], store)
    assert_same_rows(store.read(gold.ENTITY_SUMMARY).select("entity_id"), [("a",)])
    refine_tables([("table", df)], store, Roles(keys=[]))
    assert get_layer_statuses(store) == ["current"] * 3
    assert_same_rows(
        store.read(gold.ENTITY_SUMMARY).select("entity_id"), [("a",), ("b",)]
    )


def test_bronze_is_rebuilt_only_when_input_table_changes(spark, store):
    def run_and_get_bronze_paths(value: str) -> list[str]:
        df = spark.sql(f"SELECT {value} AS status")
        refine_tables([("table", df)], store, stop_after="bronze")
        return store.locations(bronze_job.MERGED)

    assert (
        run_and_get_bronze_paths("1")
        == run_and_get_bronze_paths("1")
        != run_and_get_bronze_paths("2")
    )


def test_file_changes_invalidate_all_layers_and_propagate_to_gold(
    spark, store, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()

    def run_pipeline(**options):
        return refine_uploads(
            read_upload_folder(spark, str(input_dir)), store, **options
        )

    (input_dir / "a.csv").write_text("name,amount\nann,1\n")
    run_pipeline()
    fact_paths = store.locations(gold.FACTS)
    run_pipeline()
    assert store.locations(gold.FACTS) == fact_paths

    (input_dir / "a.csv").write_text("name,amount\nann,2\n")
    (input_dir / "b.csv").write_text("name,amount\nbob,5\n")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(bronze_job, "decode", lambda *_, **__: 1 / 0)
        run_pipeline()
    assert get_layer_statuses(store) == ["stale"] * 3
    statuses = dict(
        run_pipeline(stop_after="bronze").select("output_name", "status").collect()
    )
    assert (statuses[bronze_job.MERGED], statuses[gold.FACTS]) == ("success", "stale")
    with pytest.raises(ValueError, match="stale"):
        silver_job.read_silver(store)
    run_pipeline()
    history_columns = ["run_no", "files_added", "files_removed", "total_revenue"]
    history_df = store.read(RUN_HISTORY).select(history_columns)
    assert_same_rows(history_df, [(1, 1, 0, 1.0), (2, 0, 0, 1.0), (3, 2, 1, 7.0)])


@pytest.mark.parametrize("refine", [refine_uploads, refine_separately])
def test_role_inference_ignores_metadata_columns_in_uploaded_export(
    spark, store, refine
):
    header = b"_ingestion_timestamp,is_valid_record,Total,store,sale_date\n"
    export_csv = header + b"2020-01-01T00:00:00Z,true,5,A,2024-03-07\n" * 2
    refine(made_up.uploads(spark, ("export.csv", export_csv)), store)
    summary_df = store.read(gold.ENTITY_SUMMARY).select(
        "entity_id", "total_revenue", "last_seen"
    )
    assert_same_rows(summary_df, [("A", 10.0, date(2024, 3, 7))])


def test_merging_files_with_arbitrary_headers_preserves_row_count(
    spark, store, odd_folder
):
    uploads_df = read_feed(spark, odd_folder, "uploads")
    refine_uploads(
        uploads_df,
        store,
        Roles(keys=["order_id"]),
        file_format="csv",
        stop_after="silver",
    )
    row_counts = [
        store.read(f"{name}.csv").count()
        for name in (silver_job.MERGED, silver_job.REJECTED)
    ]
    assert min(row_counts) > 0
    assert sum(row_counts) == sum(
        len(file.records) for file in by_hand.load(odd_folder)
    )


@pytest.mark.parametrize(
    "settings",
    [{"roles": Roles(entity="gone")}, {"stop_after": "tin"}, {"file_format": "xml"}],
)
def test_invalid_settings_are_rejected_before_publishing(spark, store, settings):
    with pytest.raises(ValueError):
        refine_tables([("table", spark.range(1))], store, **settings)
    assert store.names == []


def test_separate_runs_report_inferred_roles_and_rejected_rows(spark, store):
    mixed_schema_df = made_up.uploads(
        spark, PRODUCTS, ("stores.csv", b"code\n7\n"), first_id=10
    )
    next_day_df = mixed_schema_df.withColumn(
        "batch_time", mixed_schema_df.batch_time + (date(1, 1, 2) - date(1, 1, 1))
    )
    first_day = datetime(2026, 1, 1)
    now = datetime(2026, 2, 3)
    refine_separately(
        made_up.uploads(spark, SALES).union(next_day_df), store, run_time=now
    )

    quality_df = store.read(silver_job.QUALITY_SUMMARY).select(
        "total_records", "export_timestamp"
    )
    assert_same_rows(quality_df, [(3, now), (0, now)])
    assert_same_rows(store.read(gold.KPIS), [(first_day, 2, 18.0, 5.75, 3, 1.0, now)])
    silver_df, roles = silver_job.read_silver(store, first_day)
    assert bi.run_report("top_sales", silver_df, roles=roles).first()[:3] == (
        1,
        "11",
        13.0,
    )
    bundle_df = export_bundle(
        silver_df, TableStore(spark, f"{store.root}-bundle"), roles
    )
    assert bundle_df.first().total_revenue == 18.0
    assert silver_job.read_silver(store, "2026-01-02")[0].isEmpty()

    outcomes_df = store.read(silver_job.RUN_OUTCOMES).drop("batch_time")
    assert_same_rows(outcomes_df, [(4, 0, 1, 3, 3, False), (3, 3, 0, 0, 0, True)])
    amount_roles_df = store.read(silver_job.COLUMN_ROLES).filter("is_amount")
    inferred_df = amount_roles_df.select("column_name", "inferred_type", "fill_value")
    assert_same_rows(inferred_df, [("amount", "bigint", 6.0)])
    assert_same_rows(
        store.read(silver_job.MERGED).select("cells", "error_reason"),
        [
            (["1", "10", "5.0", "2024-01-01 00:00:00"], ""),
            (["2", "11", "7.0", "2024-01-02 00:00:00"], ""),
            (["3", "11", "6.0", None], "Imputed amount"),
        ],
    )
    assert_same_rows(
        store.read(silver_job.REJECTED).select("cells", "error_reason"),
        [
            (["3", "11", "6", "x"], "Duplicate record"),
            (["10", "Pen", None], "NULL in primary key 'code'"),
            (["11", "Ink", None], "NULL in primary key 'code'"),
            ([None, None, "7"], "NULL in primary key 'product_id'"),
        ],
    )


@pytest.mark.parametrize("damage", ["lose a row", "change an amount"])
def test_reconciliation_error_identifies_mismatched_batch(spark, store, damage):
    bronze_df = spark.createDataFrame(
        [(1, 1, "5", "monday"), (2, 1, "6", "monday"), (3, 2, "0", "friday")],
        "_row_order int, id int, amount string, _ingestion_timestamp string",
    )
    classified_df = silver.classify_rows(bronze_df)
    cleaned_df = silver.select_accepted(classified_df)
    facts_df = gold.build_facts(cleaned_df)
    if damage == "lose a row":
        facts_df = facts_df.filter("_row_order <> 3")
    else:
        facts_df = facts_df.replace(0.0, 0.01, "transaction_amount")
    with pytest.raises(
        ReconciliationError, match="friday"
    ) as exc_info, store.commit() as commit:
        reconcile(
            commit,
            bronze_df,
            silver.select_rejected(classified_df),
            cleaned_df,
            facts_df,
            "amount",
        )
    assert "monday" not in str(exc_info.value)


@pytest.mark.parametrize("reading", [["--keys", "sale_id"], ["--each-file"]])
def test_cli_refines_folder_and_prints_reports(store, tmp_path, capsys, reading):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / SALES[0]).write_bytes(SALES[1])
    cli.main(["refine", str(tmp_path / "in"), store.root, *reading])
    cli.main(["status", store.root])
    cli.main(["show", store.root, silver_job.REJECTED])
    cli.main(["report", store.root, "top_sales", "--top-n", "1"])
    stdout = capsys.readouterr().out.replace(" ", "")
    for expected in (
        "|gold_kpis|",
        "|gold|current|",
        "|Duplicaterecord|",
        "|1|11|13.0|2|6.5|1.0|",
    ):
        assert expected in stdout
