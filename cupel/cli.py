"""Refine raw business files into clean tables, and report on them."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cupel.columns import ROW_ORDER
from cupel.layers import bronze, layouts
from cupel.plans import refine, runs, silver_job
from cupel.plans.bundle import export_bundle
from cupel.queries.catalog import QUERIES
from cupel.reports import bi, profiling
from cupel.roles import Roles
from cupel.session import build_session
from cupel.sources.folder import read_upload_folder
from cupel.storage.formats import CSV, JSON, PARQUET
from cupel.storage.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = options.command(spark, options)
    except (AnalysisException, FileNotFoundError, KeyError, ValueError) as exc:
        raise SystemExit(f"cupel: {exc}") from exc
    result_df.show(options.rows, truncate=False)


def _run_refine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, options.store)
    roles = Roles(**_select_options(options, "keys", "entity", "date", "amount"))
    run_options = _select_options(options, "file_format", "stop_after", "rebuild")
    uploads_df = read_upload_folder(spark, options.input, source_system=options.sender)
    if not options.each_file:
        return refine.refine_uploads(uploads_df, store, roles, **run_options)
    if roles != Roles():
        raise ValueError(
            "--each-file guesses the roles of every file; none can be given"
        )
    return refine.refine_separately(
        uploads_df, store, layouts.PER_UPLOAD, **run_options
    )


def _run_status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    status = runs.get_layer_status(TableStore(spark, options.store))
    return spark.createDataFrame(list(status.items()), "layer string, status string")


def _run_show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = TableStore(spark, options.store).read(options.table)
    return profiling.preview(df, length=options.rows) if ROW_ORDER in df.columns else df


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    silver_df, roles = silver_job.read_silver(
        TableStore(spark, options.store), options.run
    )
    report_options = _select_options(options, "top_n", "metric", "period")
    return bi.run_report(options.name, silver_df, roles=roles, **report_options)


def _run_bundle(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    silver_df, roles = silver_job.read_silver(
        TableStore(spark, options.store), options.run
    )
    return export_bundle(silver_df, TableStore(spark, options.output), roles)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return QUERIES[options.name].run(spark, options.feeds)


def _select_options(options: argparse.Namespace, *names: str) -> dict:
    return {name: getattr(options, name) for name in names}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, **kwargs
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        subparser.set_defaults(command=handler)
        return subparser

    refine_parser = add_command(
        "refine", _run_refine, "take a folder of files through Bronze, Silver and Gold"
    )
    refine_parser.add_argument(
        "input", help="a folder or glob of CSV files and workbooks"
    )
    refine_parser.add_argument(
        "store", help="the folder for the tables; a stopped run resumes in it"
    )
    refine_parser.add_argument(
        "--each-file", action="store_true", help="refine every file on its own"
    )
    refine_parser.add_argument(
        "--sender", default=bronze.DEFAULT_SOURCE_SYSTEM, help="source system"
    )
    refine_parser.add_argument(
        "--keys", nargs="*", help="the key columns, instead of guessing"
    )
    for role in ("entity", "date", "amount"):
        refine_parser.add_argument(
            f"--{role}", help=f"the {role} column, instead of guessing"
        )
    refine_parser.add_argument(
        "--file-format", choices=(PARQUET, CSV, JSON), default=PARQUET
    )
    refine_parser.add_argument("--stop-after", choices=runs.LAYERS, default=runs.GOLD)
    refine_parser.add_argument(
        "--rebuild", choices=runs.LAYERS, help="the first layer to build anew"
    )

    add_command("status", _run_status, "say which layers are current").add_argument(
        "store"
    )

    show_parser = add_command(
        "show", _run_show, "print the first rows of a stored table"
    )
    show_parser.add_argument("store")
    show_parser.add_argument("table")

    report_parser = add_command(
        "report", _run_report, "run a dashboard report on a store's Silver table"
    )
    report_parser.add_argument("store")
    report_parser.add_argument("name", choices=bi.REPORTS)
    report_parser.add_argument("--top-n", type=int, default=bi.DEFAULT_TOP_N)
    report_parser.add_argument("--metric", default="total_revenue")
    report_parser.add_argument("--period", default="month")

    bundle_parser = add_command(
        "bundle", _run_bundle, "export a store's tables and reports for dashboard tools"
    )
    bundle_parser.add_argument("store")
    bundle_parser.add_argument("output")
    for command_parser in (report_parser, bundle_parser):
        command_parser.add_argument(
            "--run", help="the upload id or batch time of one separate run"
        )

    query_parser = add_command(
        "query",
        _run_query,
        "run a ready-made query on a folder of retail feeds",
        epilog="\n".join(f"{name}: {query.purpose}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("feeds")
    return parser
