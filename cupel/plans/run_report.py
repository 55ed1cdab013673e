"""Status report for each independently processed run in a table store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import EXPORTED_AT
from cupel.layers import gold, layouts
from cupel.plans import silver_job
from cupel.storage.store import TableStore


def build_run_report(store: TableStore, run_col: str = layouts.PER_BATCH) -> DataFrame:
    """Return one row per run with its quality metrics, KPIs and date count, from stored tables.

    A run without facts has ``gold_status`` set to ``failed`` and null KPIs.
    """
    quality_df = store.read(silver_job.QUALITY_SUMMARY)
    kpis_df = store.read(gold.KPIS).drop(EXPORTED_AT)
    day_counts_df = (
        store.read(gold.DAILY_METRICS).groupBy(run_col).agg(F.count("*").alias("days"))
    )
    return (
        quality_df.join(kpis_df, run_col, "left")
        .join(day_counts_df, run_col, "left")
        .selectExpr(
            *quality_df.drop(EXPORTED_AT).columns,
            "if(total_entities IS NULL, 'failed', 'success') AS gold_status",
            *kpis_df.drop(run_col).columns,
            "coalesce(days, 0) AS daily_metrics",
            EXPORTED_AT,
        )
    )
