"""Silver data quality reports: rule violations by source system and file, and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.columns import ERROR_REASON, IS_VALID, ROW_ORDER, SOURCE_FILE, SOURCE_SYSTEM
from cupel.functions.dates import leading_day, format_period
from cupel.layers import gold, silver
from cupel.operators.ranking import rank_top_n_per_group

LATE_AFTER_DAYS = 7
SAMPLE_SIZE = 20


def file_scorecard(silver_df: DataFrame) -> DataFrame:
    """Return the share of valid rows and the rows flagged by each rule type, per source file."""
    separator = silver.REASON_SEPARATOR
    delimited_reasons = F.concat(F.lit(separator), ERROR_REASON, F.lit(separator))

    def count_with_reason(prefix: str) -> Column:
        return F.count_if(delimited_reasons.contains(separator + prefix))

    return silver_df.groupBy(SOURCE_SYSTEM, SOURCE_FILE).agg(
        F.expr("count(*) AS total_records"),
        F.expr(f"count_if({IS_VALID}) AS valid_records"),
        F.expr(f"count_if({IS_VALID}) / count(*) AS valid_share"),
        count_with_reason(silver.IMPUTED).alias("imputed_records"),
        count_with_reason(silver.NEGATIVE).alias("negative_records"),
        count_with_reason(silver.INVALID_PHONE + separator).alias("bad_phone_records"),
        count_with_reason(silver.INVALID_EMAIL + separator).alias("bad_email_records"),
    )


def find_low_quality_files(silver_df: DataFrame, least_valid_percent: int) -> DataFrame:
    """Return the source files whose percentage of valid rows is below ``least_valid_percent``."""
    files_df = silver_df.groupBy(SOURCE_FILE).agg(
        (F.count_if(IS_VALID) * 100 < F.count("*") * least_valid_percent).alias(
            "is_poor"
        )
    )
    return files_df.filter("is_poor").select(SOURCE_FILE)


def late_arrivals(
    facts_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize ingestion lag in days and late-arriving rows per source system and sale month.

    ``facts_df`` must include ``_source_system``. The median is exact and is computed from the
    frequency of each distinct lag rather than from individual rows.
    """
    lag_days = F.datediff(leading_day(F.col("ingestion_timestamp")), "transaction_date")
    month = format_period(F.col("transaction_date"), "month")
    late_filter = f"FILTER (WHERE lag > {int(late_after_days)})"
    return (
        facts_df.groupBy(SOURCE_SYSTEM, "transaction_date", "ingestion_timestamp")
        .agg(*gold.total_aggregates())
        .withColumns({"lag": lag_days, "sale_month": month})
        .groupBy(SOURCE_SYSTEM, "sale_month")
        .agg(
            F.expr("sum(transactions) FILTER (WHERE lag IS NOT NULL) AS row_count"),
            F.expr(f"nvl(sum(transactions) {late_filter}, 0) AS late_rows"),
            F.expr(f"nvl(sum(revenue) {late_filter}, 0) AS late_revenue"),
            F.expr("percentile(lag, 0.5, transactions) AS median_lag_days"),
            F.expr("max(lag) AS max_lag_days"),
        )
        .filter("row_count > 0")
    )


def sample_invalid_rows(
    silver_df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample invalid rows uniformly per source system and error reason, and add ``group_size``.

    Rows are selected by a hash of the seed and their row order, so the sample does not depend on
    the table's physical layout.
    """
    group_cols = [SOURCE_SYSTEM, ERROR_REASON]
    _, invalid_df = silver.split_by_validity(silver_df)
    hash_order = [F.xxhash64(F.lit(seed), ROW_ORDER), ROW_ORDER]
    sample_df = rank_top_n_per_group(
        invalid_df, group_cols, hash_order, sample_size, "_draw"
    ).drop("_draw")
    return sample_df.join(
        invalid_df.groupBy(group_cols).agg(F.count("*").alias("group_size")), group_cols
    )
