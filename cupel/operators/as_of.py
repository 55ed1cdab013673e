"""As-of join that matches each row to the record version current at its ingestion time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.columns import INGESTED_AT, ROW_ORDER
from cupel.operators.dedup import keep_first
from cupel.operators.joins import lookup_join


def join_as_of(df: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Add a ``version`` struct with the matching record as of each row's ingestion time.

    The match is the key's first record in its latest batch at or before the row's batch, or null
    if there is none. To avoid joining each row to every version of its key, matches are resolved
    on a timeline with one entry per key and batch, then attached with an equi-join.
    """
    timeline = (
        versions.select(key, INGESTED_AT, F.struct("*").alias("version"))
        .unionByName(df.select(key, INGESTED_AT), allowMissingColumns=True)
        .filter(F.isnotnull(key))
    )
    entries = keep_first(
        timeline, [key, INGESTED_AT], [F.asc_nulls_last(f"version.{ROW_ORDER}")]
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(INGESTED_AT)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = entries.withColumn(
        "version", F.last("version", ignorenulls=True).over(running_window)
    )
    return lookup_join(df, matches, [key, INGESTED_AT], spread_by=ROW_ORDER)
