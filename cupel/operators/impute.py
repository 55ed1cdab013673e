"""Impute and flag missing numeric values outside a full Silver run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.columns import ROW_ORDER, column
from cupel.functions.numbers import nan_to_null
from cupel.operators.joins import lookup_join
from cupel.operators.medians import compute_group_medians, table_medians


def impute_and_flag(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN with each column's fill value, and flag them in ``<name>_imputed``."""
    updates = {}
    for name, fill_value in fill_values.items():
        observed = nan_to_null(column(name))
        updates |= {
            name: F.coalesce(observed, F.lit(fill_value)),
            f"{name}_imputed": observed.isNull(),
        }
    return df.withColumns(updates)


def impute_group_median(
    df: DataFrame, col_name: str, group_col: str, label: str
) -> DataFrame:
    """Impute null and NaN with the exact group median, falling back to the table median, then 0.

    ``imputed_from`` is ``label``, ``table``, or null if the value was not imputed. Only rows with
    a missing value are joined.
    """
    observed = nan_to_null(column(col_name))
    table_median = table_medians(df, {col_name: observed}).get(col_name, 0.0)
    medians = compute_group_medians(df, [group_col], observed)
    imputed_df = lookup_join(
        df.filter(observed.isNull()), medians, [group_col], ROW_ORDER
    ).withColumns(
        {
            col_name: F.coalesce("median", F.lit(table_median)),
            "imputed_from": F.when(F.isnull("median"), "table").otherwise(label),
        }
    )
    observed_df = df.filter(observed.isNotNull())
    return observed_df.unionByName(imputed_df.drop("median"), allowMissingColumns=True)
