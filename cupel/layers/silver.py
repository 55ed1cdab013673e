"""Silver layer: clean a table and record the data quality issues of each row.

The order of these steps affects the result:

1. Drop rows with a null key.
2. Impute missing numeric values with the median of the remaining rows, including duplicates.
3. Normalise text and parse numbers and dates; unparseable values become null.
4. Flag rows with a negative amount or malformed contact details as invalid. They stay in Silver.
5. Deduplicate by key within each ingestion batch, keeping the first row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from cupel.columns import (
    ERROR_REASON,
    INGESTED_AT,
    IS_VALID,
    KEPT_ROW_ORDER,
    LAYER,
    ROW_ORDER,
    SOURCE_SYSTEM,
    STATUS,
    column,
)
from cupel.functions import validation
from cupel.functions.dates import DEFAULT_DATE_FORMATS, DateFormat, as_timestamp
from cupel.functions.numbers import as_number
from cupel.functions.text import normalize
from cupel.layers.bronze import rename_reserved_columns
from cupel.operators.dedup import keep_first, mark_duplicates
from cupel.operators.medians import approximate_medians, table_medians
from cupel.operators.sizes import repartition_small_input
from cupel.roles import INFERRED_ROLES, Roles
from cupel.storage.parallel import run_concurrently
from cupel.storage.scratch import materialize

# Messages for error_reason. The first three are prefixes, followed by a column name.
NULL_KEY = "NULL in primary key "
IMPUTED = "Imputed "
NEGATIVE = "Negative "
INVALID_PHONE = "Invalid phone format"
INVALID_EMAIL = "Invalid email format"
INVALID_DATE = "Invalid date format"
DUPLICATE = "Duplicate record"
REASON_SEPARATOR = "; "

DROPPED = "_dropped"

_NULL_KEY = "_null_key"
_NOTES = "_notes"
_BAD_DATE = "_bad_date"
_FAULTS = "_faults"


@dataclass(frozen=True)
class CleaningOptions:
    """Cleaning settings that are independent of the table schema.

    Attributes:
        approximate_medians: Estimate fill values with a quantile sketch, which avoids a shuffle.
        date_layouts: Date formats to accept in addition to ISO.
    """

    approximate_medians: bool = False
    date_layouts: Sequence[DateFormat] = DEFAULT_DATE_FORMATS


DEFAULT_OPTIONS = CleaningOptions()


def clean(
    bronze: DataFrame,
    roles: Roles = INFERRED_ROLES,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return all Silver rows, valid or not. Use :func:`classify_rows` to also get rejected rows."""
    roles = roles.resolve(bronze.schema)
    df = bronze
    if roles.keys:
        df = with_row_order(df, roles).filter(
            null_key_reason(df.schema, roles.keys).isNull()
        )
    fills = compute_fill_values(df, roles.imputed, options)
    if roles.keys:
        df = keep_first(df, _identity(df.schema, roles, options))
    return _conform_schema(_standardize_and_validate(df, roles, fills, options))


def classify_rows(
    bronze: DataFrame,
    roles: Roles = INFERRED_ROLES,
    options: CleaningOptions = DEFAULT_OPTIONS,
    earlier: DataFrame | None = None,
    fills: Mapping[str, float] | None = None,
) -> DataFrame:
    """Clean and label every row, so that one pass feeds both Silver and its quarantine.

    Split the result with :func:`select_accepted` and :func:`select_rejected`. Duplicates of the
    existing Silver rows in ``earlier`` are also rejected. ``fills`` overrides the input's medians.
    """
    roles = roles.resolve(bronze.schema)
    df = with_row_order(bronze, roles) if roles.keys else bronze
    original_columns = [column(name) for name in drop_rejection_columns(df).columns]
    df = df.withColumn(_NULL_KEY, null_key_reason(df.schema, roles.keys))
    has_key = F.isnull(_NULL_KEY)

    def flag_duplicates() -> DataFrame:
        if not roles.keys:
            return df.withColumn(KEPT_ROW_ORDER, F.lit(None).cast("bigint"))
        flagged_df = mark_duplicates(
            df, _identity(df.schema, roles, options), has_key, earlier
        )
        return repartition_small_input(flagged_df, ROW_ORDER, like=bronze)

    def resolve_fill_values() -> Mapping[str, float]:
        return (
            compute_fill_values(df.filter(has_key), roles.imputed, options)
            if fills is None
            else fills
        )

    flagged_df, fills = run_concurrently(
        bronze.sparkSession, flag_duplicates, resolve_fill_values
    )
    is_duplicate = F.isnotnull(KEPT_ROW_ORDER)
    dropped_row = F.when(
        ~has_key | is_duplicate, F.struct(*original_columns, KEPT_ROW_ORDER)
    )
    validated_df = _conform_schema(
        _standardize_and_validate(
            flagged_df.withColumn(DROPPED, dropped_row), roles, fills, options
        )
    )
    reason = F.coalesce(
        _NULL_KEY, join_reasons(F.col(ERROR_REASON), F.when(is_duplicate, DUPLICATE))
    )
    return validated_df.withColumn(ERROR_REASON, reason).drop(_NULL_KEY, KEPT_ROW_ORDER)


def select_accepted(classified_df: DataFrame) -> DataFrame:
    """Return the Silver rows from the output of :func:`classify_rows`."""
    return classified_df.filter(F.isnull(DROPPED)).drop(DROPPED)


def select_rejected(classified_df: DataFrame) -> DataFrame:
    """Return the raw rejected rows, with ``error_reason`` and, for duplicates, ``kept_row_order``."""
    return classified_df.filter(F.isnotnull(DROPPED)).select(
        f"{DROPPED}.*", ERROR_REASON
    )


def drop_rejection_columns(quarantined_df: DataFrame) -> DataFrame:
    """Drop the columns that :func:`select_rejected` adds to quarantined rows."""
    return quarantined_df.drop(ERROR_REASON, KEPT_ROW_ORDER)


def split_by_validity(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a Silver table into valid and invalid rows."""
    return silver.filter(F.col(IS_VALID)), silver.filter(~F.col(IS_VALID))


def summarize_quality(silver: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Return one row with record counts, the valid percentage and the error reasons of invalid rows.

    Distinct, unsplit reason strings are listed in first-seen order. Their number is bounded by the
    rule combinations. With ``runs``, group by its columns and include runs that have no Silver rows.
    """
    group_columns = [] if runs is None else runs.columns
    order_column = ROW_ORDER if ROW_ORDER in silver.columns else ERROR_REASON
    counts_df = silver.groupBy(*group_columns, IS_VALID, ERROR_REASON).agg(
        F.count("*").alias("records"), F.min(order_column).alias("first_seen")
    )
    if group_columns:
        counts_df = counts_df.unionByName(runs, allowMissingColumns=True)
    issue = F.when(~F.col(IS_VALID), F.struct("first_seen", ERROR_REASON))
    totals_df = counts_df.groupBy(group_columns).agg(
        F.expr("coalesce(sum(records), 0) AS total"),
        F.expr(f"coalesce(sum(records) FILTER (WHERE {IS_VALID}), 0) AS valid"),
        F.collect_list(issue).alias("issues"),
    )
    return totals_df.selectExpr(
        *group_columns,
        "total AS total_records",
        "valid AS valid_records",
        "total - valid AS invalid_records",
        "coalesce(bround(try_divide(100D * valid, total), 2), 0D) AS valid_percentage",
        f"sort_array(issues).{ERROR_REASON} AS quality_issues",
    )


def with_row_order(df: DataFrame, roles: Roles) -> DataFrame:
    """Add ``_row_order`` if missing, from the ``order`` role or else the materialized read order."""
    if ROW_ORDER in df.columns:
        return df
    if roles.order:
        return df.withColumn(ROW_ORDER, column(roles.order))
    return materialize(
        df.withColumn(ROW_ORDER, F.monotonically_increasing_id()), "numbered"
    )


def null_key_reason(schema: StructType, keys: Sequence[str]) -> Column:
    """Return an error reason naming the row's first missing key, or null if none is missing."""
    reasons = [F.when(_is_missing(schema[key]), f"{NULL_KEY}'{key}'") for key in keys]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def compute_fill_values(
    df: DataFrame, names: Sequence[str], options: CleaningOptions = DEFAULT_OPTIONS
) -> dict[str, float]:
    """Return the imputation value for each column: its median, or 0 if it has no values.

    Columns with no missing values also get 0, which avoids computing an unused median.
    """
    if not names:
        return {}
    schema = df.schema
    has_missing = df.agg(
        *[F.bool_or(_is_missing(schema[name])) for name in names]
    ).first()
    return dict.fromkeys(names, 0.0) | compute_medians(
        df, list(compress(names, has_missing)), options
    )


def compute_medians(
    df: DataFrame, names: Sequence[str], options: CleaningOptions = DEFAULT_OPTIONS
) -> dict[str, float]:
    """Return the median of each column, or 0 if it has no values."""
    numeric_columns = {
        name: as_number(column(name), df.schema[name].dataType) for name in names
    }
    medians = (approximate_medians if options.approximate_medians else table_medians)(
        df, numeric_columns
    )
    return {name: medians.get(name, 0.0) for name in names}


def join_reasons(*reasons: Column) -> Column:
    """Concatenate the non-null, non-empty reasons. Return an empty string if there are none."""
    return F.concat_ws(
        REASON_SEPARATOR, *[F.nullif(reason, F.lit("")) for reason in reasons]
    )


def standardize_columns(
    schema: StructType,
    roles: Roles,
    options: CleaningOptions = DEFAULT_OPTIONS,
    fills: Mapping[str, float] | None = None,
) -> dict[str, Column]:
    """Return a cleaning expression for each column affected by ``fills`` or the resolved ``roles``."""
    fills = fills or {}
    target_columns = {*fills, *roles.text, *roles.numeric, *roles.temporal}
    return {
        field.name: _standardize_column(field, roles, options, fills.get(field.name))
        for field in schema
        if field.name in target_columns
    }


def _standardize_column(
    field: StructField,
    roles: Roles,
    options: CleaningOptions,
    fill_value: float | None = None,
) -> Column:
    value = column(field.name)
    data_type = field.dataType
    if field.name in roles.text:
        return normalize(value)
    if fill_value is not None:
        fill_literal = F.lit(fill_value).cast(
            data_type if isinstance(data_type, DecimalType) else "double"
        )
        return F.coalesce(as_number(value, data_type), fill_literal)
    if field.name in roles.numeric:
        return as_number(value, data_type)
    if field.name in roles.temporal:
        return as_timestamp(value, data_type, options.date_layouts)
    return value


def _identity(
    schema: StructType, roles: Roles, options: CleaningOptions
) -> list[Column]:
    """Return the deduplication key: the cleaned key columns, plus the ingestion batch if present."""
    keys = [_standardize_column(schema[key], roles, options) for key in roles.keys]
    return [*keys, F.col(INGESTED_AT)] if INGESTED_AT in schema.names else keys


def _is_missing(field: StructField) -> Column:
    value = column(field.name)
    can_be_nan = isinstance(field.dataType, (FloatType, DoubleType))
    return value.isNull() | F.isnan(value) if can_be_nan else value.isNull()


def _standardize_and_validate(
    df: DataFrame, roles: Roles, fills: Mapping[str, float], options: CleaningOptions
) -> DataFrame:
    """Standardise and validate rows. Separate projections avoid parsing each value twice."""
    schema = df.schema
    imputation_notes = [
        F.when(_is_missing(schema[name]), IMPUTED + name) for name in fills
    ]
    date_errors = [
        F.when(
            ~validation.is_valid_date(_text(name), options.date_layouts), INVALID_DATE
        )
        for name in roles.checked_dates
    ]
    cleaned_df = df.withColumns(
        {
            **standardize_columns(schema, roles, options, fills),
            _NOTES: F.concat_ws(REASON_SEPARATOR, *imputation_notes),
            _BAD_DATE: F.coalesce(*date_errors, F.lit(None).cast("string")),
        }
    )

    schema = cleaned_df.schema
    numeric_columns = {
        name: as_number(column(name), schema[name].dataType)
        for name in roles.non_negative
    }
    errors = [
        *[
            F.when(~validation.is_non_negative(x), NEGATIVE + name)
            for name, x in numeric_columns.items()
        ],
        *[
            F.when(~validation.is_valid_phone(_text(name)), INVALID_PHONE)
            for name in roles.phones
        ],
        *[
            F.when(~validation.is_valid_email(_text(name)), INVALID_EMAIL)
            for name in roles.emails
        ],
        F.col(_BAD_DATE),
    ]
    quality_columns = {
        IS_VALID: F.col(_FAULTS) == "",
        ERROR_REASON: join_reasons(F.col(_NOTES), F.col(_FAULTS)),
    }
    validated_df = cleaned_df.withColumn(
        _FAULTS, F.concat_ws(REASON_SEPARATOR, *errors)
    )
    return validated_df.withColumns(quality_columns).drop(_NOTES, _BAD_DATE, _FAULTS)


def _conform_schema(df: DataFrame) -> DataFrame:
    """Add the metadata columns that every Silver table has, regardless of its source schema."""
    missing_columns = [
        name for name in (SOURCE_SYSTEM, INGESTED_AT) if name not in df.columns
    ]
    return rename_reserved_columns(df, [STATUS]).withColumns(
        {
            STATUS: F.lit("validated"),
            LAYER: F.lit("silver"),
            **{name: F.lit("") for name in missing_columns},
        }
    )


def _text(name: str) -> Column:
    return column(name).cast("string")
