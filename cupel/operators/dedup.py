"""Deduplicate by key: keep the first row, or link each duplicate to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.columns import KEPT_ROW_ORDER, ROW_ORDER
from cupel.operators.joins import lookup_join
from cupel.operators.ranking import rank_top_n_per_group
from cupel.operators.sizes import will_broadcast
from cupel.storage.scratch import materialize

_KEY = "_repeat_key"
_FIRST = "_first_row_order"
_STORED = "_stored_row_order"


def keep_first(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column] = (ROW_ORDER,),
) -> DataFrame:
    """Return the first row for each key. Each task deduplicates locally before the shuffle."""
    return rank_top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[Column],
    eligible: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Mark each duplicate with the row order of its key's first row, without dropping any rows.

    ``kept_row_order`` is null for first occurrences and for rows that are not ``eligible``. Key
    comparison is null-safe. ``earlier`` holds previously kept rows, which take precedence
    regardless of row order.

    A window would sort all rows of a key in one task. Instead, an aggregation over only the keys
    and row order finds the duplicate keys, and only those are joined back, with hot keys salted.
    """
    duplicate_keys = find_duplicate_keys(df, keys, eligible, earlier)
    if not will_broadcast(duplicate_keys):
        # Duplicate keys are usually few. Materializing gives their size and may allow a broadcast.
        duplicate_keys = materialize(duplicate_keys, "repeated-keys")
    return join_duplicate_keys(df, duplicate_keys, keys, eligible)


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[Column],
    eligible: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Find keys that occur more than once.

    This is the first step of :func:`mark_duplicates` and needs only the keys and the row order.
    """
    candidates = df if eligible is None else df.filter(eligible)
    candidates = candidates.select(_build_key_struct(keys).alias(_KEY), ROW_ORDER)
    earlier = df.limit(0) if earlier is None else earlier
    existing_keys = earlier.select(
        _build_key_struct(keys).alias(_KEY), F.col(ROW_ORDER).alias(_STORED)
    )
    return (
        candidates.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(_KEY)
        .agg(F.min(ROW_ORDER), F.min(_STORED), F.count("*"))
        .toDF(_KEY, _FIRST, _STORED, "copies")
        .filter("copies > 1")
        .drop("copies")
    )


def join_duplicate_keys(
    df: DataFrame,
    duplicate_keys: DataFrame,
    keys: Sequence[Column],
    eligible: Column | None = None,
) -> DataFrame:
    """Add ``kept_row_order`` by joining to the output of :func:`find_duplicate_keys`.

    This is the second step of :func:`mark_duplicates`.
    """
    keyed = df.withColumn(
        _KEY,
        (
            _build_key_struct(keys)
            if eligible is None
            else F.when(eligible, _build_key_struct(keys))
        ),
    )
    joined = lookup_join(keyed, duplicate_keys, [_KEY], spread_by=ROW_ORDER)
    kept_row_order = F.coalesce(_STORED, F.nullif(_FIRST, ROW_ORDER))
    return joined.withColumn(KEPT_ROW_ORDER, kept_row_order).drop(_KEY, _FIRST, _STORED)


def _build_key_struct(keys: Sequence[Column]) -> Column:
    return F.struct(*[key.alias(f"part_{i}") for i, key in enumerate(keys)])
