"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.sizes import will_broadcast

# A key is hot at or above this fraction of rows, so there are at most 200 hot keys. Milder skew is
# left to adaptive query execution, which splits oversized join partitions.
HOT_KEY_FRACTION = 0.005
MIN_HOT_KEY_ROWS = 100

_SALT_COLUMN = "_salt"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys, found in one pass with a fixed-size top-k sketch."""
    max_hot_keys = round(1 / HOT_KEY_FRACTION)
    top_keys, total = (
        df.select(F.xxhash64(*keys).alias("key"))
        .agg(
            F.expr(f"approx_top_k(key, {max_hot_keys}, {10 * max_hot_keys})"),
            F.count("*"),
        )
        .first()
    )
    return [
        key
        for key, count in top_keys
        if count >= max(total * HOT_KEY_FRACTION, MIN_HOT_KEY_ROWS)
    ]


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    skew_like: DataFrame | None = None,
    packing: int = 1,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has one row per key.

    Rows with a hot key are salted by their ``spread_by`` column across all shuffle partitions,
    and only the lookup rows for those keys are replicated. The salt is a hash, so partitioning is
    deterministic across task retries. Join keys must have the same types on both sides.

    Hot keys are detected in ``df``, or in ``skew_like`` if given, which should have the same hot
    keys and be cheaper to scan. A lookup small enough to broadcast skips salting. ``packing`` is
    the compression ratio of its files relative to normal, and lowers the broadcast threshold by
    that factor.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or inner join, not {how!r}")
    key_types = [
        [side.schema[key].dataType.simpleString() for key in keys]
        for side in (df, lookup)
    ]
    if key_types[0] != key_types[1]:
        raise TypeError(
            f"keys of different types hash differently: {key_types[0]} and {key_types[1]}"
        )
    if will_broadcast(lookup, packing):
        return df.join(F.broadcast(lookup), list(keys), how)
    if packing > 1:
        lookup = lookup.hint("merge")
    hot_keys = find_hot_keys(df if skew_like is None else skew_like, keys)
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    num_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = F.expr(f"array({', '.join(f'{key}L' for key in hot_keys)})")
    num_replicas = F.when(
        F.array_contains(hot_hashes, F.xxhash64(*keys)), num_salts
    ).otherwise(1)
    salted = df.withColumn(_SALT_COLUMN, F.pmod(F.hash(spread_by), num_replicas))
    replicated = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_replicas - 1))
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
