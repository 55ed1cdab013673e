"""Hamming-distance similarity search over fingerprints, using sharded BK-trees.

If the bits are split into ``radius + 1`` bands, two fingerprints within the radius match exactly on
at least one band. Fingerprints that match on a band form a *bucket*, each bucket is indexed by a
tree, and a fingerprint probes only the trees of its own buckets. Oversized buckets are split
recursively on the remaining bits, which bounds the tree size without losing any edges.
"""

import math
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import Batches
from cupel.llm.bk_forest import Forest
from cupel.operators.flattening import flatten
from cupel.operators.joins import lookup_join
from cupel.operators.sizes import will_broadcast
from cupel.storage.scratch import materialize

MAX_TREE_NODES = 2048

_NODES_PER_SHARD = 4096
_PROBE_BATCH_SIZE = 512


def find_edges(
    fingerprints: DataFrame, radius: int, max_tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``radius``.

    Expects a column of distinct ``fingerprint`` values. The trees are stored as one row per shard
    and broadcast to the probes if that table fits Spark's broadcast threshold. Otherwise, each
    shard's trees are sent only to the task that probes them.
    """
    if not 0 <= radius < max_tree_nodes.bit_length():
        raise ValueError(
            "the radius must be from 0, and max_tree_nodes at least 2 ** radius"
        )
    members = _assign_buckets(fingerprints, radius, max_tree_nodes)
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_shards = max(8 * num_partitions, math.ceil(members.count() / _NODES_PER_SHARD))
    shards = members.withColumn("shard", F.pmod("bucket", num_shards)).repartition(
        "shard"
    )
    trees = shards.groupBy("shard").applyInArrow(
        _build_forest, "shard bigint, forest binary"
    )
    trees = materialize(trees, "trees")
    probe = F.struct("bucket", "fingerprint")
    probes = shards.groupBy("shard").agg(F.collect_list(probe).alias("probes"))
    joined = probes.join(
        F.broadcast(trees) if will_broadcast(trees) else trees, "shard"
    )
    return joined.mapInArrow(
        partial(_search_shards, radius=radius), "high bigint, low bigint"
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_tree_nodes: int
) -> DataFrame:
    """Return ``(bucket, fingerprint)`` rows. A bucket's members match on its ``mask`` bits."""
    bucket = F.xxhash64("mask", F.expr("fingerprint & mask")).alias("bucket")
    initial_masks = F.lit(_refine_mask(0, radius)).cast("array<bigint>")
    pending = fingerprints.withColumn("finer", initial_masks)
    assigned = []
    while True:
        members = pending.select("fingerprint", F.explode("finer").alias("mask"))
        if assigned:
            members = materialize(members.distinct(), "members")
        members = members.select("fingerprint", "mask", bucket)
        sizes = (
            members.groupBy("mask", "bucket")
            .count()
            .filter(F.col("count") > max_tree_nodes)
        )
        oversized = materialize(
            sizes.select("mask", "bucket", _refined_masks_column(radius)), "crowded"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, assigned, members).drop("mask")
        joined = lookup_join(
            members, oversized, ["mask", "bucket"], spread_by="fingerprint"
        )
        joined = materialize(joined, "members")
        assigned.append(joined.filter("finer IS NULL").select(members.columns))
        pending = joined.filter("finer IS NOT NULL")


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each of ``radius + 1`` bands of its unset bits, as signed integers."""
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    unset_bits = [bit for bit in bits if not mask & bit]
    return [mask | sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _refined_masks_column(radius: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        cached_refine = cache(partial(_refine_mask, radius=radius))
        return pa.array(map(cached_refine, masks.to_pylist()), pa.list_(pa.int64()))

    return refine_masks("mask").alias("finer")


def _build_forest(members: pa.Table) -> pa.Table:
    forest = Forest.grow(
        members["bucket"].to_numpy(), members["fingerprint"].to_numpy()
    )
    return pa.table({"shard": members["shard"][:1], "forest": [forest.to_bytes()]})


def _search_shards(batches: Batches, radius: int) -> Batches:
    """Find each shard's matching pairs and reduce them to fewer edges than it has fingerprints."""
    for batch in batches:
        for serialized, probes in zip(batch["forest"], batch["probes"]):
            yield from flatten(
                _probe(Forest.from_bytes(serialized.as_py()), probes.values, radius)
            )


def _probe(forest: Forest, probes: pa.StructArray, radius: int) -> Batches:
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        buckets, fingerprints = map(
            np.asarray, probes.slice(start, _PROBE_BATCH_SIZE).flatten()
        )
        high, low = map(
            np.concatenate, zip(*forest.search(buckets, fingerprints, radius))
        )
        yield from flatten(
            [pa.record_batch({"high": high, "low": low}).filter(high > low)]
        )
