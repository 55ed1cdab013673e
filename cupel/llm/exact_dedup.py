"""Exact deduplication by a tree-merge of sorted digest runs.

Documents are hash-partitioned into *leaves* of bounded size, and each leaf sorts its digests into a
run. In every shuffle, nodes whose ids differ only in the lowest digit merge their runs, as in a
binomial tree, and keep one record per text. Each node also splits its digest range by the merge
fan-in, so no merge is larger than a leaf, regardless of the number of documents or duplicates.
"""

import math
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm import digest_runs
from cupel.llm.documents import KEY_COLUMNS, filter_by_keys, select_keyed_texts
from cupel.operators.joins import lookup_join
from cupel.storage.scratch import materialize

ROWS_PER_LEAF = 500_000

# Each merge has a fan-in of eight runs.
_DIGIT_BITS = 3
_RUN = "node bigint, prefix bigint, run binary"


def find_duplicate_groups(
    docs: DataFrame,
    ignore_ascii_case: bool = False,
    keep_largest_id: bool = False,
    compare_texts: bool = True,
    rows_per_leaf: int = ROWS_PER_LEAF,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are matched by SHA-256 digest, and every merge level also checks their lengths and a
    second hash. ``compare_texts`` then verifies each group byte for byte, at the cost of one
    shuffle of the texts, and raises ``ValueError`` on a digest collision.

    Null text is treated as empty. Exactly one row per group is kept, even among identical rows: the
    one with the smallest id, or the largest with ``keep_largest_id``. A row with a null id is kept
    only if every id in its group is null.
    """
    texts_df = select_keyed_texts(docs)
    if ignore_ascii_case:
        lowercase_text = F.translate(
            "text", string.ascii_uppercase, string.ascii_lowercase
        )
        texts_df = texts_df.withColumn("text", lowercase_text)
    digests_df = materialize(_compute_digests(texts_df, keep_largest_id), "digests")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_leaves = max(num_partitions, math.ceil(digests_df.count() / rows_per_leaf))
    duplicates_df = materialize(_tree_merge(digests_df, num_leaves), "repeated")
    keep_id = _id_to_rank(F.col("keep_rank"), keep_largest_id)
    groups_df = lookup_join(
        digests_df, duplicates_df, ["identity"], spread_by="row"
    ).select(
        *KEY_COLUMNS,
        "doc_id",
        F.coalesce(keep_id, "doc_id").alias("keep_id"),
        F.expr("coalesce(group_size, 1) AS group_size"),
        F.expr("coalesce(row = keep_row, true) AS kept"),
        F.expr("lower(hex(substr(identity, 1, 32))) AS text_sha256"),
    )
    if compare_texts:
        _verify_duplicate_texts(texts_df, groups_df.filter("group_size > 1"))
    return groups_df


def drop_duplicates(
    docs: DataFrame,
    ignore_ascii_case: bool = False,
    keep_largest_id: bool = False,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept, with all their columns."""
    groups_df = find_duplicate_groups(
        docs, ignore_ascii_case, keep_largest_id, compare_texts
    )
    return filter_by_keys(docs, groups_df.filter("kept"))


def _id_to_rank(number: Column, reverse: bool) -> Column:
    """Convert an id to its rank, or vice versa. Bitwise NOT reverses the order without overflow."""
    return F.bitwise_not(number) if reverse else number


def _identity() -> Column:
    collision_checks = [
        F.lpad(F.hex(func("text")), 16, "0") for func in (F.octet_length, F.xxhash64)
    ]
    return F.unhex(F.concat(F.sha2("text", 256), *collision_checks))


def _compute_digests(texts_df: DataFrame, keep_largest_id: bool) -> DataFrame:
    """Compute the digest and rank of each document.

    ``row`` distinguishes identical rows. It is stable only after the result is materialized.
    """
    return texts_df.select(
        *KEY_COLUMNS,
        "doc_id",
        _identity().alias("identity"),
        _id_to_rank(F.col("doc_id"), keep_largest_id).alias("rank"),
        F.monotonically_increasing_id().alias("row"),
    )


def _verify_duplicate_texts(texts_df: DataFrame, duplicates_df: DataFrame) -> None:
    """Raise ``ValueError`` if different texts share a digest.

    Each task emits a distinct text only once, so groups can be of any size. The duplicates grow
    with the corpus, so they are never broadcast: the query plan is the same at every scale.
    """
    digests_df = materialize(
        duplicates_df.select(*KEY_COLUMNS, "text_sha256").distinct(), "copies"
    )
    distinct_df = (
        texts_df.join(digests_df.hint("merge"), KEY_COLUMNS)
        .select("text_sha256", "text")
        .distinct()
    )
    collisions_df = distinct_df.groupBy("text_sha256").count().filter("count > 1")
    if collision := collisions_df.agg(F.min("text_sha256")).first()[0]:
        raise ValueError(f"different texts have the digest {collision}")


def _tree_merge(digests_df: DataFrame, num_leaves: int) -> DataFrame:
    def sort_leaf(rows: pa.Table) -> pa.Table:
        return digest_runs.build_initial_runs(rows, _DIGIT_BITS)

    def merge_level(runs_df: DataFrame, level: int) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            return digest_runs.merge_runs(group, (level + 1) * _DIGIT_BITS)

        parent = F.shiftright("node", _DIGIT_BITS)
        siblings = runs_df.withColumn("node", parent).groupBy("node", "prefix")
        if num_leaves > 1 << level * _DIGIT_BITS:
            return merge_level(siblings.applyInArrow(merge_group, _RUN), level + 1)
        return siblings.applyInArrow(
            digest_runs.repeated_texts,
            "identity binary, keep_rank bigint, keep_row bigint, group_size bigint",
        )

    leaf_id = F.pmod(F.xxhash64("row"), num_leaves).alias("node")
    leaf_groups = digests_df.select("identity", "rank", "row", leaf_id).groupBy("node")
    return merge_level(leaf_groups.applyInArrow(sort_leaf, _RUN), level=1)
