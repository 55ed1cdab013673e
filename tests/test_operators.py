"""Compare DataFrame operators with brute-force results, using large-table query plans."""

import random
import statistics
from decimal import Decimal
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from cupel.operators import flattening, medians, ranking
from cupel.operators.as_of import join_as_of
from cupel.operators.components import find_connected_components
from cupel.operators.dedup import keep_first, mark_duplicates
from cupel.operators.joins import find_hot_keys, lookup_join
from cupel.operators.ordered import with_running_totals, with_previous
from cupel.operators.spelling import find_one_edit_pairs
from cupel.operators.stacking import union_by_name
from tests.comparing import assert_same_rows
from tests.made_up import NAN

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return skewed data: one third hot key, one third null keys, and the rest two rows per key."""
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 6 END AS key"
    return spark.range(30_000).selectExpr("id AS _row_order", key_expr)


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_find_hot_keys_returns_only_skewed_keys(spark, skewed):
    assert len(find_hot_keys(skewed, ["key"])) == 2
    assert (
        find_hot_keys(skewed, ["_row_order"])
        == find_hot_keys(spark.range(0), ["id"])
        == []
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join_and_reduces_skew(spark, skewed, how):
    lookup_df = spark.range(-1, 4_000).selectExpr("id AS key", "id * 2 AS found")
    joined_df = lookup_join(skewed, lookup_df, ["key"], "_row_order", how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", how)) > 0.33
    assert get_max_partition_fraction(joined_df) < 0.2


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="types"):
        lookup_join(
            skewed, spark.range(1).selectExpr("int(id) AS key"), ["key"], "_row_order"
        )


def test_duplicates_reference_first_row_without_partition_skew(skewed):
    first_order_by_key, expected = {}, []
    for row_order, key in sorted(skewed.collect()):
        is_duplicate = (
            key is not None
            and first_order_by_key.setdefault(key, row_order) != row_order
        )
        expected.append(
            (row_order, key, first_order_by_key[key] if is_duplicate else None)
        )
    marked_df = mark_duplicates(skewed, [F.col("key")], eligible=F.isnotnull("key"))
    assert_same_rows(marked_df, expected)
    assert get_max_partition_fraction(marked_df) < 0.2
    deduplicated_df = keep_first(skewed.dropna(), ["key"])
    assert_same_rows(
        deduplicated_df.select("key", "_row_order"), first_order_by_key.items()
    )


def test_existing_rows_take_precedence_regardless_of_row_order(spark):
    schema = "_row_order bigint, key string"
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, None)], schema)
    marked_df = mark_duplicates(
        df, [F.col("key")], earlier=spark.createDataFrame([(9, "a")], schema)
    )
    assert_same_rows(
        marked_df, [(1, "a", 9), (2, "b", None), (3, None, None), (4, None, 3)]
    )


def test_resent_row_is_marked_as_duplicate_of_existing_row(spark):
    df = spark.createDataFrame([(1, "a")], "_row_order bigint, key string")
    assert_same_rows(mark_duplicates(df, [F.col("key")], earlier=df), [(1, "a", 1)])


@pytest.mark.parametrize("most_direct", [3, 200_000])
def test_medians_are_exact_by_either_method(spark, monkeypatch, most_direct):
    monkeypatch.setattr(medians, "MAX_DIRECT_VALUES", most_direct)
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "even": [1.0, 2.0, 4.0, 10.0],
        "across zero": [-1e300, -5e-324, 0.0, -0.0, 3.0, 1e300],
        "far apart": [-7.0, -7.0, 1e9, 1e9],
        "unbounded": [float("-inf"), 2.0, float("inf")],
        "crowded": [1e15 + n for n in range(500)],
        "tied": [rng.choice([1.0, 1.0, rng.random(), 2.0]) for _ in range(1_000)],
        "spread": [rng.gauss(-3, 100) for _ in range(2_001)],
    }
    valid_rows = [(name, value) for name, values in groups.items() for value in values]
    missing_value_rows = [("one", None), ("one", NAN), ("none", NAN)]
    df = spark.createDataFrame(valid_rows + missing_value_rows, "name string, x double")
    medians_df = medians.compute_group_medians(df, ["name"], F.col("x"))
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }
    overall_medians = medians.table_medians(
        df, {"x": F.col("x"), "nothing": F.lit(None)}
    )
    assert overall_medians == {"x": statistics.median(value for _, value in valid_rows)}


def test_running_totals_span_partitions(spark):
    rows = [(n * 7919 % 1_000, n % 13 - 6) for n in range(1_000)]
    df = spark.createDataFrame(rows, "place int, term int")
    totals_df = with_running_totals(df, [F.desc("place")], {"total": F.col("term")})
    sorted_rows = sorted(rows, reverse=True)
    totals = list(accumulate(term for _, term in sorted_rows))
    assert_same_rows(
        totals_df,
        [(*row, total, totals[-1]) for row, total in zip(sorted_rows, totals)],
    )


def test_with_previous_spans_partitions_but_not_groups(skewed):
    last_order_by_key, expected = {}, []
    for row_order, key in sorted(skewed.collect()):
        expected.append((row_order, last_order_by_key.get(key)))
        last_order_by_key[key] = row_order
    lagged_df = with_previous(skewed, ["key"], ["_row_order"], ["_row_order"])
    assert_same_rows(lagged_df.select("_row_order", "previous._row_order"), expected)


@pytest.mark.parametrize("longest_merged", [0, 10_000])
def test_rank_top_n_breaks_near_ties_by_code_point(spark, monkeypatch, longest_merged):
    monkeypatch.setattr(ranking, "MAX_MERGED_LIST", longest_merged)
    scores = [("é", 0.1 + 0.2), ("z", 0.3), ("Z", 0.3), ("top", 0.300002)]
    scores += [("low", -1.0), ("no", None)]
    top_df = ranking.rank_top_n(
        spark.createDataFrame(scores, "name string, x double"), "x", "name", 5
    )
    assert_same_rows(
        top_df.select("rank", "name"), enumerate(["top", "Z", "z", "é", "low"], start=1)
    )


def test_union_by_name_reconciles_names_and_types(spark):
    union_df = union_by_name(
        [
            spark.sql(
                "SELECT 1 AS Code, 1 AS size, 1.5BD AS exact, 1 AS `a.b`, NULL AS gap"
            ),
            spark.sql(
                "SELECT 2.5D AS size, 'x' AS code, 7L AS exact, 2L AS `a.b`, true AS gap"
            ),
            spark.sql("SELECT 'new' AS extra"),
        ]
    )
    assert union_df.columns == ["Code", "size", "exact", "a.b", "gap", "extra"]
    assert_same_rows(
        union_df,
        [
            ("1", 1.0, Decimal("1.5"), 1, None, None),
            ("x", 2.5, Decimal("7.0"), 2, True, None),
            (None, None, None, None, None, "new"),
        ],
    )


@pytest.mark.parametrize("edges_at_once", [1, 10_000])
def test_connected_components_of_chains_stars_and_cycles(
    spark, configure, monkeypatch, edges_at_once
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_at_once})
    monkeypatch.setattr(flattening, "BATCHES_AT_ONCE", 1)
    chain = random.Random(2).sample(range(-60, 60), 120)
    edges = [*zip(chain, chain[1:]), *[(999, leaf) for leaf in range(500, 900)]]
    edges += [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    components = [chain, [999, *range(500, 900)], [2_000, 2_001, 2_002]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        find_connected_components(spark.createDataFrame(edges, "a int, b int")),
        expected,
    )


def test_one_edit_pairs_match_brute_force(spark):
    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("ab😀", repeat=size)
    ]
    texts += ["c" * 2_000 + suffix for suffix in ("", "c", "d", "dd")]

    def is_one_edit_apart(a: str, b: str) -> bool:
        prefix_len = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_len:], b[prefix_len:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    pairs_df = find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], "t string"), "t"
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(pairs_df.select("a.t", "b.t"), expected)


def test_as_of_join_never_matches_future_versions(spark):
    schema = "_row_order int, key int, _ingestion_timestamp string"
    versions = [(11, 1, "b"), (10, 1, "b"), (5, 1, "d"), (6, None, "a")]
    rows = [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 1, "c"),
        (4, 1, "e"),
        (5, None, "e"),
        (6, 2, "e"),
    ]
    dfs = [spark.createDataFrame(data, schema) for data in (rows, versions)]
    joined_df = join_as_of(*dfs, "key")
    matches = dict(joined_df.select("_row_order", "version._row_order").collect())
    assert matches == {1: None, 2: 10, 3: 10, 4: 5, 5: None, 6: None}
