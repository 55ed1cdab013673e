"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all row pairs whose ``text_col`` values are at edit distance 1, in code points.

    The input must be materialized, and its strings distinct and non-empty. The result has two
    structs of the input columns, ``a`` and ``b``, with the string that sorts first in ``a``.
    Candidates are matched on hashes, then verified against the original strings.
    """
    texts_df = df.select(
        F.xxhash64(text_col).alias("id"),
        F.col(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    return (
        _find_candidate_pairs(texts_df)
        .join(texts_df.alias("x"), F.expr("one = x.id"))
        .join(texts_df.alias("y"), F.expr("other = y.id"))
        .filter("levenshtein(x.text, y.text, 1) = 1")
        .selectExpr(
            "if(x.text < y.text, x.row, y.row) AS a",
            "if(x.text < y.text, y.row, x.row) AS b",
        )
    )


def _find_candidate_pairs(texts_df: DataFrame) -> DataFrame:
    """Return candidate ID pairs using two equi-joins on single-code-point deletions.

    Two strings differ by a substitution if deleting the same position makes them equal, and by an
    insertion if a deletion from one yields the other. Only matching rows are joined, so the cost
    scales with the output size, even when strings share long prefixes or suffixes.
    """
    # Force a sort-merge join: the optimizer ignores growth from explode and would broadcast this.
    deletions_df = (
        texts_df.selectExpr("*", "explode(sequence(1, length(text))) AS position")
        .selectExpr(
            "id", "position", "xxhash64(overlay(text, '', position, 1)) AS rest"
        )
        .hint("merge")
    )
    left_df, right_df = (
        deletions_df.withColumnRenamed("id", name) for name in ("one", "other")
    )
    substitutions_df = (
        left_df.join(right_df, ["rest", "position"])
        .filter("one < other")
        .select("one", "other")
    )
    insertions_df = left_df.join(texts_df.selectExpr("id AS rest"), "rest").select(
        "one", "rest"
    )
    return substitutions_df.union(insertions_df).distinct()
