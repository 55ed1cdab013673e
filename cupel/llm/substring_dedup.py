"""Corpus-wide deduplication of lines, paragraphs and passages.

Text units are normalised, hashed and grouped by digest to find the first occurrence of each. The
grouping emits only that occurrence, or every occurrence for a rare short line, and each document
then drops the units that are not in its keep list. This avoids skew: a unit shared by a third of
all documents costs only a few rows per task, and the digest is never used as a join key.

A passage starts at every word, so there are too many to shuffle. Two exact aggregations prune them
first. One excludes later duplicates of a whole text, which cannot contain a first occurrence. The
other groups by anchor hash to skip passages that occur only once in the remaining texts.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.columns import column
from cupel.llm import arrays
from cupel.llm.arrays import Batches
from cupel.llm.documents import KEY_COLUMNS, KEY_SCHEMA, key_columns
from cupel.llm.text_units import NormalisedTexts, UnitRules, remove_word_ranges

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CLEANED_SCHEMA = "text string, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_duplicate_spans(
    docs: DataFrame, rules: UnitRules = UnitRules(), rank: Column | None = None
) -> DataFrame:
    """Return all rows with duplicate spans removed from ``text`` and listed in ``removed_spans``.

    Spans are zero-based, end-exclusive code point offsets into the original text. The first
    occurrence is the one with the lowest integer ``rank`` (null counts as 0), then ``doc_id`` (nulls
    last), then position. Duplicates within a document are also removed. Only duplicates of a line
    that is both short and rare, as defined by ``rules``, are treated as coincidental and kept.

    Null texts and texts without duplicates are unchanged; a fully duplicated text becomes empty.
    Duplicate rows count as one document and get the same result. Other columns are preserved,
    except that an existing ``removed_spans`` is replaced.
    """
    docs = docs.drop("removed_spans")
    keyed_df = docs.select(
        *key_columns(),
        F.nvl(F.lit(rank).cast("bigint"), F.lit(0)).alias("rank"),
        F.struct("*").dropFields("text").alias("others"),
        F.col("text").cast("string").alias("text"),
    )
    keyed_df = keyed_df.join(_find_first_occurrences(keyed_df), KEY_COLUMNS, "left")
    keyed_df = keyed_df.join(
        _find_unique_segments(keyed_df, rules), KEY_COLUMNS, "left"
    )
    schema = StructType(
        [keyed_df.schema["others"], *StructType.fromDDL(_CLEANED_SCHEMA)]
    )
    cleaned_df = keyed_df.join(
        _select_units_to_keep(keyed_df, rules), KEY_COLUMNS, "left"
    ).mapInArrow(partial(_clean_batches, rules=rules), schema)
    flattened_df = cleaned_df.select("others.*", "text", "removed_spans")
    return flattened_df.select(*map(column, docs.columns), "removed_spans")


def _find_first_occurrences(df: DataFrame) -> DataFrame:
    """Return the key of the first document for each distinct text."""
    digest = F.unhex(F.sha2("text", 256))
    first_docs_df = df.groupBy(digest).agg(
        F.min(F.struct("rank", *KEY_COLUMNS)).alias("first")
    )
    return (
        first_docs_df.select("first.*")
        .groupBy(KEY_COLUMNS)
        .agg(F.lit(True).alias("is_original"))
    )


def _find_unique_segments(df: DataFrame, rules: UnitRules) -> DataFrame:
    """For each document, list the segments whose anchor hash occurs nowhere else."""
    segment_key_columns = [*KEY_COLUMNS, "number"]
    return (
        df.filter("is_original")
        .mapInArrow(
            partial(_extract_anchors, rules=rules),
            f"{KEY_SCHEMA}, number bigint, anchor bigint",
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            *[F.min(name).alias(name) for name in segment_key_columns],
        )
        .filter("uses = 1")
        .repartition(*KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(F.collect_list("number").alias("lone"))
    )


def _select_units_to_keep(df: DataFrame, rules: UnitRules) -> DataFrame:
    """For each document, list the units that are first occurrences or rare short lines.

    A digest's first ``min_short_line_uses`` occurrences determine both exactly, and Spark discards
    the rest before the shuffle. Duplicate rows share a dense rank, so they count once.
    """
    schema = f"rank bigint, {KEY_SCHEMA}, number bigint, high bigint, low bigint, is_short boolean"
    digest_window = Window.partitionBy("high", "low")
    rank_limit = max(rules.min_short_line_uses, 1)
    return (
        df.mapInArrow(partial(_compute_digests, rules=rules), schema)
        .withColumn(
            "turn",
            F.dense_rank().over(digest_window.orderBy("rank", *KEY_COLUMNS, "number")),
        )
        .filter(F.col("turn") <= rank_limit)
        .withColumn("is_rare", F.max("turn").over(digest_window) < rank_limit)
        .filter("turn = 1 OR (is_short AND is_rare)")
        .select(*KEY_COLUMNS, "number")
        .repartition(*KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
        .agg(F.collect_set("number").alias("kept"))
    )


def _iter_normalised_slices(
    batches: Batches, rules: UnitRules
) -> Iterator[tuple[pa.RecordBatch, NormalisedTexts]]:
    for batch in batches:
        texts = batch["text"].fill_null("")
        for row_slice in arrays.slice_bounds(texts):
            yield batch[row_slice], NormalisedTexts(texts[row_slice], rules)


def _extract_anchors(batches: Batches, rules: UnitRules) -> Batches:
    for batch, texts in _iter_normalised_slices(batches, rules):
        segments, anchors = texts.stretches()
        keys = batch.select(KEY_COLUMNS).take(segments.text)
        yield arrays.append_columns(keys, number=segments.number, anchor=anchors)


def _compute_digests(batches: Batches, rules: UnitRules) -> Batches:
    for batch, texts in _iter_normalised_slices(batches, rules):
        units = texts.candidates(batch["lone"])
        # A duplicate text contains no first occurrences, but its short lines are still counted.
        is_original = batch["is_original"].is_valid().to_numpy(zero_copy_only=False)
        units = units.take(is_original[units.text] | texts.is_short_line(units))
        high, low = texts.digests(units).view("<i8").reshape(-1, 2).T
        keys = batch.select(["rank", *KEY_COLUMNS]).take(units.text)
        is_short = texts.is_short_line(units)
        yield arrays.append_columns(
            keys, number=units.number, high=high, low=low, is_short=is_short
        )


def _clean_batches(batches: Batches, rules: UnitRules) -> Batches:
    for batch, texts in _iter_normalised_slices(batches, rules):
        units = texts.candidates(batch["lone"])
        duplicate_ranges = texts.repeated_ranges(units, units.listed_in(batch["kept"]))
        cleaned_texts, spans = zip(
            *[
                remove_word_ranges(text, ranges) if ranges else (text, [])
                for text, ranges in zip(batch["text"].to_pylist(), duplicate_ranges)
            ]
        )
        yield arrays.append_columns(
            batch.select(["others"]),
            text=pa.array(cleaned_texts, pa.string()),
            removed_spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
        )
