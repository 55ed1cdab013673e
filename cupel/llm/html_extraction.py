"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages on the same host with similar paths share a template. Pages are sorted by host and path, each
is aligned with the adjacent pages by the longest common subsequence of their text lines, and the
lines it shares with the closer neighbour are removed. The sort is range-partitioned, so a very
large host is spread across many tasks, and the alignment uses only line hashes.

Diffing misses boilerplate that varies between pages, such as ads, and would remove a paragraph
shared by two articles. Semantic markup is used to correct both cases.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm import arrays
from cupel.llm.alignment import longest_common_subsequence
from cupel.llm.arrays import Batches
from cupel.llm.html_lines import Line, Zone, text_lines
from cupel.operators.joins import lookup_join
from cupel.operators.ordered import with_previous
from cupel.storage.scratch import materialize

_HOST_AND_PATH = r"^\s*(?:[^:/?#]+://|//)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)"

# Line labels derived from the markup: unclassified, boilerplate, or protected article prose.
_OPEN, _FURNITURE, _PROTECTED = range(3)

# Pages on a host with identical lines are deduplicated into one *version* before pairing.
_VERSION = "version"
_ALIGNMENT_SCHEMA = pa.schema(
    {
        _VERSION: pa.binary(),
        "nearness": pa.int32(),
        "deleted": pa.list_(pa.int32()),
    }
)


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``template_lines`` for each input row.

    ``template_lines`` counts the shared lines removed, and ``text`` joins the remaining lines with
    newlines. With ``use_markup``, blocks marked as menus, footers, sidebars, ads, forms or comments
    are removed even if no neighbour shares them. If a page marks up its article, only the article
    is kept, and its paragraphs and headings are protected from removal by the diff.

    A page is not diffed if it has no host, is the only page on its host, or has only neighbours
    that would remove all its content, as a duplicate would. Null or empty HTML produces empty text.
    Duplicate rows, ids and URLs each produce an output row.
    """
    pages = pages.selectExpr(
        "bigint(page_id)", "string(url)", "nvl(string(html), '') AS html"
    )
    host, path = (
        F.regexp_extract(F.nvl("url", F.lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    parsed = pages.mapInArrow(
        partial(_parse, use_markup=use_markup),
        "page_id bigint, url string, lines array<string>, hashes binary, marks binary",
    ).withColumns({"host": F.lower(host), "path": path})
    parsed = parsed.withColumn(
        _VERSION, F.expr("unhex(md5(to_json((host, hashes, marks))))")
    )

    # Materialize only the hashes. Re-parsing for the output avoids storing a copy of all the text.
    line_hashes = materialize(parsed.drop("page_id", "url", "lines"), "outlines")
    deletions = materialize(
        _find_template_lines(line_hashes.filter("host <> ''")), "deletions"
    )
    retained_sql = (
        "array_except(transform(lines, (line, place) -> place), nvl(deleted, array()))"
    )
    return lookup_join(
        parsed, deletions, [_VERSION], "page_id", skew_like=line_hashes
    ).selectExpr(
        "page_id",
        "url",
        rf"array_join(transform({retained_sql}, place -> lines[place]), '\n') AS text",
        "nvl(array_size(deleted), 0) AS template_lines",
    )


def _find_template_lines(parsed: DataFrame) -> DataFrame:
    """Return the indices of the lines to remove for each page version that has any."""
    cols = [_VERSION, "path", "hashes", "marks"]
    versions = parsed.groupBy("host", _VERSION).agg(
        *[F.min(name).alias(name) for name in cols[1:]]
    )
    return (
        with_previous(versions, ["host"], order=["path", _VERSION], values=cols)
        .filter("previous IS NOT NULL")
        .select(F.struct(*cols).alias("page"), "previous")
        .mapInArrow(
            _align_pairs, f"{_VERSION} binary, nearness int, deleted array<int>"
        )
        .groupBy(_VERSION)
        .agg(F.expr("max(struct(nearness, size(deleted), deleted)).deleted AS deleted"))
        .filter("size(deleted) > 0")
    )


def _parse(batches: Batches, use_markup: bool) -> Batches:
    for batch in arrays.slice_batches(batches, "html"):
        texts, hashes, labels = [], [], []
        for lines in map(text_lines, batch["html"].to_pylist()):
            labels.append(
                _mark_content_lines(lines)
                if use_markup
                else bytes([_OPEN] * len(lines))
            )
            hashes.append(
                b"".join(xxhash.xxh3_64_digest(line.text.encode()) for line in lines)
            )
            # Boilerplate lines still take part in alignment, but their text is no longer needed.
            labelled = zip(lines, labels[-1])
            texts.append(
                [None if label == _FURNITURE else line.text for line, label in labelled]
            )
        lines = pa.array(texts, pa.list_(pa.string()))
        yield arrays.append_columns(
            batch.drop_columns("html"), lines=lines, hashes=hashes, marks=labels
        )


def _mark_content_lines(lines: list[Line]) -> bytes:
    """Label each line, treating the page's highest-confidence zone as its main content."""
    content_zone = max([Zone.UNMARKED, *(line.zone for line in lines)])
    prose_label = _PROTECTED if content_zone > Zone.UNMARKED else _OPEN
    return bytes(
        (
            _FURNITURE
            if line.zone < content_zone
            else prose_label if line.is_prose else _OPEN
        )
        for line in lines
    )


def _align_pairs(batches: Batches) -> Batches:
    for batch in batches:
        pairs = zip(batch["page"], batch["previous"])
        diffs = [diff for a, b in pairs for diff in _diff_pages(a.as_py(), b.as_py())]
        yield pa.RecordBatch.from_pylist(diffs, _ALIGNMENT_SCHEMA)


def _diff_pages(*pair: dict) -> Iterator[dict]:
    """Yield the shared lines to remove from each of two pages, unless no content would remain."""
    prefix_length = len(os.path.commonprefix([page["path"] for page in pair]))
    aligned = longest_common_subsequence(
        *[np.frombuffer(page["hashes"], np.int64) for page in pair]
    )
    for page, shared_indices in zip(pair, aligned):
        labels = np.frombuffer(page["marks"], np.uint8)
        deleted = [index for index in shared_indices if labels[index] != _PROTECTED]
        if (np.delete(labels, deleted) != _FURNITURE).any():
            yield {
                _VERSION: page[_VERSION],
                "nearness": prefix_length,
                "deleted": deleted,
            }
