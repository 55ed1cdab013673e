"""Tests for byte-exact WARC round trips. Some tests corrupt the archives on purpose."""

import gzip
import hashlib
import io
import zlib
from datetime import datetime

import pyarrow as pa
import pytest

from cupel.llm import warc, warc_files, warc_format
from tests.comparing import assert_same_rows
from tests.llm import corpus

NOW = datetime(2026, 1, 1)
SMALL_FILE_OPTIONS = {"max_file_bytes": 6_000, "shard_bytes": 40_000}
PAGES = [
    (n, f"http://h{n % 7}.example/{n}", corpus.generate_text(200, n % 90))
    for n in range(120)
]


def read_warc_files(folder) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an archive é")
    warc.write_warc_archive(
        corpus.create_pages_df(spark, PAGES), str(folder), NOW, **SMALL_FILE_OPTIONS
    )
    return folder


def test_edge_case_pages_round_trip_and_large_duplicates_reference_max_id(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "é" * 499
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n\0"
    cases = [
        (None, None, None, None),
        (1, "http://a.example/", large_html, 3),
        (None, None, large_html, 3),
        *[(3, "http://b.example/", large_html, None)] * 2,
        (4, "x", small_html, None),
        (5, "x", small_html, None),
        (-(2**63), "y", warc_like_html, None),
        (2**63 - 1, "z", corpus.generate_text(400_000), None),
    ]
    pages_df = corpus.with_conflicting_columns(
        corpus.create_pages_df(spark, [case[:3] for case in cases])
    )
    warc.write_warc_archive(pages_df, str(tmp_path), NOW)
    expected = []
    for page_id, url, html, original_id in cases:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                url,
                record_type,
                original_id,
                len(payload),
                digest,
                stored_payload,
            )
        )
    records_df = warc.read_warc_archive(spark, str(tmp_path))
    assert_same_rows(records_df.drop("record_id", "file_name"), expected)


def test_output_is_independent_of_row_order_and_partitioning(
    spark, archive, tmp_path, as_if_large
):
    shuffled_df = corpus.create_pages_df(spark, reversed(PAGES)).repartition(5)
    warc.write_warc_archive(shuffled_df, str(tmp_path), NOW, **SMALL_FILE_OPTIONS)
    assert read_warc_files(tmp_path) == read_warc_files(archive)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest_df = warc.read_manifest(spark, str(archive))
    captures_by_file = {
        name: list(warc_format.read_captures(io.BytesIO(data)))
        for name, data in files.items()
    }
    urls = [
        capture.url for captures in captures_by_file.values() for capture in captures
    ]
    assert urls == sorted(url for _, url, _ in PAGES)
    assert max(map(len, files.values())) <= SMALL_FILE_OPTIONS["max_file_bytes"]
    assert min(manifest_df.selectExpr("max(shard)", "max(serial)").first()) > 0
    assert_same_rows(
        manifest_df.drop("shard", "serial"),
        [
            (
                name,
                len(captures_by_file[name]),
                len(data),
                hashlib.sha256(data).hexdigest(),
            )
            for name, data in files.items()
        ],
    )


def test_record_is_single_gzip_member_and_prevents_header_injection():
    page_ref = warc_format.PageRef(1, "http://a.example/é\r\nWARC-Type: forged")
    decompressor = zlib.decompressobj(wbits=31)
    record = decompressor.decompress(
        warc_format.build_page_record(page_ref, b"hi", "2026-01-01T00:00:00Z")
    )
    assert decompressor.eof and not decompressor.unused_data
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"URI: http://a.example/%C3%A9%0D%0AWARC-Type:%20forged\r\n" in record
    with pytest.raises(ValueError, match="digest"):
        list(
            warc_format.read_captures(
                io.BytesIO(gzip.compress(record.replace(b"\nhi", b"\nho")))
            )
        )


def test_failed_attempt_publishes_nothing_and_retries_are_idempotent(tmp_path):
    target = warc_files.Target(tmp_path.as_uri(), "2026-01-01T00:00:00Z", 10**6)
    batch = pa.record_batch({"shard": [0], "member": [gzip.compress(b"x")]})

    def yield_batch_then_fail():
        yield batch
        raise OSError("executor lost")

    with pytest.raises(OSError):
        list(warc_files.write_shards(yield_batch_then_fail(), target))
    assert read_warc_files(tmp_path) == {}
    first, second = (list(warc_files.write_shards([batch], target)) for _ in range(2))
    assert first == second and len(read_warc_files(tmp_path)) == 1


def test_reader_ignores_files_not_in_manifest_and_rejects_size_mismatch(
    spark, tmp_path
):
    warc.write_warc_archive(
        corpus.create_pages_df(spark, PAGES[:3]), str(tmp_path), NOW
    )
    (file,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "stray.warc.gz").write_bytes(file.read_bytes())
    assert warc.read_warc_archive(spark, str(tmp_path)).count() == 3
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match="another size"):
        warc.read_warc_archive(spark, str(tmp_path)).count()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert (
        warc.write_warc_archive(
            corpus.create_pages_df(spark, []), str(tmp_path), NOW
        ).collect()
        == []
    )
    assert warc.read_warc_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_warc_archive(
            corpus.create_pages_df(spark, PAGES), str(tmp_path), NOW
        )
