"""Tests for source file readers. All corrupt files used here are synthetic."""

import os
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel import assemble_files, read_upload_folder
from cupel.layers.bronze_uploads import summarize_files
from cupel.sources import csv_chunks, csv_file, uploads
from cupel.sources.decoding import READERS, read_table
from cupel.sources.feeds import read_feed
from tests import by_hand, made_up
from tests.comparing import assert_same_rows

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
CSV_FRAGMENTS = [b'"', b'"', b",", b"\n", b"\r", b"a", BYTE_ORDER_MARK]


def read_table_rows(extension: str, content: bytes) -> list[list[str | None]]:
    header, _, rows = read_table(READERS[extension], content)
    return [header, *(row + [None] * (len(header) - len(row)) for row in rows)]


def read_csv_rows(content: bytes) -> list[list[str | None]]:
    return read_table_rows(".csv", content) if content else []


def read_sheet_rows(content: bytes) -> list[list[str | None]]:
    return read_table_rows(".xlsx", content)


@given(
    st.integers(1, 4).flatmap(
        lambda n: st.lists(st.lists(st.text(), min_size=n, max_size=n))
    )
)
def test_csv_round_trips_arbitrary_text(records):
    rows = (
        [[f"column {index}" for index in range(len(records[0]))], *records]
        if records
        else []
    )
    assert list(read_csv_rows(made_up.build_csv_bytes(rows))) == rows


def test_csv_dialect():
    content = b'\xef\xbb\xbf\r\n"a", b\r\n\n1\n"x""y",\\\n5" nail,"two\r\nlines"\n""'
    assert list(read_csv_rows(content)) == [
        ["a", " b"],
        ["1", None],
        ['x"y', "\\"],
        ['5" nail', "two\r\nlines"],
        ["", None],
    ]


def test_csv_supports_large_fields():
    assert list(read_csv_rows(b"a\n" + b"x" * 1_000_000))[1] == ["x" * 1_000_000]


@pytest.mark.parametrize(
    "content", [b"a\n\xff", b'a\n"open', b'a\n"', b'a\n"open\n\n', b"a\n1,2"]
)
def test_malformed_csv_is_rejected(content):
    with pytest.raises(ValueError):
        list(read_csv_rows(content))


def test_workbook_cells_are_decoded_by_type_and_number_format():
    strings = "<si><t> a </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>no</t></rPh></si>"
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    cells = {
        '<c t="s"><v>0</v></c>': " a ",
        '<c t="s"><v>1</v></c>': "rich",
        "<c><v>1.50E+2</v></c>": "1.50E+2",
        '<c s="1"><v>45358.586805555</v></c>': "2024-03-07 14:05:00",
        '<c s="2"><v>45358</v></c>': "2024-03-07 00:00:00",
        '<c s="3"><v>45358</v></c>': "45358",
        '<c s="1"><v>1e12</v></c>': None,
        '<c t="b"><v>0</v></c>': "False",
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c t="str"><f>A1</f><v>x_x000D__x005F_x000D_</v></c>': "x\r_x000D_",
    }
    rows = '<row><c s="1"/></row>' + made_up.build_sheet_xml([["h"]]) + "<row/>"
    content = made_up.build_workbook(
        rows + "".join(f"<row>{c}</row>" for c in cells), strings, styles
    )
    assert list(read_sheet_rows(content)) == [
        ["h"],
        *[[expected] for expected in cells.values()],
    ]


def test_workbook_columns_without_headers_get_default_names():
    rows = [["a", None, ""], [None, "2"], ["1", "2", "3", "4", ""]]
    assert read_sheet_rows(made_up.build_workbook(made_up.build_sheet_xml(rows))) == [
        ["a", "Unnamed: 1", "Unnamed: 2", "Unnamed: 3"],
        [None, "2", None, None],
        ["1", "2", "3", "4"],
    ]


def test_workbook_supports_1904_date_system():
    content = made_up.build_workbook(
        '<row><c s="0"><v>1</v></c></row>',
        styles_xml='<cellXfs><xf numFmtId="14"/></cellXfs>',
        properties_xml='<workbookPr date1904="1"/>',
    )
    assert list(read_sheet_rows(content)) == [["1904-01-02 00:00:00"]]


@given(st.data())
def test_corrupt_workbook_raises_only_value_error(data):
    content = bytearray(made_up.build_workbook(made_up.build_sheet_xml([["a"], ["1"]])))
    for offset in data.draw(
        st.lists(st.integers(0, len(content) - 1), min_size=1, max_size=4)
    ):
        content[offset] = data.draw(st.integers(0, 255))
    try:
        assert list(read_sheet_rows(bytes(content))) == [["a"], ["1"]]
    except ValueError:
        pass


def test_skipped_files_are_reported_without_failing_ingestion(spark):
    blocks = uploads.decode(
        made_up.uploads(
            spark,
            ("a.csv", None),
            ("b.xlsx", b"a,b\n"),
            ("c.xls", b"a,b\n"),
            ("d.csv", b"a\n1\n2,3\n"),
            ("E.CSV", b'a,NA\nNA," NA"\n'),
        )
    )
    assert_same_rows(
        uploads.get_skipped_files(blocks).selectExpr(
            "upload_id", "status", "problem IS NOT NULL"
        ),
        [
            (1, "unreadable", True),
            (2, "unreadable", True),
            (3, "unsupported", True),
            (4, "unreadable", True),
        ],
    )
    assert_same_rows(
        uploads.cells(blocks), [(5, 1, 1, "a", None), (5, 1, 2, "NA", " NA")]
    )


@pytest.mark.parametrize("chunk_bytes", [20_000, 2**30])
def test_large_file_is_split_into_blocks_without_data_loss(
    spark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(uploads, "CHUNK_BYTES", chunk_bytes)
    content = "\n".join(["n", *map(str, range(1, 60_001))]).encode()
    blocks = uploads.decode(
        made_up.uploads(spark, ("a.csv", content), ("b.csv", content + b",x"))
    )
    assert blocks.selectExpr("max(size(records))").first()[0] <= 64
    cells_df = uploads.cells(blocks)
    stats_df = cells_df.selectExpr(
        "count(*)", "count_if(cell = row_no)", "max(upload_id)"
    )
    assert tuple(stats_df.first()) == (60_000, 60_000, 1)


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS)).map(b"".join), st.integers(1, 6))
def test_record_boundaries_are_detected_for_any_chunk_size(content, chunk_size):
    state, splits = csv_chunks.FILE_START, [0]
    for start in range(0, len(content), chunk_size):
        offset, state = csv_chunks.compute_transitions(
            content[start : start + chunk_size]
        )[state]
        splits += [] if offset is None else [start + offset]
    if state == csv_chunks.IN_QUOTES:
        with pytest.raises(ValueError, match="inside quotes"):
            list(csv_file.csv_rows(content))
        return
    chunks = [
        csv_file.csv_rows(content[a:b], a == 0)
        for a, b in zip(splits, [*splits[1:], None])
    ]
    assert [row for chunk in chunks for row in chunk] == list(
        csv_file.csv_rows(content)
    )


def test_chunked_decoding_matches_whole_file_decoding(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(uploads, "CHUNK_BYTES", 101)
    files = by_hand.load(odd_folder)
    assembled_df = assemble_files(read_feed(spark, odd_folder, "large_csv_blocks"))
    for uploads_df in (read_feed(spark, odd_folder, "uploads"), assembled_df):
        blocks = uploads.decode(uploads_df)
        assert blocks.filter("first_row_no BETWEEN 2 AND 8").count() > 0
        assert_same_rows(
            uploads.cells(blocks), by_hand.scan_cells(files, (".csv", ".xlsx"))
        )
        assert_same_rows(summarize_files(blocks), by_hand.bronze_file_summary(files))


def test_chunked_decoding_preserves_csv_dialect_and_errors(spark, monkeypatch):
    contents = [
        BYTE_ORDER_MARK
        + b'"a\nb",c\r\n"1,2\n3,4""",5\r\nrack 12" wide\n'
        + BYTE_ORDER_MARK
        + b"x",
        b"\n\n\n\na,b\n\n",
        b"\r\n\r\n\r\n",
        b"a,b\n1,2\n3,4,5\n",
        b"a,b\n1,2\n3,\xff\n",
        b'a,b\n1,2\n3,"4\n5,6\n',
    ]
    uploads_df = made_up.uploads(spark, *[("a.csv", content) for content in contents])
    unchunked_df = uploads.decode(uploads_df)
    monkeypatch.setattr(uploads, "CHUNK_BYTES", 2)
    assert_same_rows(
        uploads.cells(uploads.decode(uploads_df)), uploads.cells(unchunked_df)
    )
    headers_df = uploads.files(uploads.decode(uploads_df, with_records=False))
    assert_same_rows(
        headers_df.drop("digest"), uploads.files(unchunked_df).drop("digest")
    )


def test_uploads_are_scanned_once_even_if_some_are_large(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    num_lines = 2 * uploads.CHUNK_BYTES // 100
    df = made_up.uploads(
        spark, ("a.csv", b"a\n1"), ("b.csv", (b"x" * 99 + b"\n") * num_lines)
    )
    blocks = uploads.decode(df.mapInArrow(count_rows_read, df.schema))
    assert (uploads.records(blocks).count(), rows_read.value) == (num_lines, 2)


def test_all_files_in_folder_are_ingested_or_reported_in_mtime_order(spark, tmp_path):
    names = ["z é%20.csv", "in/_b.csv", "_in/.c.csv"]
    names += ["empty.csv", "huge.zip", "huge.xlsx", "cut.csv"]
    for mtime, name in enumerate(names, start=1):
        file = tmp_path / name
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(b"a\n1\n")
        os.truncate(file, {"empty": 0, "huge": 2**31}.get(file.stem, 4))
        os.utime(file, (mtime, mtime))
    df = read_upload_folder(spark, str(tmp_path), datetime(2026, 1, 1), "mail")
    os.truncate(tmp_path / "cut.csv", 2)
    statuses = [
        *["ingested"] * 3,
        "unreadable",
        "unsupported",
        "unreadable",
        "unreadable",
    ]
    assert_same_rows(
        summarize_files(uploads.decode(df)).drop("columns_ingested", "schema"),
        [
            (
                upload_id,
                name.split("/")[-1],
                status,
                int(upload_id < 4),
                "2026-01-01T00:00:00Z",
                "mail",
            )
            for upload_id, (name, status) in enumerate(zip(names, statuses), start=1)
        ],
    )
    assert read_upload_folder(spark, f"{tmp_path}/*.csv").count() == 3
    with pytest.raises(FileNotFoundError):
        read_upload_folder(spark, f"{tmp_path}/absent")
