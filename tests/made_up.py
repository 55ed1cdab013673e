"""Builders for small test inputs. All names, contact details and corrupt files are synthetic."""

import csv
import io
import random
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.feeds import SCHEMAS

NAN = float("nan")
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)

ALL_SCHEMAS = {
    **SCHEMAS,
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}

NAMES = [
    None,
    "",
    " ",
    "UNKNOWN",
    "Ann",
    "ann",
    f"\tAnn{NO_BREAK_SPACE}",
    "Anna",
    "Anne",
    "An",
    "Bob",
    f"{WIDE_SPACE}BOB\n",
    "Zoë",
    "Zoe",
    "Юля",
    "Оля",
    'Cy "C", Ltd',
    "a😀b",
    "ab",
    "x" * 300,
    "x" * 299 + "y",
    "NA",
]
AMOUNTS = [
    None,
    "",
    " ",
    "12.50",
    "3",
    "0",
    "-4.25",
    " 7.5\t",
    "+8",
    ".5",
    "6.",
    "1.25e+01",
    "1e999",
    "$5",
    "1,250.00",
    "5d",
    "0x1p3",
    "NaN",
    "Infinity",
    "pending",
    "١٢",
]
DATES = [
    None,
    "",
    " ",
    "2024-03-07",
    "2024-03-08 14:05:00",
    "2018-11-04T00:30:00",
    "3/9/2024",
    "2024-03-10T23:59:59Z",
    "2024/3/7",
    "20240311",
    " 2024-02-29 ",
    "2023-02-29",
    "27/11/2024",
    "2024-03-07 25:00:00",
    "2024-3-7",
    "2024-03-07Z",
    "2024-03-07T14:05",
    "soon",
]
PHONES = [
    None,
    "",
    " ",
    "0000000000",
    "5550100001",
    "555-010-0001",
    "+15550100002",
    " 5550100003\n",
    "5550100004",
    "555010",
    "+1555-010-0001",
]
EMAILS = [
    None,
    "",
    "\t",
    "a@example.com",
    "A@EXAMPLE.COM",
    " b@example.org ",
    "c@example",
    "@x.org",
]
NOTES = [
    None,
    "",
    'say "hi"',
    "a\\",
    "one\ntwo",
    "one\r\ntwo",
    "cr\ronly",
    " #, ",
    "é" * 30_000,
]
BATCH_TIMES = [
    "2024-03-04T02:00:00Z",
    "2024-03-11T02:00:00Z",
    "2024-10-07T02:00:00Z",
    "2024-10-07T09:00:00Z",
    "2025-01-06T02:00:00Z",
    "2024-13-45T00:00:00Z",
    "by hand",
]
HEADERS = [
    "order_id,customer_id,name,store_id,product_id,category,amount,price,quantity,order_date,phone",
    "Order_ID,store_id,product_id,customer_id,Name,order_date,price,quantity,amount,email",
    "order_id,customer_id,store_id,product_id,amount,AMOUNT,status,layer,paid,updated_by",
    "id,Name,phone,email,signup_date",
    "Code,store_name,district,phone",
    "shift,close_time,revenue,cost",
    "name,Total",
    "name,sales,price,email,phone",
    "quantity,a.b,`c`,,upload_id",
]

_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    rows_xml: str, strings_xml: str = "", styles_xml: str = "", properties_xml: str = ""
) -> bytes:
    """Build an XLSX workbook with ``rows_xml`` in its first sheet, stored after the second."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        items = [
            f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, start=1)
        ]
        return f"<Relationships>{''.join(items)}</Relationships>"

    def build_part_xml(root: str, content: str) -> str:
        return f'<{root} xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{content}</{root}>'

    sheets_xml = (
        '<sheets><sheet name="A" r:id="rId2"/><sheet name="B" r:id="rId1"/></sheets>'
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/workbook.xml": build_part_xml("workbook", properties_xml + sheets_xml),
        "xl/worksheets/sheet1.xml": build_part_xml(
            "worksheet", f"<sheetData>{build_sheet_xml([['no']])}</sheetData>"
        ),
        "xl/worksheets/sheet2.xml": build_part_xml(
            "worksheet", f"<sheetData>{rows_xml}</sheetData>"
        ),
        "xl/sharedStrings.xml": build_part_xml("sst", strings_xml),
        "xl/styles.xml": build_part_xml("styleSheet", styles_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_sheet_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Serialize rows of strings as worksheet XML, omitting null cells."""
    return "".join(
        "<row>"
        + "".join(
            f'<c r="{chr(65 + column_index)}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for column_index, text in enumerate(row)
            if text is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def build_csv_bytes(rows: Sequence[Sequence[str | None]]) -> bytes:
    """Serialize rows of strings as CSV bytes."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def uploads(
    spark: SparkSession, *files: tuple[str, bytes | None], first_id: int = 1
) -> DataFrame:
    """Create a single-batch uploads DataFrame from (file name, content) pairs."""
    rows = [
        (upload_id, datetime(2026, 1, 1), None, name, content)
        for upload_id, (name, content) in enumerate(files, start=first_id)
    ]
    return spark.createDataFrame(rows, SCHEMAS["uploads"])


def write_feeds(
    spark: SparkSession, folder: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write every feed to ``folder`` as Parquet. Feeds missing from ``tables`` are empty."""
    for name, schema in ALL_SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate feeds of mostly edge cases: nulls, ties, duplicates, extreme IDs and odd formats."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_row_orders(count: int) -> list[int]:
        return [-(2**63), 2**63 - 1, *rng.sample(range(-5_000, 5_000), count - 2)]

    def random_id(max_id: int) -> int | None:
        return choice([None, 2**62 + 1, 1, 1, 1, *range(1, max_id + 1)])

    def random_amount() -> float | None:
        typical_amount = rng.randrange(9_999) / 100
        return choice([None, NAN, 0.0, -0.0, -2.5, 1.1, 2.2, 3.3, 10.0, typical_amount])

    def random_lineage(layer: str) -> tuple:
        return (
            choice(BATCH_TIMES),
            choice(["till", "Till", "web"]),
            choice(["a.csv", "A.csv", "é b"]),
            layer,
        )

    def random_timestamp() -> datetime | None:
        start = choice(
            [datetime(2023, 12, 25), datetime(2024, 3, 20), datetime(2024, 9, 20)]
        )
        return choice(
            [None, *[start + timedelta(seconds=rng.uniform(0, 20 * 86_400))] * 9]
        )

    def random_date_bound() -> date | None:
        return choice(
            [
                None,
                date.min,
                date.max,
                *[(random_timestamp() or datetime.min).date()] * 4,
            ]
        )

    def random_receipt(row_order: int) -> tuple:
        lineage = random_lineage("silver")
        is_valid = rng.random() < (0.5 if lineage[2] == "A.csv" else 0.9)
        reasons = [
            "Negative amount; Invalid phone format",
            "Invalid email format!",
            "Imputed x; y",
        ]
        sale = (
            choice(NAMES),
            choice([1, 1, 2, 9]),
            rng.randrange(14),
            random_amount(),
            random_amount(),
            random_timestamp(),
        )
        reason = choice(["", "Imputed quantity"] if is_valid else reasons)
        return (
            row_order,
            random_id(300) or 0,
            *sale,
            *lineage,
            is_valid,
            reason,
            "validated",
        )

    upload_rows = _generate_edge_case_uploads(rng)
    return {
        "uploads": upload_rows,
        "bronze_orders": [
            (
                order,
                random_id(4),
                random_id(3),
                choice(NAMES),
                random_id(2),
                random_id(3),
                choice(NAMES),
                choice(AMOUNTS),
                random_amount(),
                choice([None, 1, 2, -1]),
                choice(DATES),
                choice(PHONES),
                choice(EMAILS),
                choice(NOTES),
                *random_lineage("bronze"),
            )
            for order in generate_row_orders(400)
        ],
        "bronze_customers": [
            (
                order,
                random_id(40),
                choice(NAMES[3:7]),
                choice([*PHONES, *[None] * 30]),
                choice([*EMAILS, *[None] * 30]),
                choice([None, "X"]),
                choice(DATES),
                *random_lineage("bronze"),
            )
            for order in generate_row_orders(120)
        ],
        "silver_receipts": [
            random_receipt(order) for order in generate_row_orders(400)
        ],
        "till_totals": [
            (
                choice(NAMES),
                choice(DATES),
                choice(AMOUNTS),
                random_amount(),
                choice([None, -3, 4]),
                None,
                choice(NAMES),
            )
            for _ in range(30)
        ]
        * 2,
        "products": [
            (
                order,
                random_id(10),
                choice([None, "A", "B"]),
                choice(NAMES),
                choice(NAMES),
                random_amount(),
                random_amount(),
            )
            for order in generate_row_orders(25)
        ],
        "stores": [
            (
                order,
                random_id(2),
                random_id(2),
                choice(NAMES),
                choice(NAMES),
                choice(PHONES),
                choice(NAMES),
            )
            for order in generate_row_orders(8)
        ],
        "report_requests": [
            (
                request_id,
                choice(
                    [
                        None,
                        "Top_Sales",
                        "top_sales",
                        "top_customers",
                        "top_customers",
                        "sales_by_period",
                        "product_breakdown",
                        "date_range",
                        "date_range",
                    ]
                ),
                choice([None, -1, 0, 1, 3, 2**31 - 1]),
                choice(
                    [
                        None,
                        "Margin",
                        "total_revenue",
                        "Quality_Score",
                        "Transaction_Count",
                    ]
                ),
                choice([None, "month", "Month", "quarter", "day"]),
                random_date_bound(),
                random_date_bound(),
            )
            for request_id in range(120)
        ]
        + [(120, "date_range", None, None, None, None, None)],
        "orders": [
            (order, random_id(15), "O", random_amount(), random_timestamp(), None)
            for order in generate_row_orders(80)
        ],
        "large_csv_blocks": split_into_byte_blocks(upload_rows, rng),
    }


def split_into_byte_blocks(
    upload_rows: Sequence[tuple], rng: random.Random
) -> list[tuple]:
    """Split uploads at random offsets into shuffled blocks, some empty, with interleaved IDs."""
    blocks = []
    for file_index, (*metadata, content) in enumerate(upload_rows):
        content = content or b""
        offsets = sorted(
            [0, 1, *rng.choices(range(len(content) + 1), k=9), len(content)]
        )
        for block_index, (start, end) in enumerate(pairwise(offsets)):
            blocks.append(
                (block_index * 1_000 + file_index, *metadata, content[start:end])
            )
    return rng.sample(blocks, len(blocks))


def _generate_edge_case_uploads(rng: random.Random) -> list[tuple]:
    choice = rng.choice

    def random_cell(column: str, well_formed: bool) -> str | None:
        column = column.lower()
        if "date" in column or "time" in column:
            return choice([None, "20240307", "20240309"] if well_formed else DATES)
        if column in (
            "amount",
            "price",
            "quantity",
            "revenue",
            "sales",
            "cost",
            "total",
        ):
            return choice(
                [None, "1", "2.5", "-3", "-8", " 4 "] if well_formed else AMOUNTS
            )
        if column == "paid":
            return choice(["TRUE", "false", "false", None])
        if column.endswith(("id", "code")):
            return choice([None, "x", "+1", " 2", str(2**63), "2", *["1"] * 12])
        return choice({"phone": PHONES, "email": EMAILS}.get(column, NAMES))

    files = [
        ("broken.csv", None),
        ("broken.csv", b""),
        ("broken.csv", b"a,b\n1,\xff\n"),
        ("broken.csv", b'a,b\n1,"open\n'),
        ("broken.csv", b"a,b\n1,2,3\n"),
        ("broken.xlsx", b"a,b\n1,2\n"),
        ("notes.txt", b"a,b\n1,2\n"),
        ("csv", b"a,b\n1,2\n"),
        ("fine.csv", b"a,b\n1,2\n"),
    ]
    for _ in range(45):
        header, well_formed = choice(HEADERS).split(","), rng.random() < 0.5
        row_count = choice([0, 1, 2, 9, 20, 150])
        rows = [
            header,
            *(
                [random_cell(column, well_formed) for column in header]
                for _ in range(row_count)
            ),
        ]
        as_workbook = rng.random() < 0.25
        content = (
            build_workbook(build_sheet_xml(rows))
            if as_workbook
            else build_csv_bytes(rows)
        )
        files.append(
            (
                choice(["Feed.XLSX"] if as_workbook else ["feed.csv", "FEED.csv"]),
                content,
            )
        )
    files += [("again_" + name, content) for name, content in rng.sample(files, 8)]
    rng.shuffle(files)
    batch_times = [datetime(2018, 11, 4, 0, minute, 5, 999_000) for minute in range(35)]
    return [
        (
            index * 10**10,
            choice(batch_times),
            choice([None, "uploaded_files", "till"]),
            *file,
        )
        for index, file in enumerate(files, start=-3)
    ]
