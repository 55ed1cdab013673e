"""Row-by-row Python reference implementations of the upload queries.

This module is independent of the library, so library bugs cannot leak into the expected results.
"""

import io
import math
import re
import statistics
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

NULL_MARKERS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}
LINEAGE_COLUMNS = ["_ingestion_timestamp", "_source_system", "source_file", "layer"]
ORDER_KEYS = ["order_id", "customer_id", "store_id", "product_id"]
ORDER_COLUMNS = (
    "order_id customer_id name store_id product_id category amount price quantity order_date phone"
    " email note status"
).split()
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CONTACT_PATTERNS = {
    "phone": r"(\+1)?[0-9]{10}|[0-9]{3}-[0-9]{3}-[0-9]{4}",
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
}


@dataclass
class File:
    upload_id: int
    batch_time: datetime
    source_system: str | None
    file_name: str
    content: bytes | None

    def __post_init__(self):
        self.status, self.header, self.records = "unsupported", [], []
        for extension, reader in ((".csv", read_csv), (".xlsx", read_workbook)):
            if self.file_name.lower().endswith(extension):
                try:
                    self.header, *rows = reader(self.content or b"")
                except (ValueError, zipfile.BadZipFile):
                    self.status = "unreadable"
                    continue
                self.status = "ingested"
                padded_rows = [
                    (row + [None] * len(self.header))[: len(self.header)]
                    for row in rows
                ]
                self.records = [
                    [None if c in NULL_MARKERS else c for c in row]
                    for row in padded_rows
                ]
        self.names = [name.lower() for name in self.header]
        self.stamp = self.batch_time.strftime("%Y-%m-%dT%H:%M:%SZ")
        self.sender = (
            "uploaded_files" if self.source_system is None else self.source_system
        )

    def by_name(self, columns):
        indices = [
            self.names.index(name) if name in self.names else None for name in columns
        ]
        return [
            [None if col_idx is None else row[col_idx] for col_idx in indices]
            for row in self.records
        ]


@cache
def load(folder):
    rows = pq.read_table(f"{folder}/uploads.parquet").to_pylist()
    return sorted((File(**row) for row in rows), key=lambda file: file.upload_id)


@cache
def load_large(folder):
    blocks = (
        pq.read_table(f"{folder}/large_csv_blocks.parquet")
        .sort_by("block_id")
        .to_pylist()
    )
    return [
        File(
            file_id,
            file_blocks[0]["batch_time"],
            None,
            ".csv",
            b"".join(block["content"] for block in file_blocks),
        )
        for file_id, file_blocks in sorted(
            group_by(blocks, lambda block: block["file_id"]).items()
        )
    ]


def read_csv(content):
    text, rows, row, offset = content.decode("utf-8-sig") + "\n", [], [], 0
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!")([^,\n]*?))(,|\r?\n)')
    while offset < len(text):
        match = field_pattern.match(text, offset)
        if not match:
            raise ValueError("open quote")
        row.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if match[3] != ",":
            if len(row) > 1 or match[2] != "":
                rows.append(row)
            row = []
        offset = match.end()
    if any(len(row) > len(rows[0]) for row in rows):
        raise ValueError("surplus fields")
    return rows


def read_workbook(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    first_sheet_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    (target,) = [
        x.getAttribute("Target")
        for x in relationships
        if x.getAttribute("Id") == first_sheet_id
    ]
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = []
    for row in find_elements("xl/" + target.removeprefix("/xl/"), "row"):
        values = {}
        for cell in row.getElementsByTagName("c"):
            cell_type = cell.getAttribute("t")
            value = get_text(cell, "v")
            if not cell.childNodes:
                continue
            if cell_type == "s":
                value = shared_strings[int(value)]
            elif cell_type in ("inlineStr", "b", "e"):
                value = {
                    "inlineStr": get_text(cell, "t"),
                    "b": str(value == "1"),
                    "e": None,
                }[cell_type]
            elif cell.getAttribute("s") not in ("", "0"):
                timestamp = datetime(1899, 12, 30) + timedelta(
                    days=float(value), seconds=0.5
                )
                value = timestamp.strftime("%Y-%m-%d %H:%M:%S")
            values[ord(cell.getAttribute("r")[0]) - ord("A")] = value
        rows += [values] * bool(values)
    indices = range(
        max(col_idx for row in rows for col_idx in row if row[col_idx] != "") + 1
    )
    header = [rows[0].get(col_idx) or f"Unnamed: {col_idx}" for col_idx in indices]
    return [header, *([row.get(col_idx) for col_idx in indices] for row in rows[1:])]


def parse_integer(text):
    is_integer = text is not None and re.fullmatch("[+-]?[0-9]+", text.strip())
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def number(text):
    is_number = text is not None and re.fullmatch(DECIMAL_PATTERN, text.strip())
    return float(text) if is_number and math.isfinite(float(text)) else None


def day(text):
    date_patterns = (
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)"
        r"([ T](?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)Z?)?",
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
        r"(?P<year>\d{4})/(?P<month>\d\d?)/(?P<day>\d\d?)",
        r"(?P<year>\d{4})(?P<month>\d\d)(?P<day>\d\d)",
    )
    for pattern in date_patterns:
        if match := re.fullmatch(pattern, (text or "").strip(), re.ASCII):
            try:
                return datetime(
                    **{part: int(n) for part, n in match.groupdict("0").items()}
                ).date()
            except ValueError:
                return None
    return None


def tidy(text):
    return (text or "").strip().lower()


def is_valid_contact(name, text):
    return (
        name not in CONTACT_PATTERNS
        or not text
        or bool(re.fullmatch(CONTACT_PATTERNS[name], text.strip()))
    )


def median(values):
    return statistics.median([value for value in values if value is not None] or [0.0])


def infer_column_type(name, cells):
    values = [cell.strip() for cell in cells if cell is not None]
    if name in CONTACT_PATTERNS:
        return "string"
    if values and all(parse_integer(value) is not None for value in values):
        return "bigint"
    if all(re.fullmatch(DECIMAL_PATTERN, value) for value in values):
        return "double"
    return (
        "boolean"
        if all(value.lower() in ("true", "false") for value in values)
        else "string"
    )


def infer_column_roles(header, records):
    """Map each role to its column indices, in the same order as the output's flag columns."""
    candidate_indices = [
        i for i, name in enumerate(header) if name.lower() not in LINEAGE_COLUMNS
    ]

    def find_by_substring(*substrings):
        return [
            i
            for i in candidate_indices
            if any(substring in header[i].lower() for substring in substrings)
        ]

    def find_by_name(*names):
        return [i for i, name in enumerate(header) if name in names]

    types = [
        infer_column_type(name, [row[i] for row in records])
        for i, name in enumerate(header)
    ]
    numeric_indices = [i for i in candidate_indices if types[i] in ("bigint", "double")]
    code_indices = [i for i, name in enumerate(header) if name.lower() == "code"]
    key_indices = find_by_substring("id") + code_indices or find_by_name("name")
    return {
        "key": key_indices,
        "imputed": [i for i in numeric_indices if i not in key_indices],
        "text": find_by_name("name", "Name", "product_name", "store_name", "category"),
        "numeric": find_by_name(
            "amount", "price", "quantity", "revenue", "sales", "cost"
        ),
        "temporal": [
            i for i in find_by_substring("date", "time") if i not in numeric_indices
        ],
        "non_negative": find_by_name("amount", "price", "revenue", "sales"),
        "contact": find_by_name("phone", "email"),
        "entity": (
            find_by_substring("name", "store", "product")
            or find_by_substring("id")
            or candidate_indices
        )[:1],
        "date": find_by_substring("date", "time")[:1],
        "amount": find_by_substring("amount", "price", "revenue", "sales", "total")[:1],
    }


def summarize(facts):
    """Aggregate ``(entity, date, amount, is_valid, ...)`` fact tuples by entity."""
    for entity, entity_facts in group_by(facts, lambda fact: fact[0]).items():
        _, dates, amounts, valid_flags, *_ = zip(*entity_facts)
        dates = [date for date in dates if date]
        date_range = min(dates, default=None), max(dates, default=None)
        yield entity, sum(amounts), len(entity_facts), sum(amounts) / len(
            entity_facts
        ), *date_range, sum(valid_flags) / len(entity_facts)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def infer_facts(header, records, batch_time):
    roles = infer_column_roles(header, records)
    keyed_rows = [
        row for row in records if all(row[i] is not None for i in roles["key"])
    ]
    indices_to_impute = [
        i for i in roles["imputed"] if any(row[i] is None for row in keyed_rows)
    ]
    medians = {
        i: median(number(row[i]) for row in keyed_rows) for i in indices_to_impute
    }
    facts = {}
    for row_no, row in enumerate(keyed_rows):
        text_values = [
            tidy(cell) if i in roles["text"] else cell for i, cell in enumerate(row)
        ]
        numeric_values = [
            medians.get(i) if cell is None else number(cell)
            for i, cell in enumerate(row)
        ]
        negative_columns = {
            header[i] for i in roles["non_negative"] if (numeric_values[i] or 0) < 0
        }
        malformed_columns = {
            name for name, cell in zip(header, row) if not is_valid_contact(name, cell)
        }
        reasons = [
            *(f"Imputed {header[i]}" for i in medians if row[i] is None),
            *(f"Negative {name}" for name in sorted(negative_columns)),
            *(
                f"Invalid {name} format"
                for name in CONTACT_PATTERNS
                if name in malformed_columns
            ),
        ]
        (entity_idx,) = roles["entity"]
        entity = (
            repr(numeric_values[entity_idx])
            if entity_idx in medians
            else text_values[entity_idx]
        )
        fact = (
            "UNKNOWN" if entity is None else entity,
            day(row[roles["date"][0]]) if roles["date"] else batch_time.date(),
            numeric_values[roles["amount"][0]] or 0.0 if roles["amount"] else 1.0,
            not (negative_columns or malformed_columns),
            "; ".join(reasons),
        )
        facts.setdefault(tuple(text_values[i] for i in roles["key"]) or row_no, fact)
    return list(facts.values())


def filter_readable_files(files):
    return [file for file in files if file.status == "ingested"]


def group_by_batch(files):
    return group_by(files, lambda file: file.batch_time).items()


def scan_cells(files, extension):
    return [
        (file.upload_id, row_no, col_idx + 1, file.header[col_idx], cell)
        for file in files
        if file.file_name.lower().endswith(extension)
        for row_no, row in enumerate(file.records, start=1)
        for col_idx, cell in enumerate(row)
    ]


def upload_schema_inference(files):
    for file in files:
        for col_idx, name in enumerate(file.header):
            cells = [row[col_idx] for row in file.records]
            counts = cells.count(None), len(cells) - cells.count(None)
            yield file.upload_id, col_idx + 1, name, infer_column_type(
                name, cells
            ), *counts


def upload_column_roles(files):
    for file in files:
        role_indices = infer_column_roles(file.header, file.records).values()
        for col_idx, name in enumerate(file.header):
            yield file.upload_id, col_idx + 1, name, *(
                col_idx in indices for indices in role_indices
            )


def upload_schema_drift(files):
    for feed in group_by(
        filter_readable_files(files), lambda f: (f.source_system, f.file_name.lower())
    ).values():
        for previous, current in zip(feed, feed[1:]):
            old_columns, new_columns = list(dict.fromkeys(previous.names)), list(
                dict.fromkeys(current.names)
            )
            is_reordered = [name for name in old_columns if name in new_columns] != [
                name for name in new_columns if name in old_columns
            ]
            changes = sorted({*new_columns} - {*old_columns}), sorted(
                {*old_columns} - {*new_columns}
            )
            yield current.upload_id, previous.upload_id, *changes, is_reordered


def bronze_file_summary(files):
    for file in files:
        schema = file.header + LINEAGE_COLUMNS if file.header else []
        counts = len(file.records), len(schema)
        yield file.upload_id, file.file_name, file.status, *counts, schema, file.stamp, file.sender


def bronze_batch_summary(files):
    for batch_time, batch in group_by_batch(files):
        readable_files = filter_readable_files(batch)
        column_count = len({name for file in readable_files for name in file.names}) + 4
        row_count = sum(len(file.records) for file in readable_files)
        yield batch_time, len(readable_files), len(batch) - len(
            readable_files
        ), row_count, column_count


def bronze_ingest_uploads(files):
    for file in files:
        for row_no, row in enumerate(file.by_name(ORDER_COLUMNS), start=1):
            yield file.upload_id, row_no, *row, file.stamp, file.sender, file.file_name, "bronze"


def bronze_incremental_load(files):
    upload_id_by_content = {}
    for file in files:
        if file.status != "ingested":
            outcome = file.status, None, 0
        elif (
            upload_id_by_content.setdefault(file.content, file.upload_id)
            == file.upload_id
        ):
            outcome = "loaded", None, len(file.records)
        else:
            outcome = "resent", upload_id_by_content[file.content], 0
        yield file.upload_id, file.file_name, *outcome


def silver_mixed_batch_losses(files):
    for _, batch in group_by_batch(filter_readable_files(files)):
        columns = {name for file in batch for name in file.names}
        id_columns = {name for name in columns if "id" in name or name == "code"}
        keys = sorted(id_columns or columns & {"name"})
        seen_keys = set()
        for file in batch:
            outcomes = Counter()
            for row in file.by_name(keys):
                key = tuple(map(tidy, row) if keys == ["name"] else row)
                if None in row:
                    outcomes["null"] += 1
                else:
                    outcomes["repeat" if keys and key in seen_keys else "kept"] += 1
                    seen_keys.add(key)
            counts = outcomes["null"], outcomes["repeat"], outcomes["kept"]
            yield file.upload_id, keys, len(file.records), *counts


def build_order_facts(files):
    order_lines = [
        (file.stamp, dict(zip(ORDER_COLUMNS, row)))
        for file in files
        for row in file.by_name(ORDER_COLUMNS)
    ]
    keyed_rows = [
        ((ingested_at, *(parse_integer(row[key]) for key in ORDER_KEYS)), row)
        for ingested_at, row in order_lines
    ]
    keyed_rows = [(key, row) for key, row in keyed_rows if None not in key]
    median_price = median(number(row["price"]) for _, row in keyed_rows)
    facts = {}
    for key, row in keyed_rows:
        amount = number(row["amount"]) or 0.0
        price = number(row["price"])
        is_valid = amount >= 0 and (median_price if price is None else price) >= 0
        is_valid &= all(is_valid_contact(name, row[name]) for name in CONTACT_PATTERNS)
        facts.setdefault(
            key, (tidy(row["name"]), day(row["order_date"]), amount, is_valid)
        )
    return list(facts.values())


def uploads_to_gold(files):
    return summarize(build_order_facts(files))


def rerun_on_changed_files(files):
    latest_by_name = {file.file_name: file for file in files}
    initial_files = [file for file in files if file.batch_time.year < 2024]
    latest_files = [file for file in files if latest_by_name[file.file_name] is file]
    previous_ids = set()
    for run_no, run_files in enumerate([initial_files, files, latest_files], start=1):
        current_ids, facts = {file.upload_id for file in run_files}, build_order_facts(
            run_files
        )
        order_line_count = sum(
            len(file.records) for file in run_files if "order_id" in file.names
        )
        bronze_metrics = len(filter_readable_files(run_files)), sum(
            len(file.records) for file in run_files
        )
        silver_metrics = (
            len(facts),
            order_line_count - len(facts),
            sum(fact[3] for fact in facts),
        )
        gold_metrics = len({fact[0] for fact in facts}), sum(
            (fact[2] for fact in facts), 0.0
        )
        yield run_no, len(current_ids - previous_ids), len(
            previous_ids - current_ids
        ), *bronze_metrics, *silver_metrics, *gold_metrics
        previous_ids = current_ids


def uploads_to_gold_guessed_roles(files):
    for file in filter_readable_files(files):
        for summary in summarize(
            infer_facts(file.header, file.records, file.batch_time)
        ):
            yield file.upload_id, *summary


def build_batch_facts(files):
    for batch_time, batch in group_by_batch(filter_readable_files(files)):
        header = list(dict.fromkeys(name for file in batch for name in file.names))
        records = [row for file in batch for row in file.by_name(header)]
        yield batch_time, infer_facts(header, records, batch_time)


def mixed_batch_to_gold(files):
    return [
        (batch_time, *summary)
        for batch_time, facts in build_batch_facts(files)
        for summary in summarize(facts)
    ]


def default_run_to_bi(files):
    for batch_time, facts in build_batch_facts(files):
        total_count = len(facts)
        valid_count = sum(fact[3] for fact in facts)
        issues = list(dict.fromkeys(fact[4] for fact in facts if not fact[3]))
        quality_metrics = (
            total_count,
            valid_count,
            total_count - valid_count,
            round(100 * valid_count / (total_count or 1), 2),
            issues,
        )
        gold_metrics = "failed", *[None] * 5
        if facts:
            entities, revenues, _, avg_amounts, _, _, quality_scores = zip(
                *summarize(facts)
            )
            mean = statistics.mean
            gold_metrics = (
                "success",
                len(entities),
                sum(revenues),
                mean(avg_amounts),
                total_count,
                mean(quality_scores),
            )
        dates = {fact[1] for fact in facts} - {None}
        yield batch_time, *quality_metrics, *gold_metrics, len(dates), datetime(
            2026, 1, 1
        )


REFERENCE_QUERIES = {
    "csv_scan": lambda files: scan_cells(files, ".csv"),
    "excel_scan": lambda files: scan_cells(files, ".xlsx"),
    "upload_schema_inference": upload_schema_inference,
    "upload_column_roles": upload_column_roles,
    "upload_schema_drift": upload_schema_drift,
    "bronze_file_summary": bronze_file_summary,
    "bronze_batch_summary": bronze_batch_summary,
    "bronze_ingest_uploads": bronze_ingest_uploads,
    "stream_bronze_ingest": bronze_ingest_uploads,
    "bronze_incremental_load": bronze_incremental_load,
    "silver_mixed_batch_losses": silver_mixed_batch_losses,
    "uploads_to_gold": uploads_to_gold,
    "uploads_to_gold_guessed_roles": uploads_to_gold_guessed_roles,
    "mixed_batch_to_gold": mixed_batch_to_gold,
    "large_csv_to_gold": uploads_to_gold,
    "default_run_to_bi": default_run_to_bi,
    "rerun_on_changed_files": rerun_on_changed_files,
}


def compute_expected(query_name, folder):
    return REFERENCE_QUERIES[query_name](
        load_large(folder) if query_name == "large_csv_to_gold" else load(folder)
    )
