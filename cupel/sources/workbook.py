"""Read the first sheet of an ``.xlsx`` workbook (ECMA-376) as text. Runs on executors."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    TypeError,
)


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Yield each row that stores a value, dropping trailing empty cells.

    The sheet is streamed, so it can be any size. Raises ``ValueError`` if the workbook is corrupt.
    """
    try:
        for row in filter(None, _Workbook(content).first_sheet()):
            last_index = max(
                (index for index, value in row.items() if value != ""), default=-1
            )
            yield list(map(row.get, range(last_index + 1)))
    except _CORRUPT_FILE_ERRORS as error:
        raise ValueError(f"the workbook cannot be opened: {error}") from error


def sheet_header(first_row: list[str | None], widest: int) -> list[str]:
    """Return a name for every used column, defaulting to ``Unnamed: <zero-based index>``."""
    names = first_row + [None] * (widest - len(first_row))
    return [name or f"Unnamed: {index}" for index, name in enumerate(names)]


class _Workbook:
    """An open workbook archive with its shared string and date style lookup tables."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = self._links("")["officeDocument"]
        rels = self._links(main_part)
        workbook = self._parse(main_part)
        self._namespace = workbook.tag.removesuffix("workbook")

        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (rel_id,) = [
            value for name, value in first_sheet.items() if name.endswith("}id")
        ]
        self._sheet_part = rels[rel_id]

        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.findall("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._strings: list[str] = []
        if "sharedStrings" in rels:
            self._strings = [
                self._text(s) for s in self._stream(rels["sharedStrings"], "si")
            ]
        self._date_styles = (
            _date_styles(self._parse(rels["styles"])) if "styles" in rels else ()
        )

    def first_sheet(self) -> Iterator[dict[int, str | None]]:
        """Yield each row's stored values keyed by column index. Error cells map to ``None``."""
        value_tag = self._namespace + "v"
        inline_tag = self._namespace + "is"
        get_column_index = cache(_parse_column_index)
        for row in self._stream(self._sheet_part, "row"):
            values, column_index = {}, -1
            for cell in row:
                address = cell.get("r")
                column_index = (
                    get_column_index(address.rstrip(digits))
                    if address
                    else column_index + 1
                )
                inline_string = cell.find(inline_tag)
                raw_value = cell.findtext(value_tag)
                if inline_string is not None:
                    values[column_index] = self._text(inline_string)
                elif raw_value:
                    values[column_index] = self._shown(
                        raw_value, cell.get("t", "n"), cell.get("s", "0")
                    )
            yield values

    def _shown(self, raw_value: str, cell_type: str, style_id: str) -> str | None:
        match cell_type:
            case "n":
                return (
                    self._moment(raw_value)
                    if style_id in self._date_styles
                    else raw_value
                )
            case "s":
                return self._strings[int(raw_value)]
            case "b":
                return str(raw_value in ("1", "true"))
            case "e":
                return None
        return _unescape(raw_value)

    def _moment(self, serial_date: str) -> str | None:
        try:
            return (
                self._day_zero + timedelta(seconds=round(float(serial_date) * 86_400))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return None

    def _text(self, item: Element) -> str:
        """Return the plain text or concatenated rich-text runs, excluding phonetic guides."""
        elements = [item, *item.findall(self._namespace + "r")]
        return _unescape(
            "".join(element.findtext(self._namespace + "t", "") for element in elements)
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in self._parse(posixpath.join(folder, "_rels", name + ".rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, tag_name: str) -> Iterator[Element]:
        tag = self._namespace + tag_name
        with self._archive.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            token in code.lower() for token in "ymdhs"
        )
    format_ids = [
        int(style.get("numFmtId", "0")) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _parse_column_index(letters: str) -> int:
    """Convert column letters such as ``AB`` to a zero-based index."""
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"{letters!r} is no column of a sheet")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _unescape(text: str) -> str:
    """Decode UTF-16 escapes such as ``_x000D_``, used for characters that XML cannot represent."""
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )
