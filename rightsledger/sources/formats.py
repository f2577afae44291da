"""Parse the bytes of a CSV file or workbook into rows of strings. Runs inside Spark tasks.

Spark has no workbook source, and its CSV source can neither match columns by name across files nor
detect corrupt files. Type casting and all downstream processing are left to Spark.
"""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, read_csv

from rightsledger.functions.cells import BOOLEAN, CSV_NULL_TOKENS, NUMBER, TEXT

# All exceptions that parsing corrupt content can raise.
PARSE_ERRORS = (
    csv.Error,
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

RFC_4180_PATTERN = re.compile(r'(?:(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)(?:,|\r?\n|\Z))*+')
ESCAPED_CHARACTER_PATTERN = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
XML_CHUNK_BYTES = 1 << 14


class Row(NamedTuple):
    """A non-blank row: its row number and the text and storage type of each cell."""

    number: int
    texts: list[str | None]
    kinds: list[str]


def parse_csv(content: bytes) -> tuple[list[str], pa.Table]:
    """Strictly parse UTF-8 CSV into headers and string records, converting null tokens to null."""
    text = content.decode("utf-8-sig")
    if not RFC_4180_PATTERN.fullmatch(text):
        raise csv.Error("stray quote or carriage return")
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    if not (headers := next(filter(None, csv.reader(lines)), [])):
        return headers, pa.table({})
    types = {str(index): pa.string() for index in range(len(headers))}
    records = read_csv(
        pa.BufferReader(content),
        ReadOptions(
            column_names=list(types), block_size=len(content) + 1, use_threads=False
        ),
        ParseOptions(newlines_in_values=True),
        ConvertOptions(
            column_types=types, null_values=CSV_NULL_TOKENS, strings_can_be_null=True
        ),
    )
    return headers, records.slice(1)


class Workbook:
    """An XLSX reader that validates the file's integrity on open."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        if corrupt_part := self._zip.testzip():
            raise zipfile.BadZipFile(f"checksum mismatch in {corrupt_part}")
        workbook_part = dict(self._links("").values())["officeDocument"]
        workbook = ElementTree.fromstring(self._zip.read(workbook_part))
        self._space = workbook.tag[: workbook.tag.find("}") + 1]
        self._value_tag, self._text_tag = f"{self._space}v", f"{self._space}t"
        relationships = self._links(workbook_part)
        self.sheets = {
            sheet.get("name"): self._zip.getinfo(relationships[relationship_id][1])
            for sheet in workbook.iter(f"{self._space}sheet")
            for attribute, relationship_id in sheet.items()
            if attribute.endswith("}id")
        }
        properties = workbook.find(f"{self._space}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.day_zero = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        strings_part = dict(relationships.values()).get("sharedStrings")
        self._strings = (
            list(map(self._text, self._stream(strings_part, "*")))
            if strings_part
            else []
        )

    def rows(self, sheet_name: str) -> Iterator[Row]:
        """Yield the sheet's non-blank rows with their spreadsheet row numbers."""
        row_number = 0
        column_indices = _ColumnIndexLookup()
        for element in self._stream(
            self.sheets[sheet_name], f"*/{self._space}sheetData"
        ):
            row_number = int(element.get("r") or row_number + 1)
            texts, kinds = [], []
            for cell in element.findall(f"{self._space}c"):
                letters = cell.get("r", "").rstrip("0123456789")
                if letters and (num_skipped := column_indices[letters] - len(texts)):
                    if num_skipped < 0:
                        raise ValueError(
                            f"the cells of row {row_number} are out of order"
                        )
                    texts += [None] * num_skipped
                    kinds += [TEXT] * num_skipped
                text, kind = self._value(cell)
                texts.append(text or None)
                kinds.append(kind)
            if any(texts):
                yield Row(row_number, texts, kinds)

    def _value(self, cell: ElementTree.Element) -> tuple[str | None, str]:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell)), TEXT
        value = cell.findtext(self._value_tag)
        if not value or cell_type == "e":
            return None, TEXT
        if cell_type == "s":
            return self._strings[int(value)], TEXT
        if cell_type == "n":
            return value if value.isdigit() else _normalize_number(value), NUMBER
        if cell_type == "b":
            return "true" if value in ("1", "true") else "false", BOOLEAN
        return value.partition("T")[0] if cell_type == "d" else value, TEXT

    def _text(self, element: ElementTree.Element) -> str:
        """Extract a plain or rich text string, excluding phonetic hints."""
        text = element.findtext(self._text_tag) or "".join(
            run.findtext(self._text_tag, "")
            for run in element.findall(f"{self._space}r")
        )
        if "_x" in text:
            return ESCAPED_CHARACTER_PATTERN.sub(
                lambda match: chr(int(match[1], 16)), text
            )
        return text

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship id of ``part`` to its type and target part name."""
        folder, name = posixpath.split(part)
        relationships_xml = self._zip.read(
            posixpath.join(folder, "_rels", f"{name}.rels")
        )
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in ElementTree.fromstring(relationships_xml)
        }

    def _stream(
        self, part: zipfile.ZipInfo | str, parent_path: str
    ) -> Iterator[ElementTree.Element]:
        """Yield the children at ``parent_path``, keeping one XML chunk in memory at a time."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._zip.open(part) as xml:
            while chunk := xml.read(XML_CHUNK_BYTES):
                parser.feed(chunk)
                if (parent_element := document.find(parent_path)) is not None:
                    yield from parent_element[:-1]
                    del parent_element[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")


def _normalize_number(raw_value: str) -> str:
    """Convert ``1.20E3`` to ``1200``. Numbers far beyond any column's range keep their exponent."""
    number = Decimal(raw_value)
    return f"{number.normalize():f}" if abs(number.adjusted()) < 20 else raw_value


class _ColumnIndexLookup(dict):
    """A cached mapping of column letters to zero-based indices: ``A`` is 0 and ``AA`` is 26."""

    def __missing__(self, letters: str) -> int:
        if not re.fullmatch("[A-Z]{1,3}", letters):
            raise ValueError(f"{letters!r} is not a column")
        prefix_value = self[letters[:-1]] + 1 if letters[:-1] else 0
        self[letters] = prefix_value * 26 + ord(letters[-1]) - ord("A")
        return self[letters]
