"""Serialize Arrow data to an XLSX workbook, one batch at a time. Runs inside Spark tasks."""

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc

# Limits of the XLSX format.
MAX_SHEET_ROWS = 1_048_576
MAX_CELL_CHARACTERS = 32_767
MAX_EXACT_NUMBER = 10**15 - 1

# Date serials for 1970-01-01 and 1900-03-01. Spreadsheet programs disagree before the latter.
UNIX_EPOCH_SERIAL = 25_569
FIRST_SAFE_SERIAL = 61

ROWS_PER_CHUNK = 2_000
MARKUP_PER_CELL = 100

# Characters invalid in XML are encoded as _xHHHH_, so literal text of that form is escaped too. The
# hints are a fast pre-check: any UTF-8 text that needs either escape contains at least one of them.
NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})"
)
ESCAPE_HINTS = (
    b"_x",
    b"\xef\xbf",
    *(bytes([c]) for c in range(32) if c not in b"\t\n\r"),
)
XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Cell style 1 is the date format and style 2 is the bold header.
STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
    '<fonts count="2"><font><sz val="11"/></font><font><b/><sz val="11"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf/><xf numFmtId="164" applyNumberFormat="1"/>'
    '<xf fontId="1" applyFont="1"/></cellXfs></styleSheet>'
)
SHEET_START_XML = (
    f'{XML_DECLARATION}<worksheet xmlns="{SPREADSHEET_NS}"><sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView>'
    '</sheetViews><sheetFormatPr defaultColWidth="20" defaultRowHeight="15"/><sheetData>'
)


@dataclass(frozen=True)
class Sheet:
    """A worksheet definition: the header for each column and the choices for dropdown columns."""

    name: str
    headers: Mapping[str, str]
    dropdowns: Mapping[str, Sequence[str]] = field(default_factory=dict)


class SpooledRows:
    """Rows buffered in a temporary ``file`` and re-read per sheet. The file must start empty."""

    def __init__(self, file: BinaryIO):
        self.num_rows = self.nbytes = 0
        self._file = file
        self._starts: list[int] = []

    def append(self, batch: pa.RecordBatch) -> None:
        self._starts.append(self._file.seek(0, io.SEEK_END))
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        with pa.ipc.new_stream(self._file, batch.schema, options=options) as stream:
            stream.write_batch(batch)
        self.num_rows += batch.num_rows
        self.nbytes += batch.nbytes

    def to_batches(self) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for offset in self._starts:
            self._file.seek(offset)
            yield pa.ipc.open_stream(self._file, options=options).read_next_batch()


def serialize_workbook(rows: pa.Table, sheets: Sequence[Sheet]) -> bytes:
    """Return the output of :func:`write_workbook` as bytes, for a table that fits in memory."""
    buffer = io.BytesIO()
    write_workbook(buffer, rows, sheets)
    return buffer.getvalue()


def write_workbook(
    file: BinaryIO, rows: pa.Table | SpooledRows, sheets: Sequence[Sheet]
) -> None:
    """Write a workbook in which each sheet selects its own columns from the same ``rows``."""
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for name, xml in _build_static_parts(sheets).items():
            package.writestr(name, XML_DECLARATION + xml)
        for number, sheet in enumerate(sheets, 1):
            # Escaping expands data by at most 7x. Enable ZIP64 only for sheets that may need it.
            max_bytes = 7 * rows.nbytes + MARKUP_PER_CELL * rows.num_rows * len(
                sheet.headers
            )
            name, use_zip64 = (
                f"xl/worksheets/sheet{number}.xml",
                max_bytes > zipfile.ZIP64_LIMIT,
            )
            with package.open(name, "w", force_zip64=use_zip64) as part:
                part.writelines(_sheet_xml(rows, sheet))


def _build_static_parts(sheets: Sequence[Sheet]) -> dict[str, str]:
    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="rId{number}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for number, (kind, target) in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{PACKAGE_NS}/relationships">{elements}</Relationships>'

    parts = [
        ("worksheet", f"worksheets/sheet{n}.xml") for n in range(1, len(sheets) + 1)
    ]
    parts.append(("styles", "styles.xml"))
    overrides_xml = "".join(
        f'<Override PartName="/xl/{target}" ContentType="{CONTENT_TYPE_PREFIX}.{kind}+xml"/>'
        for kind, target in [("sheet.main", "workbook.xml"), *parts]
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(sheet.name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, sheet in enumerate(sheets, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{PACKAGE_NS}/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><bookViews><workbookView/></bookViews>'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(*parts),
        "xl/styles.xml": STYLES_XML,
    }


def _sheet_xml(rows: pa.Table | SpooledRows, sheet: Sheet) -> Iterator[bytes]:
    yield SHEET_START_XML.encode()
    header = _rows_xml(
        [pa.array([text]) for text in sheet.headers.values()], first_row=1
    )
    yield header.replace(b"<c ", b'<c s="2" ')
    next_row = 2
    for batch in rows.to_batches():
        for start in range(0, batch.num_rows, ROWS_PER_CHUNK):
            chunk = batch.slice(start, ROWS_PER_CHUNK)
            yield _rows_xml([chunk[name] for name in sheet.headers], next_row)
            next_row += chunk.num_rows
    yield f"</sheetData>{_dropdowns_xml(sheet)}</worksheet>".encode()


def _dropdowns_xml(sheet: Sheet) -> str:
    letters = {name: _column_letters(index) for index, name in enumerate(sheet.headers)}
    rules = "".join(
        '<dataValidation type="list" showErrorMessage="1" '
        f'sqref="{letters[name]}2:{letters[name]}{MAX_SHEET_ROWS}">'
        f'<formula1>"{escape(",".join(choices))}"</formula1></dataValidation>'
        for name, choices in sheet.dropdowns.items()
    )
    return (
        rules
        and f'<dataValidations count="{len(sheet.dropdowns)}">{rules}</dataValidations>'
    )


def _rows_xml(columns: list[pa.Array], first_row: int) -> bytes:
    row_numbers = pa.array(range(first_row, first_row + len(columns[0]))).cast(
        pa.string()
    )
    cells = [
        _cells_xml(values, f'<c r="{_column_letters(index)}', row_numbers)
        for index, values in enumerate(columns)
    ]
    return _join_to_bytes(
        _concat_elementwise(
            '<row r="', row_numbers, '">', *cells, "</row>", null_handling="skip"
        )
    )


def _cells_xml(values: pa.Array, *address: pa.Array | str) -> pa.Array:
    """Return each cell's XML, or null to omit it. Values XLSX can't store exactly become text."""
    if pa.types.is_boolean(values.type):
        return _concat_elementwise(
            *address, '" t="b"><v>', pc.if_else(values, "1", "0"), "</v></c>"
        )
    strings = values.cast(pa.string())
    if pa.types.is_date32(values.type):
        serials = pc.add(values.cast(pa.int32()), UNIX_EPOCH_SERIAL)
        in_range = pc.greater_equal(serials, FIRST_SAFE_SERIAL)
        native_xml = _concat_elementwise(
            *address, '" s="1"><v>', serials.cast(pa.string()), "</v></c>"
        )
    elif pa.types.is_integer(values.type) or pa.types.is_floating(values.type):
        in_range = pc.less_equal(
            pc.abs(values.cast(pa.float64(), safe=False)), MAX_EXACT_NUMBER
        )
        native_xml = _concat_elementwise(*address, '"><v>', strings, "</v></c>")
    else:
        return _text_cells_xml(strings, *address)
    if in_range.false_count:
        return pc.if_else(in_range, native_xml, _text_cells_xml(strings, *address))
    return native_xml


def _text_cells_xml(strings: pa.Array, *address: pa.Array | str) -> pa.Array:
    # Most columns need no escaping, so check the raw bytes before processing each value.
    raw_bytes = _join_to_bytes(strings.drop_null())
    if any(hint in raw_bytes for hint in ESCAPE_HINTS):
        escaped = [
            text and NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
            for text in strings.to_pylist()
        ]
        strings = pa.array(escaped, pa.string())
    for character, entity in XML_ENTITIES.items():
        if character.encode() in raw_bytes:
            strings = pc.replace_substring(strings, character, entity)
    return _concat_elementwise(
        *address,
        '" t="inlineStr"><is><t xml:space="preserve">',
        strings,
        "</t></is></c>",
    )


def _concat_elementwise(
    *parts: pa.Array | str, null_handling: str = "emit_null"
) -> pa.Array:
    """Concatenate strings element-wise."""
    return pc.binary_join_element_wise(*parts, "", null_handling=null_handling)


def _join_to_bytes(strings: pa.Array) -> bytes:
    """Concatenate all strings in an array into a single bytes object."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings)
    return pc.binary_join(list_array, "")[0].as_buffer().to_pybytes()


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
