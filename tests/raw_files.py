"""Raw CSV and workbook test helpers: file builders and slow, naive reference readers.

These helpers share no code with the library's reader or writer.
"""

import io
import re
import zipfile
from datetime import date, timedelta
from decimal import Decimal
from xml.dom import minidom
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
COLUMN_LETTERS = [a + b for a in ("", "A", "B") for b in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
EXCEL_EPOCH = date(1899, 12, 30)


def build_workbook(
    sheets: dict[str, str], strings_xml: str = "", settings_xml: str = ""
) -> bytes:
    """Build a workbook from each sheet's row XML. Parts are numbered in reverse sheet order."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{s}" sheetId="{n}" r:id="s{n}"/>' for s, n in sheet_ids.items()
    )
    rels = "".join(
        f'<Relationship Id="s{n}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    rels += f'<Relationship Id="t" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    root_rel = f'<Relationship Id="w" Type="{RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    parts = {
        "_rels/.rels": f"<Relationships>{root_rel}</Relationships>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels}</Relationships>",
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings_xml}<sheets>{sheets_xml}</sheets>'
            "</workbook>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    for name, rows in sheets.items():
        xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build a workbook from Python values, using a mix of shared, inline and rich text strings."""
    shared_strings = []

    def render_cell(value, row: int, column: int) -> str:
        tag_start = f'<c r="{COLUMN_LETTERS[column]}{row}"'
        if isinstance(value, bool):
            return f'{tag_start} t="b"><v>{int(value)}</v></c>'
        if isinstance(value, date):
            return f'{tag_start} s="1"><v>{(value - EXCEL_EPOCH).days}</v></c>'
        if not isinstance(value, str):
            return f"{tag_start}><v>{value}</v></c>"
        text = f"<t>{escape(value)}</t>"
        if (row + column) % 3 == 0:
            text = f"<r><t>{escape(value[:2])}</t></r><r><rPr/><t>{escape(value[2:])}</t></r>"
        if (row + column) % 2:
            return f'{tag_start} t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'{tag_start} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, row: list) -> str:
        cells = (
            render_cell(value, row_no, i)
            for i, value in enumerate(row)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    xml = {
        s: "".join(render_row(n, row) for n, row in enumerate(rows, 1))
        for s, rows in sheets.items()
    }
    return build_workbook(xml, "".join(shared_strings))


def read_workbook(content: bytes) -> dict[str, list[tuple[int, dict]]] | None:
    """Return each sheet's non-blank rows as (row number, {column index: value}).

    Return None if the ZIP archive is corrupt.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except zipfile.BadZipFile:
        return None

    def get_text(node, tag: str) -> str:
        raw = "".join(
            c.data for e in node.getElementsByTagName(tag) for c in e.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw)

    shared = parts.get("xl/sharedStrings.xml")
    strings = (
        [get_text(item, "t") for item in shared.getElementsByTagName("si")]
        if shared
        else []
    )
    readers = {
        "s": lambda cell: strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "b": lambda cell: get_text(cell, "v") == "1",
        "": lambda cell: Decimal(get_text(cell, "v")),
    }
    rels = parts["xl/_rels/workbook.xml.rels"].getElementsByTagName("Relationship")
    targets = {rel.getAttribute("Id"): rel.getAttribute("Target") for rel in rels}
    sheets = {}
    for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet"):
        part = parts["xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/")]
        rows = sheets[sheet.getAttribute("name")] = []
        for row in part.getElementsByTagName("row"):
            cells = {}
            for cell in row.getElementsByTagName("c"):
                if (value := readers[cell.getAttribute("t")](cell)) != "":
                    cells[
                        COLUMN_LETTERS.index(
                            cell.getAttribute("r").rstrip("0123456789")
                        )
                    ] = value
            if cells:
                rows.append((int(row.getAttribute("r")), cells))
    return sheets


def read_csv(content: bytes) -> list[tuple[int, dict]] | None:
    """Parse CSV records into the row format of :func:`read_workbook`, numbered from 0.

    Return None if the file is malformed.
    """
    try:
        text = content.decode("utf-8").removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    records, fields, position = [], [], 0
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*)"|([^",\r\n]*))(,|\r?\n|\Z)')
    while position < len(text) or fields:
        if not (match := field_pattern.match(text, position)):
            return None
        position = match.end()
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if match[3] != ",":
            if fields != [""] or match[1] is not None:
                records.append(fields)
            fields = []
    if len({len(record) for record in records}) > 1:
        return None
    return [(row_no, dict(enumerate(record))) for row_no, record in enumerate(records)]


def map_rows_by_header(
    rows: list[tuple[int, dict]], rename=str
) -> tuple[list[str], list[tuple[int, dict]]]:
    """Return a sheet's headers and its data rows, with cells keyed by header."""
    names = (
        {index: rename(text) for index, text in rows[0][1].items() if text}
        if rows
        else {}
    )
    data = [
        (n, {names[i]: v for i, v in cells.items() if i in names})
        for n, cells in rows[1:]
    ]
    return list(names.values()), data


def cast_value(value, data_type: str, from_csv: bool = False):
    if value is None or from_csv and value in ("", "-", "NA", "None"):
        return None
    is_text = isinstance(value, str)
    is_number = isinstance(value, Decimal)
    if data_type == "string":
        return str(value).lower() if isinstance(value, bool) else str(value)
    if data_type == "bigint":
        is_int = (
            is_number
            and value == int(value)
            or is_text
            and re.fullmatch("-?[0-9]+", value)
        )
        return int(value) if is_int and -(2**63) <= int(value) < 2**63 else None
    if data_type == "boolean":
        if from_csv:
            return {"true": True, "false": False}.get(value.lower())
        return value if isinstance(value, bool) else None
    try:
        if is_number:
            return EXCEL_EPOCH + timedelta(int(value))
        return (
            date.fromisoformat(value)
            if is_text and re.fullmatch(".{4}-..-..", value)
            else None
        )
    except (ValueError, OverflowError):
        return None


def parse_strict_id(cells: dict) -> int | None:
    value = cells.get("material_id")
    return (
        None
        if isinstance(value, str) and value.startswith("-")
        else cast_value(value, "bigint")
    )
