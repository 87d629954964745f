"""Builders for small xlsx files, and a minimal reference parser to compare results against."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

from tallyhouse.schemas import SHEETS, Sheet
from tests.support.tables import Rows

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_EXCEL_EPOCH = date(1899, 12, 30)


class RawCellXml(str):
    """The attributes and content of a cell as they stand in the file, such as `t="e"><v>#N/A</v>`."""


def _cell_xml(value: object) -> str:
    if isinstance(value, RawCellXml):
        return value
    if isinstance(value, bool):
        return f't="b"><v>{value:d}</v>'
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    return (
        f"><v>{(value - _EXCEL_EPOCH).days if isinstance(value, date) else value}</v>"
    )


def _worksheet_xml(rows: Sequence[Sequence]) -> str:
    row_elements = []
    for row_number, row in enumerate(rows, start=1):
        non_null_cells = (
            (chr(ord("A") + index), value)
            for index, value in enumerate(row)
            if value is not None
        )
        cells = "".join(
            f'<c r="{letter}{row_number}" {_cell_xml(value)}</c>'
            for letter, value in non_null_cells
        )
        row_elements.append(f'<row r="{row_number}">{cells}</row>' if row else "")
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def _links(targets: Sequence[tuple[str, str]]) -> str:
    rels = (
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{uri}"/>'
        for n, (kind, uri) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(rels)}</Relationships>'


def xlsx(
    tabs: Mapping[str, Sequence[Sequence]],
    shared: Sequence[str] = (),
    settings: str = "",
    replaced: Mapping[str, str | None] | None = None,
) -> bytes:
    """Build a workbook with the given rows in each tab. `replaced` overrides archive parts; a None value omits the part."""
    sheets = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(tabs)
    )
    targets = [("worksheet", f"worksheets/sheet{n}.xml") for n in range(len(tabs))]
    namespaces = f'xmlns="{SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"'
    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f"<workbook {namespaces}>{settings}<sheets>{sheets}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _links(
            [*targets, ("sharedStrings", "/xl/sharedStrings.xml")]
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
        **{
            f"xl/worksheets/sheet{n}.xml": _worksheet_xml(rows)
            for n, rows in enumerate(tabs.values())
        },
        **(replaced or {}),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            if text is not None:
                archive.writestr(name, text)
    return buffer.getvalue()


def make_branch_workbook(rows: Rows, without: Sheet | None = None) -> bytes:
    """Build a workbook with a cover tab and the six sheets, using human-readable headers. NaN becomes an error cell."""
    tabs: dict[str, list] = {"About": [["Branch return"]]}
    for sheet in SHEETS:
        if sheet is not without:
            header = [
                column.replace("_", " ").title().replace("Ngn", "(NGN)")
                for column in sheet.columns
            ]
            data_rows = (
                [row.get(column) for column in sheet.columns]
                for row in rows.get(sheet, [])
            )
            error_cell = RawCellXml('t="e"><v>#NUM!</v>')
            tabs[sheet.tab] = [
                header,
                *(
                    [value if value == value else error_cell for value in row]
                    for row in data_rows
                ),
            ]
    return xlsx(tabs)


def make_file_record(file_name: str, content: bytes, hour: int = 0) -> dict:
    """Build a record for the workbook files table."""
    return {
        "file_name": file_name,
        "received_at": datetime(2025, 1, 1, hour, tzinfo=timezone.utc),
        "content": content,
    }


def reference_cells(
    content: bytes,
) -> dict[str, dict[int, dict[int, tuple[str, str]]]] | None:
    """Return each cell's (type, text) by tab, row and column (1-based), or None if the file is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): ElementTree.fromstring(archive.read(name))
        for name in archive.namelist()
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("sharedStrings.xml", [])
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["_rels/workbook.xml.rels"]
    }
    tabs = {}
    for sheet in parts["workbook.xml"].iter(f"{{{SPREADSHEET_NS}}}sheet"):
        rows = tabs[sheet.get("name")] = {}
        for cell in parts[targets[sheet.get(f"{{{_RELATIONSHIPS_NS}}}id")]].iter(
            f"{{{SPREADSHEET_NS}}}c"
        ):
            cell_type = cell.get("t", "n")
            text = cell.findtext(f"{{{SPREADSHEET_NS}}}v")
            if cell_type in ("s", "inlineStr"):
                cell_type, text = "s", (
                    shared_strings[int(text)]
                    if cell_type == "s"
                    else "".join(cell.itertext())
                )
            if text:
                letter, row_number = re.fullmatch(
                    r"([A-Z])(\d+)", cell.get("r")
                ).groups()
                rows.setdefault(int(row_number), {})[ord(letter) - ord("A") + 1] = (
                    cell_type,
                    text,
                )
    return tabs


def reference_column_name(header: str) -> str:
    """Normalize a header to a snake_case column name."""
    normalized = header.strip().lower().replace(" ", "_")
    return "".join(
        char for char in normalized if char in "abcdefghijklmnopqrstuvwxyz0123456789_"
    )


def _reference_value(cell_type: str, text: str, data_type: str) -> object:
    if data_type == "string":
        return text
    if data_type == "date":
        return (
            date.fromisoformat(text)
            if cell_type == "s"
            else _EXCEL_EPOCH + timedelta(days=int(float(text)))
        )
    if data_type == "boolean":
        boolean_literals = ["false", "f", "no", "n", "0", "true", "t", "yes", "y", "1"]
        return (
            boolean_literals.index(text.strip().lower()) >= 5
            if cell_type == "s"
            else float(text) != 0
        )
    return round(float(text)) if data_type == "int" else float(text)


def reference_rows(
    cells: Mapping[int, Mapping[int, tuple[str, str]]], sheet: Sheet
) -> dict[int, dict]:
    """Convert one tab from `reference_cells` to typed rows, keyed by row number."""
    column_indexes = {
        reference_column_name(text): index
        for index, (_, text) in sorted(cells.get(1, {}).items(), reverse=True)
    }
    rows = {
        row_number: dict.fromkeys(sheet.columns)
        for row_number in cells
        if row_number > 1
    }
    for row_number, row in rows.items():
        for column, data_type in sheet.columns.items():
            cell_type, text = cells[row_number].get(
                column_indexes.get(column), ("e", "")
            )
            try:
                row[column] = (
                    None
                    if cell_type == "e"
                    else _reference_value(cell_type, text, data_type)
                )
            except ValueError:
                row[column] = None
    return rows
