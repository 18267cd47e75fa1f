"""Helpers for building small XLSX test files."""

import io
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _column_letters(column_index: int) -> str:
    return (
        _column_letters(column_index // 26 - 1) if column_index >= 26 else ""
    ) + chr(ord("A") + column_index % 26)


def build_rows_xml(*rows: Sequence[str | None]) -> str:
    """Build worksheet row XML with inline strings, omitting cells whose value is ``None``."""

    def build_cell_xml(row_number: int, column_index: int, text: str) -> str:
        content = f'<is><t xml:space="preserve">{escape(text)}</t></is>'
        return f'<c r="{_column_letters(column_index)}{row_number}" t="inlineStr">{content}</c>'

    def build_row_xml(row_number: int, values: Sequence[str | None]) -> str:
        cells = (
            build_cell_xml(row_number, *indexed_cell)
            for indexed_cell in enumerate(values)
            if indexed_cell[1] is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return "".join(build_row_xml(*indexed_row) for indexed_row in enumerate(rows, 1))


def build_workbook(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build a workbook from each sheet's row XML. Sheet parts are numbered in reverse tab order."""

    def build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    parts = dict(
        zip(sheets, (f"sheet{number}" for number in range(len(sheets), 0, -1)))
    )
    tabs_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{parts[name]}"/>' for name in sheets
    )
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    files = {
        "_rels/.rels": build_relationships_xml(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}"><sheets>{tabs_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("strings", "sharedStrings", "/xl/sharedStrings.xml"),
            *((part, "worksheet", f"worksheets/{part}.xml") for part in parts.values()),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for name, rows_xml in sheets.items():
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        files[f"xl/worksheets/{parts[name]}.xml"] = sheet_xml

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, text in files.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def write_drop_folder(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write ``files``, keyed by relative path, to a drop folder and return its path."""
    for relative_path, content in files.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content)
    return str(folder)


def build_stock_workbook(store: str, cost: int) -> bytes:
    """Build a chain C workbook with a single stock line."""
    headers = ["brcode", "brname", "i_code", "i_name", "StkQty", "StkValue"]
    return build_workbook(
        {"S": build_rows_xml(headers, [store, store, "P", "pill", "1", str(cost)])}
    )
