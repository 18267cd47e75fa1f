"""Decode XLSX files inside a Spark task.

This module has no imports from the rest of the package and is serialized with the task, so the
package does not need to be installed on the executors.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import cache, reduce
from itertools import batched
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

UNREADABLE = "UNREADABLE"
NO_SHEET = "NO_SHEET"

ROWS_PER_CHUNK = 2_000
# The XLSX row limit, which also bounds the number of rows a task holds in memory.
MAX_SHEET_ROWS = 1_048_576
_ROWS_ARROW_TYPE = pa.list_(
    pa.struct([("sheet_row", pa.int32()), ("cells", pa.list_(pa.string()))])
)
_ESCAPED_CONTROL = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
# Exceptions that parsing a corrupt, encrypted or non-XLSX file can raise.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Yields (row number, non-empty cells keyed by column index).
Rows = Iterator[tuple[int, dict[int, str]]]
# (error status or None, header, chunks of data rows).
Sheet = tuple[str | None, list[str | None], list[pa.Array]]


def decode_workbooks(
    batches: Iterator[pa.RecordBatch],
    sheets: Mapping[str, tuple[str | None, str]],
    keep_rows: bool,
) -> Iterator[pa.RecordBatch]:
    """Decode each workbook into one or more chunks of rows, passing its other columns through.

    ``sheets`` maps each ``file_kind`` to a sheet name and the characters to strip before matching.
    A sheet is fully decoded before any chunk is yielded, so a truncated file never produces
    partial data.
    """
    for batch in batches:
        metadata = batch.drop_columns(["file_bytes"])
        for index, kind in enumerate(batch["file_kind"].to_pylist()):
            content = batch["file_bytes"][index].as_py()
            try:
                error_status, header, chunks = _decode_sheet(
                    content, *sheets.get(kind, (None, ""))
                )
            except _CORRUPT_FILE_ERRORS:
                error_status, header, chunks = UNREADABLE, [], []
            row_count = sum(len(chunk.values) for chunk in chunks)
            if not (chunks and keep_rows):
                chunks = [pa.array([[]], _ROWS_ARROW_TYPE)]
            for chunk in chunks:
                yield (
                    metadata.slice(index, 1)
                    .append_column("problem", pa.array([error_status], pa.string()))
                    .append_column(
                        "sheet_header", pa.array([header], pa.list_(pa.string()))
                    )
                    .append_column("data_rows", pa.array([row_count], pa.int64()))
                    .append_column("rows", chunk)
                )


def _decode_sheet(content: bytes, name: str | None, strip_chars: str) -> Sheet:
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        sheets = ElementTree.fromstring(archive.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )
        matches = [
            sheet
            for sheet in sheets
            if name in (None, sheet.attrib["name"].strip(strip_chars))
        ]
        if not matches:
            return NO_SHEET, [], []
        shared_strings = []
        if strings_part := dict(relationships.values()).get("sharedStrings"):
            shared_strings = [
                _rich_text(item) for item in _iter_elements(archive, strings_part, "si")
            ]
        rel_id = {
            _strip_namespace(key): value for key, value in matches[0].attrib.items()
        }["id"]
        return _align_rows_to_header(
            _iter_sheet_rows(archive, relationships[rel_id][1], shared_strings)
        )


def _align_rows_to_header(rows: Rows) -> Sheet:
    """Align data rows to the header in row 1, dropping rows with no values in its column range."""
    row_number, header = next(rows, (1, {}))
    columns = range(max(header, default=-1) + 1 if row_number == 1 else 0)
    aligned_rows = (
        (row_number, list(map(cells.get, columns))) for row_number, cells in rows
    )
    non_empty_rows = (row for row in aligned_rows if any(row[1]))
    chunks = [
        pa.array([chunk], _ROWS_ARROW_TYPE)
        for chunk in batched(non_empty_rows, ROWS_PER_CHUNK)
    ]
    return None, list(map(header.get, columns)), chunks


def _validate_row_number(row_number: int) -> int:
    if not 0 < row_number <= MAX_SHEET_ROWS:
        raise ValueError(f"row {row_number} lies outside a sheet")
    return row_number


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its (type, target path in the archive)."""
    folder, file_name = posixpath.split(part)
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{file_name}.rels"))
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in ElementTree.fromstring(rels_xml)
    }


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's ``tag`` elements, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _iter_sheet_rows(archive: ZipFile, part: str, shared_strings: list[str]) -> Rows:
    row_number = 0
    get_column_index = cache(_column_index)
    for row in _iter_elements(archive, part, "row"):
        row_number = _validate_row_number(int(row.get("r", row_number + 1)))
        cells, column = {}, -1
        for cell in row:
            address = cell.get("r")
            column = (
                get_column_index(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            if text := _cell_text(cell, shared_strings):
                cells[column] = text
        yield row_number, cells


def _column_index(letters: str) -> int:
    return (
        reduce(
            lambda index, letter: index * 26 + ord(letter) - ord("A") + 1, letters, 0
        )
        - 1
    )


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _rich_text(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _rich_text(element: ElementTree.Element) -> str:
    """Concatenate plain text and rich text runs, skipping phonetic runs."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += child.findtext("{*}t", "")
    if "_x" not in text:
        return text
    return _ESCAPED_CONTROL.sub(lambda match: chr(int(match[1], 16)), text)


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
