"""Pulls the cell text out of one xlsx file. Runs inside the tasks of `workbooks`."""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# A row's filled cells by column number from 1: their text, and whether each is stored as a number.
Cells = dict[int, tuple[str, bool]]

# What the zip and XML readers raise on damaged, encrypted or foreign files.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_MAX_SHEET_ROWS = 1_048_576
_CHUNK_BYTES = 16_384
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")


def read_first_sheet(
    content: bytes,
) -> tuple[dict[str, int], Iterator[tuple[int, Cells]]]:
    """The column of each header in row 1, the leftmost of equal ones, and the rows below."""
    rows = iter_first_sheet_rows(content)
    number, cells = next(rows, (1, {}))
    if number != 1:
        return {}, itertools.chain([(number, cells)], rows)
    return {cells[column][0]: column for column in sorted(cells, reverse=True)}, rows


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield the number and filled cells of each non-empty row of the first tab.

    Raises one of `DAMAGE`, possibly after some rows, if the bytes are no readable workbook.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        sheet, strings = _locate_parts(package)
        shared = [
            _extract_text(item)
            for part in strings
            for item in _iter_child_elements(package, part, "{*}sst")
        ]
        number, columns = 0, {}
        for row in _iter_child_elements(package, sheet, "{*}worksheet/{*}sheetData"):
            number = int(row.get("r", number + 1))
            if not 1 <= number <= _MAX_SHEET_ROWS:
                raise ValueError(f"A sheet has no row {number}")
            if cells := _parse_cells(row, shared, columns):
                yield number, cells


def _locate_parts(package: zipfile.ZipFile) -> tuple[str, list[str]]:
    """The file of the first worksheet in tab order, and that of the shared strings if any."""
    book = list(_read_relationships(package, "", "officeDocument").values())[0]
    sheets = _read_relationships(package, book, "worksheet")
    tabs = [
        link
        for tab in _iter_child_elements(package, book, "{*}workbook/{*}sheets")
        for name, link in tab.items()
        if name.endswith("}id") and link in sheets
    ]
    return sheets[tabs[0]], list(
        _read_relationships(package, book, "sharedStrings").values()
    )


def _read_relationships(
    package: zipfile.ZipFile, part: str, kind: str
) -> dict[str, str]:
    """The files of one kind that `part` refers to, by relationship id."""
    folder, name = posixpath.split(part)
    listing = posixpath.join(folder, "_rels", f"{name}.rels")
    targets = {
        link.attrib["Id"]: posixpath.join("/", folder, link.attrib["Target"])
        for link in _iter_child_elements(package, listing, "{*}Relationships")
        if link.attrib["Type"].endswith(f"/{kind}")
    }
    return {
        link: posixpath.normpath(target).lstrip("/") for link, target in targets.items()
    }


def _iter_child_elements(
    package: zipfile.ZipFile, part: str, parent_path: str
) -> Iterator[Element]:
    """Stream the children of one element of an XML file, holding only a chunk's worth at a time."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                # The last child may still be open.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    (parent,) = document.findall(parent_path)
    yield from parent


def _parse_cells(row: Element, shared: list[str], columns: dict[str, int]) -> Cells:
    """The filled cells of a row. `columns` remembers the number of each column's letters."""
    value_tag = row.tag.removesuffix("row") + "v"
    cells, column = {}, 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        kind = cell.get("t", "n")
        if letters not in columns:
            columns[letters] = _parse_column_letters(letters)
        column = columns[letters] or column + 1
        text = cell.findtext(value_tag)
        if kind == "s" and text:
            text = shared[int(text)]
        elif kind == "inlineStr":
            text = "".join(map(_extract_text, cell))
        if text:
            cells[column] = text, kind == "n"
    return cells


def _parse_column_letters(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: Element) -> str:
    """Join a string's formatted runs, leaving out phonetic guides."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    if "_x" not in text:
        return text
    units = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
