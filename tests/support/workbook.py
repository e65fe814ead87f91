"""Build minimal xlsx files that a spreadsheet reader accepts."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

from tidepanel.sources.workbooks import CAPITAL_LAYOUT, TRADE_LAYOUT

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_CAPTION_ROWS = [("证券代码", "日期"), ("没有单位", "没有单位")]


def build_trade_workbook(rows: Sequence[tuple]) -> bytes:
    return build_workbook([TRADE_LAYOUT.headers, *_CAPTION_ROWS, *rows])


def build_capital_workbook(rows: Sequence[tuple]) -> bytes:
    return build_workbook([CAPITAL_LAYOUT.headers, *_CAPTION_ROWS, *rows])


def build_workbook(rows: Sequence[Sequence], shared: bool = True) -> bytes:
    """Build a workbook with strings as text cells and numbers as numeric cells, omitting None."""
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheet_xml = "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    return package(sheet_xml, "".join(shared_strings))


def package(sheet_xml: str, strings_xml: str = "") -> bytes:
    """Build an xlsx archive with the given row XML in its first tab, stored as sheet2.xml."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = [
            f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        ]
        return (
            f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(elements)}</Relationships>'
        )

    def render_sheet(rows_xml: str) -> str:
        return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    tabs_xml = '<sheet name="data" sheetId="2" r:id="r2"/><sheet name="notes" sheetId="1" r:id="r1"/>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{tabs_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": render_sheet(
            '<row r="9"><c r="A9"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_sheet(sheet_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
