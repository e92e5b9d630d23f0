"""Read and write XLSX workbooks in the layout spreadsheet applications use, independently of the library under test."""

import re
from pathlib import Path
from xml.etree import ElementTree
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def write_workbook(
    path: Path, sheets: dict[str, list[list]], dates_from_1904: bool = False
) -> None:
    """Write a workbook with rich-text shared strings and explicit cell references. Cells and rows set to None are omitted."""
    shared_strings: list[str] = []

    def render_cell(cell_ref: str, value) -> str:
        if not isinstance(value, str):
            return (
                ""
                if value is None
                else f'<c r="{cell_ref}"><f>0+{value}</f><v>{value}</v></c>'
            )
        runs = "".join(
            f'<r><rPr/><t xml:space="preserve">{escape(run)}</t></r>'
            for run in (value[:1], value[1:])
        )
        shared_strings.append(f"<si>{runs}<rPh><t>hint</t></rPh></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    with ZipFile(path, "w", ZIP_DEFLATED) as archive:
        sheet_entries, relationships = "", ""
        for sheet_index, (name, rows) in enumerate(sheets.items()):
            rows_xml = "".join(
                f'<row r="{row_no}">{"".join(render_cell(f"{_to_column_letters(col_index)}{row_no}", value) for col_index, value in enumerate(row))}</row>'
                for row_no, row in enumerate(rows, 1)
                if row is not None
            )
            sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/tabs/{sheet_index}.xml", sheet_xml)
            sheet_entries += f'<sheet name="{name}" sheetId="{sheet_index + 1}" r:id="rId{sheet_index}"/>'
            relationships += f'<Relationship Id="rId{sheet_index}" Target="/xl/tabs/{sheet_index}.xml"/>'
        properties = f'<workbookPr date1904="{int(dates_from_1904)}"/>'
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheet_entries}</sheets></workbook>',
        )


def _cell_text(cell: ElementTree.Element) -> str | None:
    if len(cell) == 0:
        return None
    return re.sub(
        "_x([0-9A-F]{4})_",
        lambda match: chr(int(match[1], 16)),
        "".join(cell.itertext()),
    )


def read_workbook(path: Path) -> dict[str, list[list[str | None]]]:
    """Return the raw cell text of each sheet after validating checksums, XML syntax and part declarations."""
    with ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {entry.get("PartName") for entry in parts["[Content_Types].xml"]}
    targets = {
        rel.get("Id"): "xl/" + rel.get("Target")
        for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    assert all(
        target in parts and f"/{target}" in declared_parts
        for target in targets.values()
    )
    return {
        sheet.get("name"): [
            list(map(_cell_text, row))
            for row in parts[targets[sheet.get(f"{{{RELATIONSHIPS_NS}}}id")]].iter(
                f"{{{SPREADSHEET_NS}}}row"
            )
        ]
        for sheet in parts["xl/workbook.xml"].iter(f"{{{SPREADSHEET_NS}}}sheet")
    }
