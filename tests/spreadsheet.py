"""Minimal reference xlsx reader that shares no code with the library it is used to verify."""

from __future__ import annotations

import io
import re
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile


class NumericCell(str):
    """The raw text of a numeric cell."""


def read_sheet(content: bytes) -> dict[tuple[int, int], str] | None:
    """Return the first sheet's cells keyed by (row, column), or None for non-zip content."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None

    def find_elements(member: str, tag: str) -> list:
        if member not in archive.namelist():
            return []
        return parseString(archive.read(member)).getElementsByTagName(tag)

    def extract_text(element, tag: str) -> str:
        escaped = "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), escaped)

    rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        e.getAttribute("Target")
        for e in relationships
        if e.getAttribute("Id") == rel_id
    )
    shared_strings = [
        extract_text(e, "t") for e in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(f"xl/{target}", "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
        )
        match cell.getAttribute("t"):
            case "s":
                cells[int(row), column] = shared_strings[int(extract_text(cell, "v"))]
            case "inlineStr":
                cells[int(row), column] = extract_text(cell, "t")
            case _:
                cells[int(row), column] = NumericCell(extract_text(cell, "v"))
    return cells
