"""Stored values of spreadsheet workbooks (``.xlsx``, ``.xlsm``), read with the standard library.

Formulas are not evaluated. Cells without an address follow the one before them.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from xml.etree import ElementTree
from xml.parsers import expat

from pyspark.sql import Column
from pyspark.sql import functions as F

from payline.functions.text import strip_ws

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (_MAIN + tag for tag in ("row", "c", "v", "is", "t"))
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

# Workbook file names: .xlsx or .xlsm in any case, not office lock files.
WORKBOOK_PATTERN = r"(?i)\.(xlsx|xlsm)$"
LOCK_PREFIX = "~$"


@lru_cache(maxsize=1 << 15)
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    if len(node) == 1 and node[0].tag == _TEXT:
        return node[0].text or ""
    return "".join(t.text or "" for t in node.iter(_TEXT))


def _placed_cells(sheet) -> Iterator[tuple]:
    """(row, col, cell) of a sheet; a row or cell without an address follows the one before it."""
    row = -1
    for line in sheet.iter(_ROW):
        row, col = int(line.get("r", row + 2)) - 1, -1
        for cell in line.findall(_CELL):
            address = _CELL_REF.match(cell.get("r", ""))
            col = _col_index(address.group(1)) if address else col + 1
            yield row, col, cell


def _stored(cell, shared: list[str]) -> tuple[str, str | None]:
    """Kind and text of a cell; one without a value is ``blank``."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(_INLINE)
        return "text", _text_of(node) if node is not None else ""
    raw = cell.findtext(_VALUE) or None
    if kind == "str":
        return "text", raw or ""
    if kind == "e":
        return "error", raw
    if raw is None:
        return "blank", None
    if kind == "s":
        return "text", shared[int(raw)]
    if kind == "b":
        return "bool", "TRUE" if raw == "1" else "FALSE"
    return "number", raw


def _check(xml: bytes) -> None:
    """Raise the error that parsing would, without building the tree."""
    try:
        expat.ParserCreate().Parse(xml, True)
    except expat.ExpatError as err:
        raise ElementTree.ParseError(str(err)) from err


def read_sheets(data: bytes, wanted: Callable[[int, str], bool] = lambda index, name: True) -> Iterator[tuple[str, Iterator[tuple]]]:
    """Each sheet of a workbook: its name and its cells (row, col, kind, text), blank ones included.

    Sheets that ``wanted`` (of index and name) turns down must be well-formed too, but come without cells.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall(_MAIN + "si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(_PKG_REL):
                target = rel.get("Target", "")
                rels[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else "xl/" + target
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for idx, sheet in enumerate(book.findall(f"{_MAIN}sheets/{_MAIN}sheet")):
            xml, name = z.read(rels.get(sheet.get(_REL_NS), f"xl/worksheets/sheet{idx + 1}.xml")), sheet.get("name")
            if wanted(idx, name):
                yield name, ((row, col, *_stored(cell, shared)) for row, col, cell in _placed_cells(ElementTree.fromstring(xml)))
            else:
                _check(xml)
                yield name, iter(())


def normalized_header(text: Column, signs: str = "%") -> Column:
    """Header text as compared with aliases: accents dropped, upper case, runs outside A-Z0-9 and ``signs`` as '_'."""
    plain = F.translate(
        F.regexp_replace(F.upper(strip_ws(text)), r"\p{M}", ""),  # accents typed as separate marks
        "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ",
        "AAAAAEEEEIIIIOOOOOUUUUCN",
    )
    return F.regexp_replace(F.regexp_replace(plain, f"[^A-Z0-9{signs}]+", "_"), "^_+|_+$", "")
