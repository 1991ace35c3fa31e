"""Rows of ``.xlsx`` workbooks as text, the way the same sheet reads when it
is saved as CSV: dates as ``YYYY-MM-DD`` and numbers as plain decimals."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

_MAIN_SPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_MAIN = f"{{{_MAIN_SPACE}}}"
_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ROW, _CELL, _VALUE, _TEXT = (_MAIN + tag for tag in ("row", "c", "v", "t"))

#: Built-in number formats that show dates or times.
DATE_FORMATS = frozenset([*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
#: Parts of a number format that are shown as they stand or only set a colour or locale.
_LITERALS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.I)
_PLAIN_NUMBER = re.compile(r"-?\d{1,15}(\.\d{1,10})?")

#: A sheet's root tag, a row's number, and a cell with plain text or a value, as most programs write them.
_ROOT = re.compile(r"""<worksheet(?:"[^"]*"|'[^']*'|[^>"'])*>""")
_ROW_NUMBER = re.compile(r'\sr="(\d+)"')
_PLAIN_CELL = re.compile(r'<c r="([A-Z]+)\d+"([^<>]*)>(?:<is><t[^<>]*>|<v>)([^<]*)</[tv]>(?:</is>)?</c>')
_EMPTY_CELL, _ATTRIBUTE = re.compile(r"<c [^<>]*/>"), re.compile(r'\s(\w+)="([^"]*)"')
#: Characters of a sheet that are looked at together.
_BLOCK = 1 << 20

#: What reading a damaged or unusual workbook may raise.
WORKBOOK_ERRORS = (zipfile.BadZipFile, KeyError, EOFError, ElementTree.ParseError, expat.ExpatError,
                   NotImplementedError, RuntimeError)


def _first_sheet(archive: zipfile.ZipFile, workbook: ElementTree.Element) -> str:
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    relation = sheet.get(_RELATION_ID) if sheet is not None else None
    if relation and "xl/_rels/workbook.xml.rels" in archive.namelist():
        for link in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            if link.get("Id") == relation:
                target = link.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in item.iter(_TEXT)) for item in root.findall(f"{_MAIN}si")]


def _date_styles(archive: zipfile.ZipFile) -> frozenset[str]:
    """Cell styles whose number format shows a date."""
    if "xl/styles.xml" not in archive.namelist():
        return frozenset()
    root = ElementTree.fromstring(archive.read("xl/styles.xml"))
    dated = {str(i) for i in DATE_FORMATS}
    for fmt in root.iter(f"{_MAIN}numFmt"):
        if re.search("[dmyhs]", _LITERALS.sub("", fmt.get("formatCode", "")), re.I):
            dated.add(fmt.get("numFmtId"))
    styles = root.find(f"{_MAIN}cellXfs")
    return frozenset(str(i) for i, s in enumerate(() if styles is None else styles) if s.get("numFmtId") in dated)


def _number_text(value: str, is_date: bool, day_zero: datetime) -> str:
    """A stored number as its cell shows it; what is not a number stays."""
    if not is_date and _PLAIN_NUMBER.fullmatch(value):
        return value
    try:
        number = float(value)
        if is_date:
            moment = day_zero + timedelta(seconds=round(number * 86400))
            return f"{moment:%Y-%m-%d}" if number == int(number) else f"{moment:%Y-%m-%d %H:%M:%S}"
        text = format(Decimal(repr(number)), "f")
        return text.removesuffix(".0")
    except (ValueError, OverflowError):
        return value


@cache
def _column(letters: str) -> int:
    """Zero-based column of the letters of a cell reference such as ``AB12``."""
    index = 0
    for ch in letters.upper():
        index = index * 26 + ord(ch) - 64
    return index - 1


@cache
def _cell(letters: str, attributes: str) -> tuple[int, str, str | None]:
    """A cell's column, kind and style."""
    found = dict(_ATTRIBUTE.findall(attributes))
    return _column(letters), found.get("t", "n"), found.get("s")


def _checked(sheet: IO[bytes]) -> bool:
    """Read a sheet to its end, so that damage anywhere in it raises an error.
    Whether its rows can be told by their tags alone: UTF-8, one way to write
    the tags, and no comment or other section that could hold the text of a tag."""
    parser, prefixes, others = expat.ParserCreate(namespace_separator=" "), [], []

    def declared(_, encoding: str | None, __) -> None:
        if (encoding or "utf-8").lower() != "utf-8":
            others.append(encoding)

    def root(name: str, _) -> None:
        parser.StartElementHandler = None
        if name != f"{_MAIN_SPACE} worksheet":
            others.append(name)

    parser.XmlDeclHandler, parser.StartElementHandler = declared, root
    parser.StartNamespaceDeclHandler = lambda prefix, space: space == _MAIN_SPACE and prefixes.append(prefix)
    for handler in ("CommentHandler", "StartCdataSectionHandler", "StartDoctypeDeclHandler", "ProcessingInstructionHandler"):
        setattr(parser, handler, lambda *found: others.append(found))
    parser.ParseFile(sheet)
    return prefixes == [None] and not others


def _row_texts(sheet: IO[bytes]) -> Iterator[tuple[str, str]]:
    """The root tag with the text of each row; rows that are a single tag come with the next one or at the end."""
    text = io.TextIOWrapper(sheet, encoding="utf-8-sig", newline="")
    rest = ""
    while "<sheetData" not in rest or ">" not in rest.rpartition("<sheetData")[2]:
        block = text.read(_BLOCK)
        if not block:
            return
        rest += block
    root = _ROOT.search(rest)[0]
    tag, _, rest = rest.partition("<sheetData")[2].partition(">")
    if tag.endswith("/"):
        return
    while True:
        *rows, rest = rest.split("</row>")
        for row in rows:
            yield root, f"{row}</row>"
        block = "" if "</sheetData" in rest else text.read(_BLOCK)
        if not block:
            break
        rest += block
    rest = rest.partition("</sheetData")[0]
    if "<row" in rest:
        yield root, rest


def _parsed_text(text: str) -> str:
    """Text of a sheet with its character references and line ends resolved."""
    return ElementTree.fromstring(f"<t>{text}</t>").text or "" if "&" in text or "\r" in text else text


def _plain_row(row: str, shown: Callable) -> tuple[str | None, dict[int, str | None]] | None:
    """Number and cells of a row's text if it has plain cells only, else None."""
    tag = row[:row.find(">")]
    if "/>" in row:
        row = _EMPTY_CELL.sub("", row)
    found = _PLAIN_CELL.findall(row)
    # Text holds no "<", so as many matches as cell tags are all cells, each in full.
    if "'" in tag or tag.endswith("/") or row.count("<row") != 1 or row.count("<c") != len(found):
        return None
    if "&" in row or "\r" in row:
        found = [(*cell, _parsed_text(text)) for *cell, text in found]
    cells = {}
    for letters, attributes, text in found:
        column, kind, style = _cell(letters, attributes)
        cells[column] = (text if kind == "inlineStr" else shown(kind, style, text)) or None
    number = _ROW_NUMBER.search(tag)
    return number and number[1], cells


def sheet_rows(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """``(row number, cell texts)`` of the first sheet, one row at a time;
    empty cells are None. The whole sheet is checked before the first row, so
    a damaged workbook raises one of ``WORKBOOK_ERRORS`` and gives no rows.

    Rows of plain cells are taken from the sheet's text, which is many times
    faster than a tree of its elements; all others are parsed."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        settings = workbook.find(f"{_MAIN}workbookPr")
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        day_zero = datetime(1904, 1, 1) if since_1904 else datetime(1899, 12, 30)
        name, strings, dated = _first_sheet(archive, workbook), _shared_strings(archive), _date_styles(archive)

        def shown(kind: str, style: str | None, value: str | None) -> str | None:
            if value and kind == "s":
                return strings[int(value)] if int(value) < len(strings) else None
            return _number_text(value, style in dated, day_zero) if value and kind == "n" else value

        def parsed(row: ElementTree.Element) -> tuple[str | None, dict[int, str | None]]:
            cells = {}
            for j, c in enumerate(row.iter(_CELL)):
                kind, letters = c.get("t", "n"), (c.get("r") or "").rstrip("0123456789")
                text = ("".join(t.text or "" for t in c.iter(_TEXT)) if kind == "inlineStr"
                        else shown(kind, c.get("s"), c.findtext(_VALUE)))
                cells[_column(letters) if letters else j] = text or None
            return row.get("r"), cells

        def rows(sheet: IO[bytes], plain: bool) -> Iterator[tuple[str | None, dict[int, str | None]]]:
            if not plain:
                for _, row in ElementTree.iterparse(sheet):
                    if row.tag == _ROW:
                        yield parsed(row)
                        row.clear()
                return
            for root, text in _row_texts(sheet):
                found = _plain_row(text, shown)
                if found:
                    yield found
                else:
                    yield from map(parsed, ElementTree.fromstring(f"{root}{text}</worksheet>").iter(_ROW))

        with archive.open(name) as sheet:
            plain = _checked(sheet)
        with archive.open(name) as sheet:
            position = 0
            for number, cells in rows(sheet, plain):
                position = int(number or position + 1)
                yield position, [cells.get(j) for j in range(max(cells, default=-1) + 1)]
