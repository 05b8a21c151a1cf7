"""Per-file helper: Office Open XML (.xlsx) workbooks to rows of cell text.

Runs inside Spark tasks (see `sheetlake.sources.workbooks`); one call handles
one workbook's bytes and yields rows lazily, sheet by sheet, so memory stays
bounded by one row plus a few megabytes of shared strings. Parts are read with zipfile and
ElementTree's iterparse, following ECMA-376 part 1, from the given bytes without copying them.
"""

from __future__ import annotations

import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from types import SimpleNamespace
from xml.etree.ElementTree import iterparse
from xml.parsers import expat

import pyarrow as pa

from sheetlake.sources import spill
from sheetlake.sources.render import render_bool, render_date, render_number

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ROW = f"{_MAIN[1:]}row"  # as expat names it
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_OFFICE_DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"

# Built-in number formats that display dates: ids 14 to 22.
DATE_FORMAT_IDS = frozenset(range(14, 23))

_CELL_REF = re.compile(r"^([A-Za-z]+)(\d+)$")


class NotAWorkbook(Exception):
    """The bytes are not an Office Open XML workbook."""


def is_xlsx(data: bytes) -> bool:
    """A zip archive holding the workbook part."""
    if data[:2] != b"PK":
        return False
    try:
        with zipfile.ZipFile(pa.BufferReader(data)) as zf:
            return _workbook_part(zf) is not None
    except (zipfile.BadZipFile, OSError, KeyError, ValueError, EOFError):
        return False


def is_date_format(code: str) -> bool:
    """A custom format code displays a date when it has d, m or y outside quotes and brackets."""
    in_quote = in_bracket = escaped = False
    for ch in code:
        if escaped:
            escaped = False
        elif ch == "\\":
            escaped = True
        elif in_quote:
            in_quote = ch != '"'
        elif in_bracket:
            in_bracket = ch != "]"
        elif ch == '"':
            in_quote = True
        elif ch == "[":
            in_bracket = True
        elif ch in "dmyDMY":
            return True
    return False


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(zf: zipfile.ZipFile, part: str, events=("end",)) -> Iterator[tuple]:
    """(event, element) as a part is read.

    iterparse refers to itself, so it would keep the part and with it the whole file in
    memory until garbage is collected. It gets an object that lets go of the part at the end.
    """
    with zf.open(part) as source:
        reader = SimpleNamespace(read=source.read)
        try:
            yield from iterparse(reader, events=events)
        finally:
            del reader.read


def _workbook_part(zf: zipfile.ZipFile) -> str | None:
    names = set(zf.namelist())
    if "_rels/.rels" in names:
        try:
            for _, el in _elements(zf, "_rels/.rels"):
                if el.tag == f"{_PKG_REL}Relationship" and el.get("Type") == _OFFICE_DOC:
                    target = el.get("Target", "").lstrip("/")
                    if target in names:
                        return target
        except Exception:
            pass
    return "xl/workbook.xml" if "xl/workbook.xml" in names else None


def _relationships(zf: zipfile.ZipFile, part: str) -> list[tuple[str, str, str]]:
    """(id, type, resolved part name) of each relationship of `part`."""
    folder, name = posixpath.split(part)
    rels_part = posixpath.join(folder, "_rels", name + ".rels")
    if not _has(zf, rels_part):
        return []
    rels = []
    for _, el in _elements(zf, rels_part):
        if el.tag == f"{_PKG_REL}Relationship":
            target = el.get("Target", "")
            if target.startswith("/"):
                path = target.lstrip("/")
            else:
                path = posixpath.normpath(posixpath.join(folder, target))
            rels.append((el.get("Id", ""), el.get("Type", "").rsplit("/", 1)[-1], path))
    return rels


def _text_of(el) -> str:
    """Concatenated text of an `si` or `is` element, phonetic runs excluded."""
    parts = []
    for child in el:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            for t in child.iter(f"{_MAIN}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, part: str | None) -> Sequence[str]:
    """The shared-string table, stored outside memory once it is large."""
    if part is None or part not in zf.namelist():
        return []
    strings, table, size = [], None, 0
    for event, el in _elements(zf, part, ("start", "end")):
        if table is None:
            table = el
        elif event == "end" and el.tag == f"{_MAIN}si":
            text = _text_of(el)
            size += sys.getsizeof(text)
            strings.append(text)
            if size > spill.IN_MEMORY and isinstance(strings, list):
                strings = spill.StoredValues(strings)
            table.clear()  # else every read element stays in it
    return strings


def _date_styles(zf: zipfile.ZipFile, part: str | None) -> list[bool]:
    """Per cell style index (cellXfs position): does it display a date?"""
    if part is None or part not in zf.namelist():
        return []
    custom: dict[int, str] = {}
    styles: list[bool] = []
    in_cell_xfs = False
    for event, el in _elements(zf, part, ("start", "end")):
        if event == "start":
            if el.tag == f"{_MAIN}cellXfs":
                in_cell_xfs = True
            continue
        if el.tag == f"{_MAIN}numFmt":
            try:
                custom[int(el.get("numFmtId", "-1"))] = el.get("formatCode", "")
            except ValueError:
                pass
        elif el.tag == f"{_MAIN}cellXfs":
            in_cell_xfs = False
        elif el.tag == f"{_MAIN}xf" and in_cell_xfs:
            try:
                fmt = int(el.get("numFmtId", "0"))
            except ValueError:
                fmt = 0
            styles.append(fmt in DATE_FORMAT_IDS or (fmt in custom and is_date_format(custom[fmt])))
    return styles


class Workbook:
    """An opened workbook: its sheets, shared strings and date styles."""

    def __init__(self, data: bytes):
        try:
            self.zf = zipfile.ZipFile(pa.BufferReader(data))
        except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
            raise NotAWorkbook(str(exc)) from exc
        part = _workbook_part(self.zf)
        if part is None:
            raise NotAWorkbook("no workbook part")
        rels = _relationships(self.zf, part)
        by_id = {rid: path for rid, _, path in rels}
        by_type = {kind: path for _, kind, path in rels}
        self.sheets: list[tuple[str, str | None]] = []
        self.date1904 = False
        for _, el in _elements(self.zf, part):
            if el.tag == f"{_MAIN}sheet":
                self.sheets.append((el.get("name", ""), by_id.get(el.get(f"{_REL}id", ""))))
            elif el.tag == f"{_MAIN}workbookPr":
                self.date1904 = el.get("date1904", "0").lower() in ("1", "true")
        self._strings_part = by_type.get("sharedStrings")
        self._styles_part = by_type.get("styles")
        self._strings: Sequence[str] | None = None
        self._dates: list[bool] | None = None

    @property
    def strings(self) -> Sequence[str]:
        if self._strings is None:
            self._strings = _shared_strings(self.zf, self._strings_part)
        return self._strings

    @property
    def date_styles(self) -> list[bool]:
        if self._dates is None:
            self._dates = _date_styles(self.zf, self._styles_part)
        return self._dates

    def typed_cells(self, sheet_no: int) -> Iterator[tuple[int, list[tuple[int, str, str | None]]]]:
        """(row_no, [(col_no, kind, text)]) for each row element, in file order.

        kind is 's' text, 'n' number, 'd' date-formatted number, 'b' boolean or
        'e' error; only cells with a value are listed.
        """
        part = self._part(sheet_no)
        strings = None
        dates = self.date_styles
        next_row = 0
        row_cells: list[tuple[int, str, str | None]] = []
        current_row = -1
        next_col = 0
        sheet_data = None
        for event, el in _elements(self.zf, part, ("start", "end")):
            tag = el.tag
            if event == "start":
                if tag == f"{_MAIN}sheetData":
                    sheet_data = el
                elif tag == f"{_MAIN}row":
                    r = el.get("r")
                    current_row = int(r) - 1 if r and r.isdigit() else next_row
                    next_row = current_row + 1
                    row_cells = []
                    next_col = 0
                continue
            if tag == f"{_MAIN}c":
                ref = el.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = _column_index(m.group(1)) if m else next_col
                next_col = col + 1
                t = el.get("t", "n")
                v = el.find(f"{_MAIN}v")
                raw = v.text if v is not None else None
                cell = None
                if t == "s":
                    if raw is not None:
                        if strings is None:
                            strings = self.strings
                        idx = int(raw)
                        cell = ("s", strings[idx] if 0 <= idx < len(strings) else "")
                elif t == "inlineStr":
                    is_el = el.find(f"{_MAIN}is")
                    if is_el is not None:
                        cell = ("s", _text_of(is_el))
                elif t == "str":
                    if raw is not None:
                        cell = ("s", raw)
                elif t == "b":
                    if raw is not None:
                        cell = ("b", render_bool(raw))
                elif t == "e":
                    if raw is not None:
                        cell = ("e", None)
                elif t == "d":
                    if raw is not None:
                        cell = ("d", raw.replace("T", " ")[:19])
                elif raw is not None and raw.strip() != "":
                    style = int(el.get("s", "0") or 0)
                    is_date = 0 <= style < len(dates) and dates[style]
                    try:
                        number = float(raw)
                    except ValueError:
                        cell = ("s", raw)
                    else:
                        if is_date:
                            text = render_date(number, self.date1904)
                            cell = ("d", text) if text is not None else ("n", render_number(number))
                        else:
                            cell = ("n", render_number(number))
                if cell is not None:
                    row_cells.append((col, cell[0], cell[1]))
                el.clear()
            elif tag == f"{_MAIN}row":
                yield current_row, row_cells
                el.clear()
                if sheet_data is not None:
                    sheet_data.clear()  # else every read row stays in it

    def rows_ascend(self, sheet_no: int) -> bool:
        """Whether the sheet's row elements are in ascending order, each row once."""
        last, ascend = -1, True

        def start(tag, attributes):
            nonlocal last, ascend
            if tag == _ROW:
                r = attributes.get("r")
                row_no = int(r) - 1 if r and r.isdigit() else last + 1
                ascend = ascend and row_no > last
                last = row_no

        parser = expat.ParserCreate(namespace_separator="}")
        parser.StartElementHandler = start
        with self.zf.open(self._part(sheet_no)) as part:
            parser.ParseFile(part)
        return ascend

    def rows(self, sheet_no: int) -> Iterator[tuple[int, list[str | None]]]:
        """Physical rows 0..last row with a value, gaps as [], cells padded with None.

        Rows are streamed. Only a sheet whose row elements are out of order (which
        ECMA-376 forbids, but writers produce) is sorted first, outside memory if it is long.
        """
        typed = self.typed_cells(sheet_no)
        if not self.rows_ascend(sheet_no):
            typed = spill.sorted_rows(typed)
        following = 0
        for row_no, cells in typed:
            if not cells:
                continue
            for gap in range(following, row_no):
                yield gap, []
            texts = {col: text for col, _, text in cells}
            yield row_no, [texts.get(i) for i in range(max(texts) + 1)]
            following = row_no + 1

    def _part(self, sheet_no: int) -> str:
        part = self.sheets[sheet_no][1]
        if part is None or not _has(self.zf, part):
            raise NotAWorkbook(f"missing sheet part for sheet {sheet_no}")
        return part


def _has(zf: zipfile.ZipFile, name: str) -> bool:
    try:
        zf.getinfo(name)
        return True
    except KeyError:
        return False
