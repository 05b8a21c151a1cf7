"""Per-file helper: legacy BIFF8 (.xls) workbooks to rows of cell text.

Reads the compound file ([MS-CFB]) to find the Workbook stream, then the BIFF8
records ([MS-XLS]) that carry cell values: shared strings (split across
CONTINUE records), labels, numbers, RK and MULRK numbers, booleans, errors and
cached formula results. Cells render exactly as in the .xlsx decoder.
Encrypted workbooks and BIFF versions before 8 are refused.
"""

from __future__ import annotations

import struct

from sheetlake.sources.render import render_bool, render_date, render_number
from sheetlake.sources.xlsx import DATE_FORMAT_IDS, NotAWorkbook, is_date_format

# First eight bytes of every compound file.
CFB_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")

_END_OF_CHAIN = 0xFFFFFFFE
_FREE = 0xFFFFFFFF

# BIFF8 record types used here.
BOF, EOF, FILEPASS, BOUNDSHEET, SST, CONTINUE = 0x0809, 0x000A, 0x002F, 0x0085, 0x00FC, 0x003C
DATEMODE, FORMAT, XF = 0x0022, 0x041E, 0x00E0
LABELSST, LABEL, RSTRING, NUMBER, RK, MULRK = 0x00FD, 0x0204, 0x00D6, 0x0203, 0x027E, 0x00BD
BOOLERR, FORMULA, STRING = 0x0205, 0x0006, 0x0207


def _u16(b, o):
    return struct.unpack_from("<H", b, o)[0]


def _u32(b, o):
    return struct.unpack_from("<I", b, o)[0]


class CompoundFile:
    """Streams of an [MS-CFB] compound file, by name."""

    def __init__(self, data: bytes):
        if data[:8] != CFB_SIGNATURE or len(data) < 512:
            raise NotAWorkbook("not a compound file")
        self.data = data
        self.sector_size = 1 << _u16(data, 30)
        self.mini_size = 1 << _u16(data, 32)
        self.mini_cutoff = _u32(data, 56)
        difat = [_u32(data, 76 + 4 * i) for i in range(109)]
        next_difat, n_difat = _u32(data, 68), _u32(data, 72)
        per = self.sector_size // 4 - 1
        for _ in range(n_difat):
            if next_difat in (_END_OF_CHAIN, _FREE):
                break
            sec = self._sector(next_difat)
            difat.extend(_u32(sec, 4 * i) for i in range(per))
            next_difat = _u32(sec, 4 * per)
        self.fat = []
        for sid in difat:
            if sid in (_FREE, _END_OF_CHAIN):
                continue
            sec = self._sector(sid)
            self.fat.extend(struct.unpack_from(f"<{self.sector_size // 4}I", sec))
        directory = self._chain(_u32(data, 48))
        self.entries = []
        for off in range(0, len(directory) - 127, 128):
            e = directory[off:off + 128]
            name_len = _u16(e, 64)
            name = e[:max(name_len - 2, 0)].decode("utf-16-le", "replace")
            self.entries.append((name, e[66], _u32(e, 116), _u32(e, 120)))
        root = self.entries[0]
        self.mini_stream = self._chain(root[2])[:root[3]]
        self.mini_fat = []
        mini_fat_bytes = self._chain(_u32(data, 60)) if _u32(data, 64) else b""
        if mini_fat_bytes:
            self.mini_fat = list(struct.unpack_from(f"<{len(mini_fat_bytes) // 4}I", mini_fat_bytes))

    def _sector(self, sid: int) -> bytes:
        start = 512 + sid * self.sector_size
        if start + self.sector_size > len(self.data):
            raise NotAWorkbook("sector beyond end of file")
        return self.data[start:start + self.sector_size]

    def _chain(self, sid: int) -> bytes:
        parts, seen = [], set()
        while sid not in (_END_OF_CHAIN, _FREE):
            if sid in seen or sid >= len(self.fat):
                raise NotAWorkbook("broken sector chain")
            seen.add(sid)
            parts.append(self._sector(sid))
            sid = self.fat[sid]
        return b"".join(parts)

    def _mini_chain(self, sid: int) -> bytes:
        parts, seen = [], set()
        while sid not in (_END_OF_CHAIN, _FREE):
            if sid in seen or sid >= len(self.mini_fat):
                raise NotAWorkbook("broken mini chain")
            seen.add(sid)
            off = sid * self.mini_size
            parts.append(self.mini_stream[off:off + self.mini_size])
            sid = self.mini_fat[sid]
        return b"".join(parts)

    def stream(self, name: str) -> bytes | None:
        for entry_name, kind, start, size in self.entries:
            if kind == 2 and entry_name.lower() == name.lower():
                data = self._mini_chain(start) if size < self.mini_cutoff else self._chain(start)
                return data[:size]
        return None


def _records(stream: bytes, offset: int = 0):
    """(type, payload) of each BIFF record from `offset`."""
    n = len(stream)
    while offset + 4 <= n:
        rtype, length = struct.unpack_from("<HH", stream, offset)
        yield offset, rtype, stream[offset + 4:offset + 4 + length]
        offset += 4 + length


class _Pieces:
    """Reads BIFF8 strings that may continue in following CONTINUE records."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.i = 0
        self.o = 0

    def _ensure(self):
        while self.i < len(self.pieces) and self.o >= len(self.pieces[self.i]):
            self.i += 1
            self.o = 0
        if self.i >= len(self.pieces):
            raise NotAWorkbook("string beyond its records")

    def take(self, n: int) -> bytes:
        out = b""
        while n > 0:
            self._ensure()
            chunk = self.pieces[self.i][self.o:self.o + n]
            self.o += len(chunk)
            n -= len(chunk)
            out += chunk
        return out

    def chars(self, cch: int, high: bool) -> str:
        out = []
        while cch > 0:
            self._ensure()
            avail = len(self.pieces[self.i]) - self.o
            width = 2 if high else 1
            n = min(cch, avail // width) if avail >= width else 0
            if n == 0:
                # A string continues in the next record with a fresh flags byte.
                self.i += 1
                self.o = 0
                self._ensure()
                high = bool(self.take(1)[0] & 1)
                continue
            raw = self.take(n * width)
            out.append(raw.decode("utf-16-le" if high else "latin-1"))
            cch -= n
            if cch > 0 and self.o >= len(self.pieces[self.i]):
                self.i += 1
                self.o = 0
                self._ensure()
                high = bool(self.take(1)[0] & 1)
        return "".join(out)

    def unicode_string(self, cch_bytes: int = 2) -> str:
        cch = _u16(self.take(2), 0) if cch_bytes == 2 else self.take(1)[0]
        flags = self.take(1)[0]
        runs = _u16(self.take(2), 0) if flags & 0x08 else 0
        ext = _u32(self.take(4), 0) if flags & 0x04 else 0
        text = self.chars(cch, bool(flags & 1))
        if runs:
            self.take(4 * runs)
        if ext:
            self.take(ext)
        return text


def _rk_value(rk: int) -> float:
    if rk & 0x02:
        value = float(struct.unpack("<i", struct.pack("<I", rk & 0xFFFFFFFC))[0] >> 2)
    else:
        value = struct.unpack("<d", struct.pack("<Q", (rk & 0xFFFFFFFC) << 32))[0]
    return value / 100 if rk & 0x01 else value


class Workbook:
    """An opened BIFF8 workbook with the same interface as `xlsx.Workbook`."""

    def __init__(self, data: bytes):
        cfb = CompoundFile(data)
        stream = cfb.stream("Workbook")
        if stream is None:
            raise NotAWorkbook("no BIFF8 Workbook stream")
        self.stream = stream
        self.sheets: list[tuple[str, int]] = []
        self.date1904 = False
        self.strings: list[str] = []
        custom: dict[int, str] = {}
        xf_formats: list[int] = []
        records = list(_records_until_eof(stream, 0))
        if not records or records[0][1] != BOF or _u16(records[0][2], 0) != 0x0600:
            raise NotAWorkbook("not BIFF8")
        i = 0
        while i < len(records):
            _, rtype, payload = records[i]
            if rtype == FILEPASS:
                raise NotAWorkbook("encrypted workbook")
            if rtype == BOUNDSHEET:
                pos, kind = _u32(payload, 0), payload[5]
                name = _Pieces([payload[6:]]).unicode_string(cch_bytes=1)
                if kind == 0:
                    self.sheets.append((name, pos))
            elif rtype == DATEMODE:
                self.date1904 = _u16(payload, 0) == 1
            elif rtype == FORMAT:
                custom[_u16(payload, 0)] = _Pieces([payload[2:]]).unicode_string()
            elif rtype == XF:
                xf_formats.append(_u16(payload, 2))
            elif rtype == SST:
                pieces = [payload[8:]]
                while i + 1 < len(records) and records[i + 1][1] == CONTINUE:
                    i += 1
                    pieces.append(records[i][2])
                reader = _Pieces(pieces)
                for _ in range(_u32(payload, 4)):
                    self.strings.append(reader.unicode_string())
            i += 1
        self.date_styles = [
            f in DATE_FORMAT_IDS or (f in custom and is_date_format(custom[f])) for f in xf_formats
        ]

    def _number(self, ixfe: int, value: float):
        if 0 <= ixfe < len(self.date_styles) and self.date_styles[ixfe]:
            text = render_date(value, self.date1904)
            if text is not None:
                return "d", text
        return "n", render_number(value)

    def _cells(self, sheet_no: int) -> dict[int, dict[int, tuple[str, str | None]]]:
        rows: dict[int, dict[int, tuple[str, str | None]]] = {}
        records = list(_records_until_eof(self.stream, self.sheets[sheet_no][1]))
        if not records or records[0][1] != BOF:
            raise NotAWorkbook("sheet offset does not start a substream")
        pending = None
        for k, (_, rtype, p) in enumerate(records):
            if rtype == LABELSST:
                idx = _u32(p, 6)
                text = self.strings[idx] if idx < len(self.strings) else ""
                rows.setdefault(_u16(p, 0), {})[_u16(p, 2)] = ("s", text)
            elif rtype in (LABEL, RSTRING):
                text = _Pieces([p[6:]]).unicode_string()
                rows.setdefault(_u16(p, 0), {})[_u16(p, 2)] = ("s", text)
            elif rtype == NUMBER:
                value = struct.unpack_from("<d", p, 6)[0]
                rows.setdefault(_u16(p, 0), {})[_u16(p, 2)] = self._number(_u16(p, 4), value)
            elif rtype == RK:
                rows.setdefault(_u16(p, 0), {})[_u16(p, 2)] = self._number(_u16(p, 4), _rk_value(_u32(p, 6)))
            elif rtype == MULRK:
                row, first = _u16(p, 0), _u16(p, 2)
                for j in range((len(p) - 6) // 6):
                    ixfe, rk = _u16(p, 4 + 6 * j), _u32(p, 6 + 6 * j)
                    rows.setdefault(row, {})[first + j] = self._number(ixfe, _rk_value(rk))
            elif rtype == BOOLERR:
                cell = ("e", None) if p[7] else ("b", render_bool(p[6]))
                rows.setdefault(_u16(p, 0), {})[_u16(p, 2)] = cell
            elif rtype == FORMULA:
                row, col, ixfe = _u16(p, 0), _u16(p, 2), _u16(p, 4)
                result = p[6:14]
                if result[6:8] == b"\xff\xff":
                    kind = result[0]
                    if kind == 0:
                        pending = (row, col)
                        continue
                    if kind == 1:
                        rows.setdefault(row, {})[col] = ("b", render_bool(result[2]))
                    elif kind == 2:
                        rows.setdefault(row, {})[col] = ("e", None)
                    elif kind == 3:
                        rows.setdefault(row, {})[col] = ("s", "")
                else:
                    rows.setdefault(row, {})[col] = self._number(ixfe, struct.unpack("<d", result)[0])
            elif rtype == STRING and pending is not None:
                pieces = [p]
                j = k + 1
                while j < len(records) and records[j][1] == CONTINUE:
                    pieces.append(records[j][2])
                    j += 1
                rows.setdefault(pending[0], {})[pending[1]] = ("s", _Pieces(pieces).unicode_string())
                pending = None
        return rows

    def typed_cells(self, sheet_no: int):
        rows = self._cells(sheet_no)
        for row_no in sorted(rows):
            cells = rows[row_no]
            yield row_no, [(col, kind, text) for col, (kind, text) in sorted(cells.items())]

    def rows(self, sheet_no: int):
        rows = self._cells(sheet_no)
        valued = {r: {c: t for c, (_, t) in cells.items() if t is not None} for r, cells in rows.items()}
        valued = {r: c for r, c in valued.items() if c}
        if not valued:
            return
        for row_no in range(max(valued) + 1):
            cells = valued.get(row_no)
            yield row_no, ([cells.get(i) for i in range(max(cells) + 1)] if cells else [])


def _records_until_eof(stream: bytes, offset: int):
    for rec in _records(stream, offset):
        yield rec
        if rec[1] == EOF:
            return
