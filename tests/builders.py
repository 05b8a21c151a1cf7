"""Workbook bytes assembled by hand from the format specifications.

These builders follow ECMA-376 (SpreadsheetML parts in a zip package) and
[MS-CFB]/[MS-XLS] (a compound file holding BIFF8 records) directly, so the
decoders are checked against the formats rather than against a writer that
shares their assumptions.
"""

from __future__ import annotations

import io
import struct
import zipfile
from xml.sax.saxutils import escape

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PR = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def xlsx_bytes(sheets, shared=True, date1904=False, custom_formats=None, extra_rows_xml="") -> bytes:
    """sheets: list of (name, {row_no: {col_no: cell}}); cell is a str, int/float,
    bool, ('date', serial), ('error', '#N/A'), ('formula', cached) or ('rich', [runs])."""
    strings: list[str] = []
    index: dict[str, int] = {}

    def sst(text):
        if text not in index:
            index[text] = len(strings)
            strings.append(text)
        return index[text]

    sheet_xml = []
    for _, rows in sheets:
        parts = []
        for r in sorted(rows):
            cells = []
            for c in sorted(rows[r]):
                v = rows[r][c]
                ref = f"{col_letters(c)}{r + 1}"
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
                elif isinstance(v, tuple) and v[0] == "date":
                    cells.append(f'<c r="{ref}" s="1"><v>{v[1]}</v></c>')
                elif isinstance(v, tuple) and v[0] == "custom_date":
                    cells.append(f'<c r="{ref}" s="2"><v>{v[1]}</v></c>')
                elif isinstance(v, tuple) and v[0] == "error":
                    cells.append(f'<c r="{ref}" t="e"><v>{v[1]}</v></c>')
                elif isinstance(v, tuple) and v[0] == "formula":
                    cells.append(f'<c r="{ref}"><f>1+1</f><v>{v[1]}</v></c>')
                elif isinstance(v, tuple) and v[0] == "rich":
                    runs = "".join(f'<r><t xml:space="preserve">{escape(t)}</t></r>' for t in v[1])
                    cells.append(f'<c r="{ref}" t="inlineStr"><is>{runs}<rPh><t>x</t></rPh></is></c>')
                elif shared:
                    cells.append(f'<c r="{ref}" t="s"><v>{sst(v)}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            parts.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
        sheet_xml.append(
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_NS}"><sheetData>'
            f'{"".join(parts)}{extra_rows_xml}</sheetData></worksheet>'
        )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", f'<?xml version="1.0"?><Relationships xmlns="{_PR}"><Relationship Id="rId1" '
                   f'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                   f'Target="xl/workbook.xml"/></Relationships>')
        sheets_el = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                            for i, (n, _) in enumerate(sheets))
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{_NS}" xmlns:r="{_R}">{pr}'
                   f'<sheets>{sheets_el}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        n = len(sheets)
        rels += (f'<Relationship Id="rId{n + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
                 f'<Relationship Id="rId{n + 2}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{_PR}">{rels}</Relationships>')
        fmt = custom_formats or '[$-409]d/m/yyyy;"day"'
        z.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet xmlns="{_NS}"><numFmts count="1">'
                   f'<numFmt numFmtId="170" formatCode="{escape(fmt, {chr(34): "&quot;"})}"/></numFmts>'
                   f'<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        si = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{_NS}">{si}</sst>')
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
    return buf.getvalue()


# -- BIFF8 in a compound file ------------------------------------------------------

def _rec(rtype: int, payload: bytes) -> bytes:
    return struct.pack("<HH", rtype, len(payload)) + payload


def _xl_string(text: str, cch_bytes: int = 2) -> bytes:
    wide = any(ord(ch) > 255 for ch in text)
    data = text.encode("utf-16-le") if wide else text.encode("latin-1")
    head = struct.pack("<H", len(text)) if cch_bytes == 2 else struct.pack("<B", len(text))
    return head + bytes([1 if wide else 0]) + data


def _rk(value) -> int | None:
    if isinstance(value, int) and -(2**29) <= value < 2**29:
        return ((value << 2) | 2) & 0xFFFFFFFF
    return None


def biff8_stream(sheets, date1904=False, split_sst_at=None) -> bytes:
    """sheets: list of (name, {row: {col: cell}}) with str, int, float, bool,
    ('date', serial), ('error', code), ('formula_str', text), ('rk100', value).

    split_sst_at=(k, n) continues the shared-string table in a CONTINUE record
    after n characters of the k-th string, switching it to 16-bit characters.
    """
    strings, index = [], {}
    for _, rows in sheets:
        for r in rows.values():
            for v in r.values():
                if isinstance(v, str) and v not in index:
                    index[v] = len(strings)
                    strings.append(v)
    glob = [_rec(0x0809, struct.pack("<HHHHII", 0x0600, 0x0005, 0, 0, 0, 0))]
    glob.append(_rec(0x0022, struct.pack("<H", 1 if date1904 else 0)))
    glob.append(_rec(0x041E, struct.pack("<H", 170) + _xl_string("dd/mm/yyyy")))
    for fmt in (0, 14, 170):
        glob.append(_rec(0x00E0, struct.pack("<HH", 0, fmt) + b"\x00" * 16))
    sheet_recs_at = len(glob)
    glob.extend(b"" for _ in sheets)
    sst_head = struct.pack("<II", len(strings), len(strings))
    first, rest = bytearray(sst_head), None
    for k, text in enumerate(strings):
        wide = any(ord(ch) > 255 for ch in text)
        enc = (lambda t: t.encode("utf-16-le")) if wide else (lambda t: t.encode("latin-1"))
        head = struct.pack("<H", len(text)) + bytes([1 if wide else 0])
        if split_sst_at is not None and k == split_sst_at[0] and rest is None:
            cut = split_sst_at[1]
            first += head + enc(text[:cut])
            # The continuation starts with a fresh flags byte (here: 16-bit characters).
            rest = bytearray(b"\x01" + text[cut:].encode("utf-16-le"))
        elif rest is not None:
            rest += head + enc(text)
        else:
            first += head + enc(text)
    glob.append(_rec(0x00FC, bytes(first)))
    if rest is not None:
        glob.append(_rec(0x003C, bytes(rest)))
    glob.append(_rec(0x000A, b""))
    subs = []
    for _, rows in sheets:
        recs = [_rec(0x0809, struct.pack("<HHHHII", 0x0600, 0x0010, 0, 0, 0, 0))]
        for r in sorted(rows):
            for c in sorted(rows[r]):
                v = rows[r][c]
                head = struct.pack("<HHH", r, c, 0)
                if isinstance(v, bool):
                    recs.append(_rec(0x0205, head + bytes([int(v), 0])))
                elif isinstance(v, int) and _rk(v) is not None:
                    recs.append(_rec(0x027E, head + struct.pack("<I", _rk(v))))
                elif isinstance(v, (int, float)):
                    recs.append(_rec(0x0203, head + struct.pack("<d", float(v))))
                elif isinstance(v, tuple) and v[0] == "date":
                    recs.append(_rec(0x0203, struct.pack("<HHH", r, c, 1) + struct.pack("<d", v[1])))
                elif isinstance(v, tuple) and v[0] == "error":
                    recs.append(_rec(0x0205, head + bytes([v[1], 1])))
                elif isinstance(v, tuple) and v[0] == "rk100":
                    rk = ((int(round(v[1] * 100)) << 2) | 3) & 0xFFFFFFFF
                    recs.append(_rec(0x027E, head + struct.pack("<I", rk)))
                elif isinstance(v, tuple) and v[0] == "formula_str":
                    recs.append(_rec(0x0006, head + b"\x00\x00\x00\x00\x00\x00\xff\xff" + b"\x00" * 6))
                    recs.append(_rec(0x0207, _xl_string(v[1])))
                else:
                    recs.append(_rec(0x00FD, head + struct.pack("<I", index[v])))
        recs.append(_rec(0x000A, b""))
        subs.append(b"".join(recs))
    # Patch BOUNDSHEET offsets now that the globals' length is known.
    def globals_bytes(offsets):
        parts = list(glob)
        for i, (name, _) in enumerate(sheets):
            parts[sheet_recs_at + i] = _rec(0x0085, struct.pack("<IBB", offsets[i], 0, 0) + _xl_string(name, 1))
        return b"".join(parts)
    offsets = [0] * len(sheets)
    g = globals_bytes(offsets)
    pos = len(g)
    for i, sub in enumerate(subs):
        offsets[i] = pos
        pos += len(sub)
    return globals_bytes(offsets) + b"".join(subs)


def compound_file(streams: dict[str, bytes]) -> bytes:
    """A version-3 compound file (512-byte sectors) holding the given streams.

    Streams are padded to at least 4096 bytes so they live in regular sectors.
    """
    ss = 512
    names = list(streams)
    datas = [streams[n] + b"\x00" * max(0, 4096 - len(streams[n])) for n in names]
    sizes = [max(len(streams[n]), 4096) for n in names]
    sectors: list[bytes] = []
    chains = []
    for d in datas:
        start = len(sectors)
        for o in range(0, len(d), ss):
            sectors.append(d[o:o + ss].ljust(ss, b"\x00"))
        chains.append((start, len(sectors) - start))
    dir_sector = len(sectors)
    entries = []

    def entry(name, kind, start, size, child=0xFFFFFFFF, left=0xFFFFFFFF, right=0xFFFFFFFF):
        n = (name + "\x00").encode("utf-16-le")
        return (n.ljust(64, b"\x00") + struct.pack("<HBB", len(n), kind, 1) +
                struct.pack("<III", left, right, child) + b"\x00" * 16 + b"\x00" * 4 +
                b"\x00" * 16 + struct.pack("<III", start, size, 0))

    entries.append(entry("Root Entry", 5, 0xFFFFFFFE, 0, child=1 if names else 0xFFFFFFFF))
    for i, n in enumerate(names):
        right = i + 2 if i + 1 < len(names) else 0xFFFFFFFF
        entries.append(entry(n, 2, chains[i][0], sizes[i], right=right))
    dir_bytes = b"".join(entries).ljust(ss * ((len(entries) * 128 + ss - 1) // ss), b"\x00")
    n_dir = len(dir_bytes) // ss
    for o in range(0, len(dir_bytes), ss):
        sectors.append(dir_bytes[o:o + ss])
    n_data = len(sectors)
    n_fat = 1
    while (n_data + n_fat) > n_fat * (ss // 4):
        n_fat += 1
    fat = [0xFFFFFFFF] * (n_fat * (ss // 4))
    for start, count in chains:
        for k in range(count):
            fat[start + k] = start + k + 1 if k + 1 < count else 0xFFFFFFFE
    for k in range(n_dir):
        fat[dir_sector + k] = dir_sector + k + 1 if k + 1 < n_dir else 0xFFFFFFFE
    fat_start = n_data
    for k in range(n_fat):
        fat[fat_start + k] = 0xFFFFFFFD
    fat_bytes = struct.pack(f"<{len(fat)}I", *fat)
    difat = [fat_start + k for k in range(n_fat)] + [0xFFFFFFFF] * (109 - n_fat)
    header = (bytes.fromhex("D0CF11E0A1B11AE1") + b"\x00" * 16 + struct.pack("<HHHHH", 0x3E, 3, 0xFFFE, 9, 6)
              + b"\x00" * 6 + struct.pack("<IIIIIIIII", 0, n_fat, dir_sector, 0, 4096, 0xFFFFFFFE, 0,
                                          0xFFFFFFFE, 0) + struct.pack("<109I", *difat))
    return header + b"".join(sectors) + fat_bytes


def xls_bytes(sheets, date1904=False, split_sst_at=None) -> bytes:
    return compound_file({"Workbook": biff8_stream(sheets, date1904, split_sst_at)})


def zip_bytes(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()
