"""Workbook decoding jobs: list sheets, decode sheets to grid rows, typed cells.

`list_sheets` opens each member once to list its sheets. Decoding works on
units (`plan_units`): a small member's sheets are decoded together in
one task, while a large member's sheets are fanned out to separate tasks, so
a workbook with one sheet per region is decoded by many tasks at once. The format comes from the bytes (a zip holding the workbook
part is .xlsx, the compound-file signature is .xls), never from the name.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.sources import xls, xlsx
from sheetlake.sources.archives import member_bytes
from sheetlake.sources.batches import record_batch, single_rows, spread_files

SHEET_SCHEMA = (
    "fetch_id bigint, member_no int, member_name string, sheet_no int, sheet_name string, "
    "format string, error string"
)
GRID_SCHEMA = (
    "fetch_id bigint, member_no int, member_name string, sheet_no int, sheet_name string, "
    "row_no bigint, cells array<string>, error string"
)
CELL_SCHEMA = (
    "fetch_id bigint, member_no int, sheet_no int, row_no bigint, col_no int, kind string, "
    "text string"
)

# Flush an output batch after this many rows.
FLUSH_ROWS = 4096


def detect_format(data: bytes | None) -> str | None:
    """'xlsx', 'xls' or None, from the bytes alone."""
    if not data:
        return None
    if data[:8] == xls.CFB_SIGNATURE:
        return "xls"
    if xlsx.is_xlsx(data):
        return "xlsx"
    return None


def open_workbook(data: bytes, fmt: str):
    return xlsx.Workbook(data) if fmt == "xlsx" else xls.Workbook(data)


class _Batches:
    """Accumulates output columns and cuts them into Arrow batches."""

    def __init__(self, schema: pa.Schema, flush_rows: int = FLUSH_ROWS):
        self.schema = schema
        self.flush_rows = flush_rows
        self._reset()

    def _reset(self):
        self.cols = {name: [] for name in self.schema.names}
        self.n = 0

    def add(self, row):
        for name, value in zip(self.schema.names, row):
            self.cols[name].append(value)
        self.n += 1
        if self.n >= self.flush_rows:
            return self.flush()
        return None

    def flush(self):
        if not self.n:
            return None
        batch = record_batch(self.cols, self.schema)
        self._reset()
        return batch


_SHEET_ARROW = pa.schema([
    ("fetch_id", pa.int64()), ("member_no", pa.int32()), ("member_name", pa.string()),
    ("sheet_no", pa.int32()), ("sheet_name", pa.string()), ("format", pa.string()),
    ("error", pa.string()),
])
_GRID_ARROW = pa.schema([
    ("fetch_id", pa.int64()), ("member_no", pa.int32()), ("member_name", pa.string()),
    ("sheet_no", pa.int32()), ("sheet_name", pa.string()), ("row_no", pa.int64()),
    ("cells", pa.list_(pa.string())), ("error", pa.string()),
])
_CELL_ARROW = pa.schema([
    ("fetch_id", pa.int64()), ("member_no", pa.int32()), ("sheet_no", pa.int32()),
    ("row_no", pa.int64()), ("col_no", pa.int32()), ("kind", pa.string()), ("text", pa.string()),
])


def _list_batches(batches):
    out = _Batches(_SHEET_ARROW, flush_rows=64)
    for m in single_rows(batches):
        key = (m["fetch_id"], m["member_no"], m["member_name"])
        if m["error"] is not None or m["content"] is None:
            rows = [(*key, None, None, None, m["error"] or "unreadable_workbook")]
        else:
            data = member_bytes(m["content"], m["packed"], m["member_no"])
            fmt = detect_format(data)
            try:
                if fmt is None:
                    raise xlsx.NotAWorkbook("neither format")
                wb = open_workbook(data, fmt)
                rows = [(*key, i, name, fmt, None) for i, (name, _) in enumerate(wb.sheets)]
            except Exception:
                rows = [(*key, None, None, fmt, "unreadable_workbook")]
        for row in rows:
            ready = out.add(row)
            if ready is not None:
                yield ready
    last = out.flush()
    if last is not None:
        yield last


def _with_content(members: DataFrame) -> DataFrame:
    packed = F.col("packed") if "packed" in members.columns else F.lit(False).alias("packed")
    return members.select("fetch_id", "member_no", "member_name", "error", "content", packed)


def list_sheets(members: DataFrame) -> DataFrame:
    """Sheets of each member in workbook order (SHEET_SCHEMA).

    `members` needs fetch_id, member_no, member_name, error, content, and packed
    if some contents are archives. A member that is neither format or cannot be opened gives one row with
    error 'unreadable_workbook'; a member that already carries an error (an
    unreadable archive) passes through with it.
    """
    return _with_content(members).mapInArrow(_list_batches, SHEET_SCHEMA)


def without_failed(decoded: DataFrame) -> DataFrame:
    """Keep rows of members that decoded fully; failed members keep one error row."""
    failed = decoded.where(F.col("error").isNotNull()).select("fetch_id", "member_no").distinct()
    rows = decoded.where(F.col("error").isNull()).join(failed, ["fetch_id", "member_no"], "left_anti")
    errors = decoded.where(F.col("error").isNotNull()).dropDuplicates(["fetch_id", "member_no"])
    return rows.unionByName(errors)


def read_workbooks(members: DataFrame) -> DataFrame:
    """Every member's grid rows, or one error row per unreadable member.

    `without_failed` reads its input twice, so callers that run this on many
    files should stage `decode_units(plan_units(members))` first.
    """
    return without_failed(decode_units(plan_units(members)))


# -- decode units: sheets of one member decoded together, or fanned out ------------

# Members at least this large have their sheets decoded by separate tasks (their
# bytes then travel once per sheet); smaller members travel once, in one task.
FANOUT_BYTES = 32 * 2**20

UNIT_SCHEMA = (
    "fetch_id bigint, member_no int, member_name string, sheet_nos array<int>, "
    "sheet_names array<string>, checked array<int>, format string, error string, "
    "content binary, packed boolean"
)
_UNIT_ARROW = pa.schema([
    ("fetch_id", pa.int64()), ("member_no", pa.int32()), ("member_name", pa.string()),
    ("sheet_nos", pa.list_(pa.int32())), ("sheet_names", pa.list_(pa.string())),
    ("checked", pa.list_(pa.int32())), ("format", pa.string()), ("error", pa.string()),
    ("content", pa.binary()), ("packed", pa.bool_()),
])


def _units_with(fanout_bytes: int):
    def run(batches):
        out = _Batches(_UNIT_ARROW, flush_rows=1)
        for m in single_rows(batches):
            content, packed = m["content"], m["packed"]
            if m["error"] is not None or content is None:
                units = [(None, None, None, None, m["error"] or "unreadable_workbook", None, False)]
            else:
                data = member_bytes(content, packed, m["member_no"])
                fmt = detect_format(data)
                try:
                    if fmt is None:
                        raise xlsx.NotAWorkbook("neither format")
                    names = [name for name, _ in open_workbook(data, fmt).sheets]
                    picked = [i for i in range(len(names)) if m["all_sheets"] or i in (m["sheets"] or [])]
                    others = [i for i in range(len(names)) if i not in picked]
                    n = max(len(picked), 1) if len(data) >= fanout_bytes else 1
                    units = [(picked[k::n], [names[i] for i in picked[k::n]], others[k::n], fmt, None,
                              content, packed) for k in range(n)]
                except Exception:
                    units = [(None, None, None, fmt, "unreadable_workbook", None, False)]
            for unit in units:
                ready = out.add((m["fetch_id"], m["member_no"], m["member_name"]) + unit)
                if ready is not None:
                    yield ready
        last = out.flush()
        if last is not None:
            yield last
    return run


def plan_units(members: DataFrame, wanted: DataFrame | None = None,
               fanout_bytes: int = FANOUT_BYTES) -> DataFrame:
    """Decode units (UNIT_SCHEMA) of each member: which of its sheets to decode, and how.

    `wanted` (fetch_id, all_sheets, sheets) limits a file to the sheets its
    sources select; without it every sheet is decoded. The other sheets are
    `checked`: read, but without rows, since a workbook with an unreadable
    sheet fails as a whole. A member smaller than
    `fanout_bytes` is one unit holding all its wanted sheets; a larger one
    gives one unit per sheet, so its sheets are decoded by parallel tasks.
    Members carrying an error, or that cannot be opened, give an error unit.
    """
    m = _with_content(members)
    if wanted is None:
        m = m.withColumn("all_sheets", F.lit(True)).withColumn("sheets", F.lit(None).cast("array<int>"))
    else:
        m = m.join(wanted.select("fetch_id", "all_sheets", "sheets"), "fetch_id")
    return m.mapInArrow(_units_with(fanout_bytes), UNIT_SCHEMA)


def _decode_unit_batches(batches):
    out = _Batches(_GRID_ARROW)
    for u in single_rows(batches):
        key = (u["fetch_id"], u["member_no"], u["member_name"])
        error = u["error"]
        if error is None:
            try:
                wb = open_workbook(member_bytes(u["content"], u["packed"], u["member_no"]), u["format"])
                for sno in u["checked"]:
                    for _ in wb.rows(sno):
                        pass
                for sno, sname in zip(u["sheet_nos"], u["sheet_names"]):
                    for row_no, cells in wb.rows(sno):
                        ready = out.add((*key, sno, sname, row_no, cells, None))
                        if ready is not None:
                            yield ready
            except Exception:
                error = "unreadable_workbook"
        if error is not None:
            ready = out.add((*key, None, None, None, None, error))
            if ready is not None:
                yield ready
    last = out.flush()
    if last is not None:
        yield last


def decode_units(units: DataFrame) -> DataFrame:
    """Grid rows and error rows (GRID_SCHEMA) of decode units, spread over tasks.

    A member failing midway also yields an error row; `without_failed` then
    removes every row of that member.
    """
    spread = spread_files(units, "fetch_id", "member_no", F.get("sheet_nos", 0))
    return spread.mapInArrow(_decode_unit_batches, GRID_SCHEMA)


def _cell_unit_batches(batches):
    out = _Batches(_CELL_ARROW)
    for u in single_rows(batches):
        try:
            wb = open_workbook(member_bytes(u["content"], u["packed"], u["member_no"]), u["format"])
            for sno in u["sheet_nos"]:  # a workbook that fails anywhere gives no cells
                for _ in wb.typed_cells(sno):
                    pass
        except Exception:
            continue
        for sno in u["sheet_nos"]:
            for row_no, cells in wb.typed_cells(sno):
                for col, kind, text in cells:
                    ready = out.add((u["fetch_id"], u["member_no"], sno, row_no, col, kind, text))
                    if ready is not None:
                        yield ready
    last = out.flush()
    if last is not None:
        yield last


def typed_cells_of_units(units: DataFrame) -> DataFrame:
    """One row per cell with a value (CELL_SCHEMA) of the decode units without error."""
    good = units.where(F.col("error").isNull())
    return spread_files(good, "fetch_id", "member_no", F.get("sheet_nos", 0)).select(
        "fetch_id", "member_no", "sheet_nos", "format", "content", "packed"
    ).mapInArrow(_cell_unit_batches, CELL_SCHEMA)
