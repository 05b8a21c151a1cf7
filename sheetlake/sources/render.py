"""Rendering of typed workbook cells as the text the loader stores.

Shared by the .xlsx and .xls decoders so both give identical text.
"""

from __future__ import annotations

import datetime as _dt

# Day zero of the 1900 and 1904 date systems (the 1900 system counts from
# 1899-12-30 so that its phantom 29 Feb 1900 lines up).
EPOCH_1900 = _dt.datetime(1899, 12, 30)
EPOCH_1904 = _dt.datetime(1904, 1, 1)

# Whole numbers below this magnitude are written as plain integer digits.
PLAIN_INTEGER_LIMIT = 10**15


def render_number(value: float) -> str:
    """Plain digits for whole numbers below 10^15, else the shortest round-trip decimal."""
    if value != value or value in (float("inf"), float("-inf")):
        return repr(value)
    if value == int(value) and abs(value) < PLAIN_INTEGER_LIMIT:
        return str(int(value))
    return repr(value)


def render_date(serial: float, date1904: bool = False) -> str | None:
    """'YYYY-MM-DD HH:MM:SS' for a date serial, rounded to the second; None if out of range."""
    epoch = EPOCH_1904 if date1904 else EPOCH_1900
    try:
        moment = epoch + _dt.timedelta(seconds=round(serial * 86400))
    except (OverflowError, ValueError):
        return None
    if moment.year < 1 or moment.year > 9999:
        return None
    return moment.strftime("%Y-%m-%d %H:%M:%S").rjust(19, "0")


def render_bool(raw) -> str:
    """'True' or 'False'."""
    if isinstance(raw, str):
        return "True" if raw.strip() in ("1", "true", "TRUE") else "False"
    return "True" if raw else "False"
