"""Small input folders built by tests, with the loader's table schemas."""

from __future__ import annotations

import datetime as dt
import os

SPEC_SCHEMA = (
    "table_name string, spec_module string, structure array<string>, index_col string, "
    "urls array<string>, sheet array<int>, skip_row array<int>, last_row array<int>, "
    "nvar_cols array<string>, listing_container struct<tag:string,id:string>, "
    "href_pattern string, url_root string, store string, updated_at timestamp"
)
PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, status int, html string"
FETCH_SCHEMA = (
    "fetch_id bigint, run_id bigint, url string, fetched_at timestamp, status int, "
    "content_type string, content_disposition string, content_length bigint, body binary"
)
ROW_SCHEMA = (
    "fetch_id bigint, member_no int, member_name string, sheet_no int, sheet_name string, "
    "row_no bigint, cells array<string>"
)
LOG_SCHEMA = (
    "event_id bigint, run_id bigint, logged_at timestamp, level string, logger string, "
    "table_name string, message string"
)

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def spec(name, structure, index_col, urls, sheet=None, skip_row=None, last_row=None, module="test",
         nvar_cols=None, container=None, pattern=None, root=None):
    n = len(urls)
    return (name, module, structure, index_col, urls,
            sheet if sheet is not None else [None] * max(n, 1),
            skip_row if skip_row is not None else [0] * max(n, 1),
            last_row if last_row is not None else [None] * max(n, 1),
            nvar_cols, container, pattern, root, f"/landing/{name}", T0)


def write_folder(spark, path, specs=(), pages=(), fetches=(), rows=(), log=()):
    """Write the five input tables under `path` and return it."""
    os.makedirs(path, exist_ok=True)
    for name, schema, data in (
        ("load_specs", SPEC_SCHEMA, specs), ("listing_pages", PAGE_SCHEMA, pages),
        ("fetched_files", FETCH_SCHEMA, fetches), ("sheet_rows", ROW_SCHEMA, rows),
        ("run_log", LOG_SCHEMA, log),
    ):
        spark.createDataFrame(list(data), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{path}/{name}.parquet"
        )
    return path


def grid_rows(fetch_id, sheets, member_no=0, member_name=None):
    """sheet_rows tuples from {sheet_no: (name, [cells...])}; row_no is the list position."""
    out = []
    for sheet_no, (sheet_name, rows) in sheets.items():
        for row_no, cells in enumerate(rows):
            out.append((fetch_id, member_no, member_name, sheet_no, sheet_name, row_no, cells))
    return out
