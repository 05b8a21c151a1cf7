"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from sheetlake import jobs
from sheetlake.operators.audit import LOAD_HISTORY_SQL, RUN_SUMMARY_SQL, SEVERITY_COUNTS_SQL, TABLE_RUN_OUTCOMES_SQL
from sheetlake.sources.fetches import (
    ATTACHMENT_NAMES_SQL,
    ATTACHMENT_NAMES_STRICT_SQL,
    FAILED_FETCHES_SQL,
    ROUTE_FILES_SQL,
    SOURCE_CHANGES_SQL,
)
from sheetlake.sources.manifest import NATIONAL_TEXT_COLUMNS_SQL

TABLES = ("load_specs", "listing_pages", "fetched_files", "sheet_rows", "run_log", "row_counts")
CASES = {
    "national_text_columns": NATIONAL_TEXT_COLUMNS_SQL,
    "severity_counts": SEVERITY_COUNTS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "failed_fetches": FAILED_FETCHES_SQL,
    "attachment_names": ATTACHMENT_NAMES_SQL,
    "attachment_names_strict": ATTACHMENT_NAMES_STRICT_SQL,
    "route_files": ROUTE_FILES_SQL,
    "table_run_outcomes": TABLE_RUN_OUTCOMES_SQL,
    "source_changes": SOURCE_CHANGES_SQL,
    "load_history": LOAD_HISTORY_SQL,
}
NAMING = ("attachment_names", "attachment_names_strict", "route_files")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def _compare(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(os.path.join(folder, f"{t}.parquet")):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    df = getattr(jobs, name)(spark, folder)
    want = con.execute(f"SELECT {', '.join(df.columns)} FROM ({CASES[name]})").fetchall()
    got = df.collect()
    assert _rows(got) == _rows(want)
    return got


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf01, name):
    _compare(spark, sf01, name)


# Made-up download records whose headers exercise quoting, escapes, parameter
# case, percent-decoding, repeated parameters and names with odd dots.
HEADERS = [
    'attachment; filename="a;b.xlsx"',
    'attachment; filename="say \\"hi\\".xls"; size=10',
    "attachment; FILENAME*=UTF-8''%D0%B0%D0%B1.zip; filename=\"fallback.xls\"",
    "attachment; filename*=utf-8'ru'report%20one.XLSX;",
    'attachment; filename=plain+token.rar',
    'attachment; filename="50%off.xls"',
    'inline',
    'attachment; filename="..xls"',
    'attachment; filename="dir/sub/book.tar.zip"',
    'attachment; filename=first.xls; filename=second.zip',
    "attachment; filename*=UTF-8''a.xls; filename*=UTF-8''b.zip",
    'attachment; filename="x.xls"; name="y"',
    None,
]


def test_naming_matches_reference_sql_on_odd_headers(spark, tmp_path):
    from folder import at, write_folder

    fetches = [
        (i, 1, f"https://example.test/files/doc%20{i}.xlsx?id={i}", at(i), 200, "application/octet-stream",
         header, None, None)
        for i, header in enumerate(HEADERS)
    ]
    fetches.append((99, 1, "https://example.test/files/gone.xls", at(99), 404, "text/html", None, None, None))
    folder = write_folder(spark, str(tmp_path / "in"), fetches=fetches)
    for name in NAMING:
        assert len(_compare(spark, folder, name)) == len(HEADERS)


def test_table_run_outcomes_on_made_up_log(spark, tmp_path):
    from folder import at, write_folder

    # Made-up log records: repeated records, records without a table, a message
    # without the table prefix, and each outcome once.
    log = [
        (1, 1, at(1), "DEBUG", "loader", "T_A", "T_A: Downloading a.xlsx"),
        (2, 1, at(2), "INFO", "loader", "T_A", "T_A: Table cleared!"),
        (3, 1, at(3), "INFO", "loader", "T_A", "T_A: Successfully stored in database!"),
        (3, 1, at(3), "INFO", "loader", "T_A", "T_A: Successfully stored in database!"),
        (4, 1, at(4), "ERROR", "loader", "T_B", "T_B: Length mismatch: Expected axis has 9 elements"),
        (5, 1, at(5), "INFO", "loader", None, "task completed"),
        (6, 2, at(6), "INFO", "loader", "T_A", "T_A: Successfully stored in database!"),
        (7, 2, at(7), "ERROR", "loader", "T_A", "T_A: Row count mismatch, something went wrong."),
        (8, 2, at(8), "INFO", "loader", "T_B", "Successfully stored in database!"),
        (9, 2, at(9), "WARNING", "loader", "T_B", "T_B: Could not delete archive"),
        (10, 2, at(10), "ERROR", "loader", "T_B", "T_B: Did not recognize downloaded file extension: x.pdf"),
        (11, 3, at(11), "INFO", "loader", "T_B", "T_B: Successfully stored in database!"),
    ]
    folder = write_folder(spark, str(tmp_path / "in"), log=log)
    got = {(r.run_id, r.table_name): (r.outcome, r.previous_outcome, r.downloads, r.error_count)
           for r in _compare(spark, folder, "table_run_outcomes")}
    assert got == {
        (1, "T_A"): ("stored", None, 1, 0),
        (1, "T_B"): ("not_stored", None, 0, 1),
        (2, "T_A"): ("count_mismatch", "stored", 0, 1),
        (2, "T_B"): ("stored_with_errors", "not_stored", 0, 1),
        (3, "T_B"): ("stored", "stored_with_errors", 0, 0),
    }


def test_source_changes_on_made_up_fetches(spark, tmp_path):
    from folder import at, write_folder

    # Made-up fetch records: a url fetched three times (same bytes twice), one with a
    # failed attempt in between, one fetched once, one with equal times, and bodies dropped.
    u = "https://files.example.org/"
    fetches = [
        (1, 1, u + "a.xlsx", at(1), 200, "x", None, 10, b"old"),
        (2, 2, u + "a.xlsx", at(2), 200, "x", None, 10, b"same"),
        (3, 3, u + "a.xlsx", at(3), 200, "x", None, 10, b"same"),
        (4, 1, u + "b.xlsx", at(1), 200, "x", None, 5, b"b1"),
        (5, 2, u + "b.xlsx", at(2), 500, "x", None, None, None),
        (6, 3, u + "b.xlsx", at(3), 200, "x", None, 6, b"b2"),
        (7, 1, u + "c.xlsx", at(1), 200, "x", None, None, None),
        (8, 1, u + "d.xlsx", at(1), 200, "x", None, None, None),
        (9, 2, u + "d.xlsx", at(1), 200, "x", None, None, None),
        (10, 1, u + "e.xlsx", at(1), 404, "x", None, None, None),
    ]
    folder = write_folder(spark, str(tmp_path / "in"), fetches=fetches)
    got = {r.url.rsplit("/", 1)[1]: (r.successes, r.latest_fetch_id, r.previous_fetch_id, r.same_length, r.same_body)
           for r in _compare(spark, folder, "source_changes")}
    assert got == {
        "a.xlsx": (3, 3, 2, True, True),
        "b.xlsx": (2, 6, 4, False, False),
        "c.xlsx": (1, 7, None, False, None),
        "d.xlsx": (2, 9, 8, True, None),
    }


def test_naming_matches_reference_sql_on_random_headers(spark, tmp_path):
    import random

    from folder import at, write_folder

    # Made-up headers assembled at random from pieces that stress quoting, escapes,
    # parameter names and percent-decoding (seeded, so the same headers every run).
    rng = random.Random(7)
    pieces = ["attachment", "; ", ";", "filename=", "FileName=", "filename*=", "UTF-8''", "utf-8'en'", '"',
              '\\"', "\\", "a", "b.xlsx", ".xls", ".zip", "%20", "%D0%B0", "%zz", "%", "+", "=", " ", "*", "'",
              ".", "..", "/", "x y"]
    headers = [None] + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 9))) for _ in range(300)]
    urls = ["https://h.example/p/a%20b.xlsx?q=1", "https://h.example/", "https://h.example/x/..xls#f"]
    fetches = [(i, 1, urls[i % len(urls)], at(i), 200, "x", h, None, None) for i, h in enumerate(headers)]
    folder = write_folder(spark, str(tmp_path / "in"), fetches=fetches)
    for name in NAMING:
        assert len(_compare(spark, folder, name)) == len(headers)


def test_source_changes_matches_reference_sql_on_random_fetches(spark, tmp_path):
    import random

    from folder import at, write_folder

    # Made-up fetch records drawn at random: few urls and times (so ties occur),
    # failed statuses, missing lengths and bodies, and repeated bytes.
    rng = random.Random(11)
    fetches = [
        (i, 1, f"https://files.example.org/f{rng.randint(0, 9)}.xlsx", at(rng.randint(0, 5)),
         rng.choice([200, 200, 200, 404, 500]), "x", None, rng.choice([None, 10, 11]),
         rng.choice([None, b"a", b"b", b"a"]))
        for i in range(250)
    ]
    folder = write_folder(spark, str(tmp_path / "in"), fetches=fetches)
    assert len(_compare(spark, folder, "source_changes")) > 0
    assert len(_compare(spark, folder, "failed_fetches")) > 0


def test_table_run_outcomes_matches_reference_sql_on_random_log(spark, tmp_path):
    import random

    from folder import at, write_folder

    # Made-up log records drawn at random; some are repeated as exact copies, some
    # lack the table prefix or a table.
    rng = random.Random(13)
    texts = ["Downloading a.xlsx", "Table cleared!", "Successfully stored in database!",
             "Row count mismatch, something went wrong.", "Could not delete archive", "Pre-processing..."]
    levels = {"Row count mismatch, something went wrong.": "ERROR", "Could not delete archive": "WARNING"}
    log = []
    for event_id in range(300):
        table = rng.choice(["T_A", "T_B", "T_C", None])
        text = rng.choice(texts)
        message = f"{table}: {text}" if table and rng.random() < 0.9 else text
        level = levels.get(text, rng.choice(["INFO", "DEBUG", "ERROR"]))
        record = (event_id, rng.randint(1, 6), at(event_id), level, "loader", table, message)
        log += [record] * rng.choice([1, 1, 2])
    folder = write_folder(spark, str(tmp_path / "in"), log=log)
    assert len(_compare(spark, folder, "table_run_outcomes")) > 0
    assert len(_compare(spark, folder, "severity_counts")) > 0
    assert len(_compare(spark, folder, "run_summary")) > 0
