"""The download operator with a made-up transport (no network)."""

from sheetlake.sources.fetches import fetch


def test_fetch_distinct_urls_statuses_and_errors(spark):
    manifest = spark.createDataFrame(
        [("A", 0, "https://files.example.org/ok.xlsx"), ("B", 0, "https://files.example.org/ok.xlsx"),
         ("A", 1, "https://files.example.org/missing.xlsx"), ("A", 2, "https://files.example.org/boom"),
         ("A", 3, None)],
        "table_name string, source_no int, url string",
    )

    def transport(url, timeout, headers_only):
        # Made-up responses standing in for a web server.
        if url.endswith("ok.xlsx"):
            return 200, {"Content-Type": "application/x", "Content-Disposition": 'attachment; filename="ok.xlsx"',
                         "Content-Length": "5"}, b"bytes"
        if url.endswith("missing.xlsx"):
            return 404, {}, None
        raise TimeoutError("made-up timeout")

    got = {r.url: r for r in fetch(manifest, transport=transport).collect()}
    assert len(got) == 3
    ok = got["https://files.example.org/ok.xlsx"]
    assert (ok.status, ok.content_length, ok.body, ok.error) == (200, 5, b"bytes", None)
    assert ok.content_disposition == 'attachment; filename="ok.xlsx"'
    assert ok.md5 == "4b3a6218bb3e3a7303e8a171a60fcf92"
    assert (got["https://files.example.org/missing.xlsx"].status,
            got["https://files.example.org/missing.xlsx"].error) == (404, "http_404")
    assert got["https://files.example.org/boom"].error == "TimeoutError"
