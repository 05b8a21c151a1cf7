"""File naming from Content-Disposition headers and routing by extension."""

from pyspark.sql import functions as F

from sheetlake.functions import names as N

URL = "https://files.example.org/pub/Report%20A.xlsx?x=1"


def _names(spark, headers):
    df = spark.createDataFrame([(i, h, URL) for i, h in enumerate(headers)], "i int, h string, u string")
    out = N.with_attachment_name(df, "h", "u").select(
        "i", "file_name", "source", N.strict_attachment_name(F.col("h")).alias("s")).collect()
    return {r.i: (r.file_name, r.source, r.s) for r in out}




def test_rfc6266_and_strict(spark):
    out = _names(spark, [
        'attachment; filename="a+b.xlsx"',
        "attachment; filename*=UTF-8''%D0%9A.rar;",
        "attachment; filename*=UTF-8''a.xls",
        "attachment; filename=a.xls",
        'attachment; filename="a.xls"; x="y"',
        None,
        'attachment; FILENAME="q\\"x.xls"; size=10',
        "inline",
        "attachment; filename*=UTF-8''100%.xls;",
    ])
    assert out[0] == ("a+b.xlsx", "filename", "a+b.xlsx")
    assert out[1] == ("К.rar", "filename*", "К.rar")
    assert out[2] == ("a.xls", "filename*", None)
    assert out[3] == ("a.xls", "filename", None)
    assert out[4] == ("a.xls", "filename", 'a.xls"; x="y')
    assert out[5] == ("Report A.xlsx", "url", None)
    assert out[6] == ('q"x.xls', "filename", None)
    assert out[7] == ("Report A.xlsx", "url", None)
    assert out[8] == ("100%.xls", "filename*", "100%.xls")


def test_extension_and_class(spark):
    names = ["a.xls", ".xls", "..xls", "d/a.xlsx", "C.XLSX", "a.b.zip", "noext", "x/.rar", ".a.xls", "r.pdf"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    out = {r.f: (r.e, r.c) for r in df.select(
        "f", N.extension(F.col("f")).alias("e"), N.file_class(N.extension(F.col("f"))).alias("c")
    ).collect()}
    assert out["a.xls"] == (".xls", "workbook")
    assert out[".xls"] == (None, "rejected")
    assert out["..xls"] == (None, "rejected")
    assert out["d/a.xlsx"] == (".xlsx", "workbook")
    assert out["C.XLSX"] == (".XLSX", "rejected")
    assert out["a.b.zip"] == (".zip", "archive")
    assert out["x/.rar"] == (None, "rejected")
    assert out[".a.xls"] == (".xls", "workbook")
    assert out["r.pdf"] == (".pdf", "rejected")
