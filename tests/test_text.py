"""Cleaning and escaping expressions on made-up cell values."""

from pyspark.sql import functions as F

from sheetlake.functions import text as T

CASES = ["Қазақстан", "«Ақ» №5", "Әліби", "é", "a\\b", "\U0001F600", "\u0439", "\u0438\u0306",
         "Finance", "Nonesuch", "Nonanne", "nnanan", "", None, "\\0041", "x\\", "plain ASCII"]


def _apply(spark, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(CASES)], "i int, v string")
    return {r.i: r.out for r in df.select("i", fn(F.col("v")).alias("out")).collect()}


def test_escape_examples(spark):
    out = _apply(spark, T.escape_unicode)
    assert out[0] == "\\049aаза\\049bстан"
    assert out[1] == "\\00abА\\049b\\00bb №5"
    assert out[2] == "\\04d8ліби"
    assert out[3] == "\\00e9"
    assert out[4] == "a\\005cb"
    assert out[5] == "\\d83d\\de00"
    assert out[6] == "й"  # composed, inside the repertoire
    assert out[7] == "\u0438\\0306"  # decomposed: only the combining mark escapes
    assert out[13] is None


def test_compat_escape_examples(spark):
    out = _apply(spark, T.escape_unicode_compat)
    assert out[1] == "\\00abА\\049b\\00bb №5"
    assert out[3] == "\\00e9"
    assert out[4] == "a//b"
    assert out[5] == "\\U0001f600"
    assert out[8] == "Fice"  # 'nan' is removed before escaping


def test_round_trip_is_identity(spark):
    out = _apply(spark, lambda c: T.unescape_unicode(T.escape_unicode(c)))
    for i, v in enumerate(CASES):
        assert out[i] == v


def test_coerce_keeps_code_point_length(spark):
    out = _apply(spark, T.coerce_charset)
    assert out[2] == "?ліби"
    assert out[5] == "?"
    assert out[0] == "?аза?стан"


def test_token_blanking_cell_and_substring(spark):
    cells = _apply(spark, T.blank_tokens)
    subs = _apply(spark, T.remove_substrings)
    assert cells[8] == "Finance" and subs[8] == "Fice"
    assert cells[9] == "Nonesuch" and subs[9] == "such"
    assert cells[10] == "Nonanne" and subs[10] == ""
    assert cells[11] == "nnanan" and subs[11] == "nan"


def test_pandas_tokens_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["NA", " NA", "none", "-", "#N/A", "NULL", "n/a"]], "v string")
    out = [r.o for r in df.select(T.blank_tokens(F.col("v"), T.PANDAS_NULL_TOKENS).alias("o")).collect()]
    assert out == ["", " NA", "none", "-", "", "", ""]


def test_unencodable_lists_code_points(spark):
    df = spark.createDataFrame([("aӘ😀b\\",)], "v string")
    (row,) = df.select(T.unencodable(F.col("v")).alias("u")).collect()
    assert row.u == ["Ә", "😀"]


def test_national_flags(spark):
    df = spark.createDataFrame(
        [(["taxpayer_name", "Settlement_Ru", "BIN", "Head_FIO"], None),
         (["Country", "WHO_Region", "Num"], ["country", "region"]),
         (["Name_Kaz"], [])],
        "structure array<string>, nvar array<string>",
    )
    rows = df.select(T.national_flags(F.col("structure"), F.col("nvar")).alias("f")).collect()
    assert rows[0].f == [True, False, False, True]
    assert rows[1].f == [True, True, False]
    assert rows[2].f == [True]


def test_cells_and_headers_of_any_length(spark):
    from sheetlake.functions.names import with_attachment_name

    text = "plain text, " * 2800 + "\\0416" * 2000 + "\\" * 3000
    row = spark.createDataFrame([(text, 'attachment; x="' + "a;" * 9000 + '"; filename="b.xlsx"', "http://a/c")],
                                "text string, content_disposition string, url string")
    assert row.select(T.unescape_unicode(F.col("text"))).first()[0] == (
        "plain text, " * 2800 + "\u0416" * 2000 + "\\" * 3000)
    assert row.select(T.unescape_unicode(T.escape_unicode(F.col("text")))).first()[0] == text
    assert with_attachment_name(row).first().file_name == "b.xlsx"
