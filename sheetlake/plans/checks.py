"""Checks and reports around a load: spec validation, quarantine, staging lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.names import extension
from sheetlake.plans.prepare import SHEET_KEY, LoadPlan, bounded_broadcast, pos_struct
from sheetlake.session import small_side, stage
from sheetlake.sources.archives import expand_archives

OPTION_LISTS = ("sheet", "skip_row", "last_row")


def rejected_files(plan: LoadPlan) -> DataFrame:
    """Sources with a url that are not loaded, and the first reason why.

    Reasons, in order: 'no_success' (no successful fetch), 'empty_file' (a landed file
    without bytes), 'extension' (a rejected file name), 'unreadable_archive', 'unreadable_workbook'.
    """
    sf = plan.source_files.where(F.col("url").isNotNull())
    errors = plan.file_errors.groupBy("fetch_id").agg(
        F.max(F.when(F.col("error") == "unreadable_archive", 1)).alias("bad_archive"),
        F.max(F.when(F.col("error") == "unreadable_workbook", 1)).alias("bad_workbook"),
    )
    joined = sf.join(bounded_broadcast(errors, plan.n_sources), "fetch_id", "left")
    reason = (
        F.when(F.col("fetch_id").isNull(), F.lit("no_success"))
        .when(F.col("error") == "empty_file", F.lit("empty_file"))
        .when(F.col("class") == "rejected", F.lit("extension"))
        .when(F.col("bad_archive").isNotNull(), F.lit("unreadable_archive"))
        .when(F.col("bad_workbook").isNotNull(), F.lit("unreadable_workbook"))
    )
    return joined.select(
        "table_name", "source_no", "url", "fetch_id", "file_name", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def stage_sources(plan: LoadPlan, landed: DataFrame) -> DataFrame:
    """The workbooks each table will read, with the source's options.

    A workbook is member 0; an archive with a kept body, read from the
    `landed` files, gives its workbook members; an archive without one gives the members present in
    sheet_rows. Rejected files, unreadable archives and sources without a
    fetch give no row. kind is 'xlsx' or 'xls' from the member name's last
    extension, else the file name's.
    """
    sf = plan.source_files.where(F.col("fetch_id").isNotNull() & (F.col("class") != "rejected"))
    base = sf.select("table_name", "source_no", "fetch_id", "file_name", "extension", "class",
                     "sheet", "skip_row", "last_row")
    workbooks = base.where(F.col("class") == "workbook").select(
        "*", F.lit(0).alias("member_no"), F.lit(None).cast("string").alias("member_name")
    )
    staged = plan.staged_rows.select("fetch_id", "member_no", "member_name").dropDuplicates(
        ["fetch_id", "member_no"]
    )
    archives = base.where(F.col("class") == "archive")
    bodies = landed.select("table_name", "source_no", F.col("content").alias("body")).join(
        bounded_broadcast(archives, plan.n_sources), ["table_name", "source_no"]
    )
    kept = expand_archives(bodies).where(F.col("error").isNull()).select(
        "fetch_id", "member_no", "member_name").distinct()
    from_kept = archives.join(kept, "fetch_id")
    from_staged = archives.join(landed.select("fetch_id"), "fetch_id", "left_anti").join(staged, "fetch_id")
    rows = workbooks.unionByName(from_kept).unionByName(from_staged)
    chosen = F.coalesce(extension(F.col("member_name")), extension(F.col("file_name")))
    kind = F.when(chosen == ".xlsx", "xlsx").when(chosen == ".xls", "xls")
    return rows.select(
        "table_name", "source_no", F.col("member_no").cast("int"), "fetch_id", "file_name",
        "member_name", kind.alias("kind"), "sheet", "skip_row", "last_row",
    )


def width_mismatches(plan: LoadPlan) -> DataFrame:
    """Sheets whose widest kept row differs from the table's declared width."""
    widths = plan.ranged.groupBy("table_name", "source_no", "member_no", "sheet_no").agg(
        F.max(F.size("cells")).cast("int").alias("max_cells")
    )
    joined = widths.join(plan.specs.select("table_name", "width"), "table_name")
    return joined.where(F.col("max_cells") != F.col("width")).select(
        "table_name", "source_no", "member_no", "sheet_no", "max_cells",
        F.col("width").cast("int"),
        F.when(F.col("max_cells") > F.col("width"), "wide").otherwise("narrow").alias("kind"),
    )


def trim_report(plan: LoadPlan) -> DataFrame:
    """Per table: rows before the cut, after the table-scope and per-sheet cuts, and the cut row.

    Both cuts come from each sheet's first blank key, so the rows are read once
    to find the cuts and once to count.
    """
    by_sheet = stage(plan.first_blank_per_sheet(), f"{plan.work_dir}/trim_cuts")
    by_table = by_sheet.withColumnRenamed("cut", "row_no").groupBy("table_name").agg(F.min(pos_struct()).alias("cut"))
    rows = plan.cleaned.join(small_side(by_sheet.withColumnRenamed("cut", "sheet_cut")), SHEET_KEY, "left").join(
        bounded_broadcast(by_table, plan.n_tables), "table_name", "left"
    )
    return rows.groupBy("table_name").agg(
        F.count("*").alias("rows_before"),
        F.count_if(F.col("cut").isNull() | (pos_struct() < F.col("cut"))).alias("rows_after"),
        F.count_if(F.col("sheet_cut").isNull() | (F.col("row_no") < F.col("sheet_cut"))).alias("rows_after_per_sheet"),
        F.max("cut").alias("cut"),
    ).select(
        "table_name", "rows_before", "rows_after", "rows_after_per_sheet",
        F.col("cut.source_no").alias("cut_source_no"), F.col("cut.member_no").alias("cut_member_no"),
        F.col("cut.sheet_no").alias("cut_sheet_no"), F.col("cut.row_no").alias("cut_row_no"),
    )


def sheet_counts(plan: LoadPlan) -> DataFrame:
    """fetch_id, member_no, sheets: number of sheets of each current file's workbooks."""
    staged = plan.staged_rows.groupBy("fetch_id", "member_no").agg(
        F.countDistinct("sheet_no").alias("sheets")
    )
    listed = plan.listed_sheets.where(F.col("error").isNull()).groupBy("fetch_id", "member_no").agg(
        F.count("*").alias("sheets")
    )
    return staged.unionByName(listed.join(staged.select("fetch_id"), "fetch_id", "left_anti"))


def validate_specs(plan: LoadPlan) -> DataFrame:
    """Problems of each spec that would fail or silently change its load.

    problem and detail: 'missing_option' / 'surplus_option' (list name),
    'index_col_not_in_structure' (index_col), 'duplicate_column' (name),
    'no_sources' (''), 'sheet_out_of_range' (source_no).
    """
    specs = plan.inputs.specs
    listed_n = plan.source_files.where(F.col("error").isNull() | (F.col("error") != "no_sources")) \
        .where(F.col("source_no").isNotNull()).groupBy("table_name").agg(F.count("*").alias("links"))
    sized = specs.join(listed_n, "table_name", "left").select(
        "table_name", "structure", "index_col", "href_pattern", *OPTION_LISTS,
        F.when(F.col("href_pattern").isNotNull(), F.coalesce("links", F.lit(0)))
        .otherwise(F.size("urls")).alias("n"),
    )
    listing = F.col("href_pattern").isNotNull()
    problems = []
    for name in OPTION_LISTS:
        expected = F.when(listing, F.lit(1)).otherwise(F.col("n"))
        problems.append(sized.where(F.size(name) < expected).select(
            "table_name", F.lit("missing_option").alias("problem"), F.lit(name).alias("detail")))
        problems.append(sized.where(F.size(name) > expected).select(
            "table_name", F.lit("surplus_option").alias("problem"), F.lit(name).alias("detail")))
    problems.append(sized.where(~F.array_contains("structure", F.col("index_col"))).select(
        "table_name", F.lit("index_col_not_in_structure").alias("problem"),
        F.col("index_col").alias("detail")))
    dup = sized.select("table_name", F.explode("structure").alias("name")).groupBy(
        "table_name", "name").count().where(F.col("count") > 1)
    problems.append(dup.select("table_name", F.lit("duplicate_column").alias("problem"),
                               F.col("name").alias("detail")))
    problems.append(sized.where(F.col("n") == 0).select(
        "table_name", F.lit("no_sources").alias("problem"), F.lit("").alias("detail")))
    sources = plan.source_files.where(F.col("sheet").isNotNull() & F.col("fetch_id").isNotNull())
    out_of_range = sources.join(sheet_counts(plan), "fetch_id").where(
        F.col("sheet") >= F.col("sheets")
    ).select("table_name", F.lit("sheet_out_of_range").alias("problem"),
             F.col("source_no").cast("string").alias("detail"))
    problems.append(out_of_range)
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out.distinct()
