"""Jobs: each takes a SparkSession and the folder of input tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds the
plan it needs from `sheetlake.plans`, runs the writes that the job implies
(staged grids, landed files, targets) under the session's shared checkpoint
folder, and returns its result lazily where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions import text as T
from sheetlake.inputs import Inputs, read_table
from sheetlake.operators import analytics, audit, changes, clean, owners, typed
from sheetlake.plans import checks
from sheetlake.plans.events import plan_events
from sheetlake.plans.load import LoadResult, load_tables, stored_content, table_counts as _table_counts, with_copies
from sheetlake.plans.prepare import LoadPlan
from sheetlake.session import scratch_dir, stage
from sheetlake.sinks.journal import LoadJournal
from sheetlake.sinks.targets import ParquetTargets
from sheetlake.sources import fetches as fetch_ops
from sheetlake.sources import listing, manifest as manifest_ops, staging, workbooks
from sheetlake.sources.archives import expand_archives as _expand

ROW_OUT = ["table_name", "source_no", "member_no", "sheet_no", "row_no", "values"]


def plan_for(spark: SparkSession, folder: str, tables=None, **kwargs) -> LoadPlan:
    """The plan of all declared tables, or of those for which the condition `tables` holds."""
    inputs = Inputs(spark, folder)
    if tables is not None:
        inputs.specs = inputs.specs.where(tables)
    return LoadPlan(spark, inputs, **kwargs)


# -- specs, listing pages and sources -------------------------------------------

def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).manifest


def discover_links(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return listing.discover_links(i.specs, i.pages)


def resolve_urls(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return listing.resolve_urls(i.specs, listing.discover_links(i.specs, i.pages))


def new_listing_links(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return listing.new_listing_links(i.specs, i.pages)


def regenerate_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt specs, written as one record per table, then read back."""
    i = Inputs(spark, folder)
    return stage(manifest_ops.regenerate_specs(i.specs, i.pages), scratch_dir(spark, "specs"))


def national_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_ops.national_text_columns(Inputs(spark, folder).specs)


def validate_specs(spark: SparkSession, folder: str) -> DataFrame:
    return checks.validate_specs(plan_for(spark, folder))


# -- fetched files ----------------------------------------------------------------

def current_fetches(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return fetch_ops.current_fetches(p.manifest, p.inputs.fetches)


def failed_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_ops.failed_fetches(Inputs(spark, folder).fetches)


def source_changes(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_ops.source_changes(Inputs(spark, folder).fetches)


def attachment_names(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_ops.attachment_names(Inputs(spark, folder).fetches)


def attachment_names_strict(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_ops.attachment_names_strict(Inputs(spark, folder).fetches)


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_ops.route_files(fetch_ops.attachment_names(Inputs(spark, folder).fetches))


def dry_run_sources(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return fetch_ops.dry_run_sources(p.manifest, p.inputs.fetches)


def duplicate_file_names(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return fetch_ops.duplicate_file_names(p.manifest, p.inputs.fetches)


def _recorded(p: LoadPlan) -> LoadPlan:
    """The plan, once an ERROR event is on record for every source it skips and every table that fails."""
    LoadJournal(p.spark, f"{p.work_dir}/journal").keep_checks("prepare", plan_events(p))
    return p


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    return checks.rejected_files(_recorded(plan_for(spark, folder)))


def stage_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every current file's kept body per table, then read the landed files back."""
    p = plan_for(spark, folder)
    current = fetch_ops.latest_fetches(p.manifest, p.inputs.fetches)
    landed = staging.land_files(current, p.inputs.fetches, scratch_dir(spark, "landing"))
    return staging.landed_summary(landed)


def stage_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Land the current files, then list the workbooks each table will read."""
    p = plan_for(spark, folder)
    current = fetch_ops.latest_fetches(p.manifest, p.inputs.fetches)
    landed = staging.land_files(current, p.inputs.fetches, scratch_dir(spark, "landing"))
    return checks.stage_sources(_recorded(p), landed)


# -- archives and workbooks (every kept body) ----------------------------------

def _all_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every kept, non-rejected body, with bytes (lazy; one pass over bodies)."""
    return _expand(staging.routed_bodies(Inputs(spark, folder).fetches))


def expand_archives(spark: SparkSession, folder: str) -> DataFrame:
    return _all_members(spark, folder).drop("content", "packed")


def _all_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.list_sheets(_all_members(spark, folder).where(F.col("error").isNull()))


def list_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets of every available workbook; staged files list the sheets of sheet_rows."""
    rows = Inputs(spark, folder).sheet_rows
    staged = rows.select("fetch_id", "member_no", "sheet_no", "sheet_name").distinct().withColumn(
        "error", F.lit(None).cast("string")
    )
    listed = _all_sheets(spark, folder).select("fetch_id", "member_no", "sheet_no", "sheet_name", "error")
    listed = listed.join(rows.select("fetch_id").distinct(), "fetch_id", "left_anti")
    return staged.unionByName(listed)


def _decoded(spark: SparkSession, folder: str, fmt: str | None) -> DataFrame:
    units = workbooks.plan_units(_all_members(spark, folder).where(F.col("error").isNull()))
    if fmt is not None:
        units = units.where(F.col("format") == fmt)
    raw = stage(workbooks.decode_units(units), scratch_dir(spark, "grid"))
    return workbooks.without_failed(raw)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, None)


def read_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "xlsx").where(F.col("error").isNull()).drop("error")


def read_xls(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder, "xls").where(F.col("error").isNull()).drop("error")


def cells_to_text(spark: SparkSession, folder: str) -> DataFrame:
    units = workbooks.plan_units(_all_members(spark, folder).where(F.col("error").isNull()))
    return workbooks.typed_cells_of_units(units.where(F.col("format") == "xlsx"))


def resume_staging(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return staging.resume_staging(i.sheet_rows, i.fetches, scratch_dir(spark, "staging"))


# -- row stages --------------------------------------------------------------------

def select_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).table_grid.select(
        "table_name", "source_no", "fetch_id", "member_no", "sheet_no", "row_no", "cells"
    )


def row_range(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).ranged.select(
        "table_name", "source_no", "fetch_id", "member_no", "sheet_no", "row_no", "cells"
    )


def stack_sources(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).stacked


def bind_columns(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).bound.select(*ROW_OUT)


def width_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return checks.width_mismatches(plan_for(spark, folder))


def blank_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).cleaned_with("cell").select(*ROW_OUT)


def blank_null_substrings(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).cleaned_with("substring").select(*ROW_OUT)


def blank_pandas_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).cleaned_with("cell", T.PANDAS_NULL_TOKENS).select(*ROW_OUT)


def cut_at_first_blank(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).cut


def cut_per_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for(spark, folder).cut_per_sheet


def trim_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.trim_report(plan_for(spark, folder))


def prepare_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _recorded(plan_for(spark, folder)).prepared


def duplicate_index_keys(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return audit.duplicate_index_keys(p.prepared, p.inputs.specs, p.n_tables)


def cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return audit.cell_profile(p.prepared, p.inputs.specs, p.n_tables)


def approx_distinct_bins(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return audit.approx_distinct_bins(p.prepared, p.inputs.specs, p.n_tables)


# -- text --------------------------------------------------------------------------

def escape_unicode(spark: SparkSession, folder: str) -> DataFrame:
    return clean.escape_unicode(plan_for(spark, folder).prepared)


def escape_unicode_compat(spark: SparkSession, folder: str) -> DataFrame:
    return clean.escape_unicode_compat(plan_for(spark, folder).prepared)


def unescape_unicode(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return clean.unescape_national(clean.escape_unicode(p.prepared), p.inputs.specs, p.n_tables)


def escape_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return clean.escape_round_trip(plan_for(spark, folder).prepared)


def coerce_charset(spark: SparkSession, folder: str) -> DataFrame:
    return clean.coerce_charset(plan_for(spark, folder).prepared)


def unencodable_chars(spark: SparkSession, folder: str) -> DataFrame:
    return clean.unencodable_chars(plan_for(spark, folder).prepared)


def legacy_stored_text(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder, token_mode="substring")
    return clean.legacy_stored_text(p.prepared, p.inputs.specs, p.n_tables)


def legacy_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Values and rows that the original loader stores differently from a new load of the same files."""
    p = plan_for(spark, folder)
    legacy = p.without_failed_tables(p.cut_table_scope(p.cleaned_with("substring"), "substring"))
    return changes.stored_differences(
        clean.legacy_stored_text(legacy, p.inputs.specs, p.n_tables), clean.stored_as_null(p.prepared), p.inputs.specs, p.n_tables)


# -- domain reports ----------------------------------------------------------------

def typed_arrears(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return analytics.typed_arrears(p.prepared, p.inputs.specs, p.n_tables)


def arrears_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.arrears_by_region(typed_arrears(spark, folder))


def register_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return analytics.register_by_activity(p.prepared, p.inputs.specs, p.n_tables)


def taxpayer_list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return analytics.taxpayer_list_overlap(p.prepared, p.inputs.specs, p.n_tables)


def taxpayer_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return analytics.taxpayer_profile(p.prepared, p.inputs.specs, p.n_tables)


def affiliated_taxpayers(spark: SparkSession, folder: str) -> DataFrame:
    p = plan_for(spark, folder)
    return owners.affiliated_taxpayers(p.prepared, p.inputs.specs, p.n_tables)


def publish_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write every prepared table with real column types; returns the types with each column's counts."""
    p = plan_for(spark, folder)
    root = scratch_dir(spark, "typed")
    rows = stage(p.prepared.select("table_name", "values"), f"{root}/rows", ["table_name"])
    types = stage(typed.column_types(rows, p.inputs.specs, p.n_tables), f"{root}/types")
    typed.publish(rows, types, f"{root}/tables")
    return types


def moved_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose new values stood in another column before, checked before any target is touched."""
    p = plan_for(spark, folder)
    new = stage(p.prepared.select("table_name", "values"), scratch_dir(spark, "prepared"))
    return changes.moved_columns(p.inputs.target_rows, new, p.inputs.specs, p.n_tables)


# -- run log -------------------------------------------------------------------------

def load_history(spark: SparkSession, folder: str) -> DataFrame:
    return audit.load_history(Inputs(spark, folder).run_log, read_table(spark, folder, "row_counts"))


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.severity_counts(Inputs(spark, folder).run_log)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.run_summary(Inputs(spark, folder).run_log)


def table_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return audit.table_run_outcomes(Inputs(spark, folder).run_log)


# -- loads ---------------------------------------------------------------------------

def run_load(spark: SparkSession, folder: str, mode: str = "refresh",
             runs: int = 1, tables=None) -> tuple[LoadPlan, ParquetTargets, LoadResult]:
    """Load every table, or those of the condition `tables`, into fresh Parquet targets `runs` times."""
    p = plan_for(spark, folder, tables)
    root = scratch_dir(spark, "load")
    targets, journal = ParquetTargets(spark, f"{root}/targets"), LoadJournal(spark, f"{root}/journal")
    results = [load_tables(p, targets, mode=mode, journal=journal) for _ in range(runs)]
    return p, targets, results[-1]


def _stored(spark: SparkSession, folder: str, mode: str = "refresh", runs: int = 1, tables=None) -> DataFrame:
    """The rows that a load of fresh targets leaves, with their positions."""
    p, targets, result = run_load(spark, folder, mode, runs, tables)
    content = stored_content(p.inputs.specs, targets, result.journal)
    return with_copies(content) if mode == "append" else content


def load_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder)


def load_register(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, tables=F.col("table_name") == "RG_COMPANIES")


def load_tax_lists(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, tables=F.col("spec_module") == "tax_lists")


def load_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, tables=F.col("spec_module") == "classifiers")


def append_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, folder, "append", runs=2)


def _zero(column: str):
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint")


def append_table(spark: SparkSession, folder: str, table_name: str = "TX_WRONG_ADDRESS") -> DataFrame:
    return _stored(spark, folder, "append", 2, F.col("table_name") == table_name)


def refresh_table(spark: SparkSession, folder: str, table_name: str = "TX_WRONG_ADDRESS") -> DataFrame:
    return _stored(spark, folder, "refresh", 2, F.col("table_name") == table_name)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    return run_load(spark, folder)[2].reconcile


def check_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    p, targets, _ = run_load(spark, folder)
    return _table_counts(p.inputs.specs, targets)


def table_counts(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    p, targets, _ = run_load(spark, folder)
    return _table_counts(p.inputs.specs, targets, table_name)


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    return run_load(spark, folder)[2].events


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per declared table: sources, rejects, workbooks, sheets, rows, stored, status."""
    p, _, result = run_load(spark, folder)
    sf = p.source_files
    sources = sf.where(F.col("url").isNotNull()).groupBy("table_name").agg(F.count("*").alias("sources"))
    rejected = checks.rejected_files(p).groupBy("table_name").agg(F.count("*").alias("rejected"))
    current = fetch_ops.latest_fetches(p.manifest, p.inputs.fetches)
    landed = staging.land_files(current, p.inputs.fetches, scratch_dir(spark, "landing"))
    books = checks.stage_sources(p, landed).groupBy("table_name").agg(F.count("*").alias("workbooks"))
    sheets = p.table_grid.select("table_name", "source_no", "member_no", "sheet_no").distinct() \
        .groupBy("table_name").agg(F.count("*").alias("sheets"))
    before = p.cleaned.groupBy("table_name").agg(F.count("*").alias("rows_before_cut"))
    prepared = p.prepared.groupBy("table_name").agg(F.count("*").alias("prepared_rows"))
    base = p.table_status.select("table_name", "failed")
    for part in (sources, rejected, books, sheets, before, prepared):
        base = base.join(part, "table_name", "left")
    out = base.join(result.reconcile.select("table_name", "stored", "status"), "table_name", "left")
    zero = _zero
    return out.select(
        "table_name", zero("sources").alias("sources"), zero("rejected").alias("rejected"),
        zero("workbooks").alias("workbooks"), zero("sheets").alias("sheets"),
        F.when(~F.col("failed"), zero("rows_before_cut")).alias("rows_before_cut"),
        F.when(~F.col("failed"), zero("prepared_rows")).alias("prepared"),
        "stored", "status",
    )


# -- streams -------------------------------------------------------------------------

def stream_run_severity(spark: SparkSession, folder: str) -> DataFrame:
    from sheetlake.streaming import exact_file_glob, run_severity

    work = scratch_dir(spark, "stream-severity")
    return run_severity.run_severity(spark, exact_file_glob(folder, "run_log"), f"{work}/out",
                                     f"{work}/checkpoint")


def stream_new_files(spark: SparkSession, folder: str) -> DataFrame:
    from sheetlake.streaming import exact_file_glob, new_files

    work = scratch_dir(spark, "stream-files")
    grid, _ = new_files.new_files(spark, exact_file_glob(folder, "fetched_files"), f"{work}/out",
                                  f"{work}/checkpoint")
    return grid


def stream_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    from sheetlake.streaming import exact_file_glob, staged_rows

    work = scratch_dir(spark, "stream-rows")
    return staged_rows.staged_rows(spark, Inputs(spark, folder), exact_file_glob(folder, "sheet_rows"),
                                   f"{work}/out", f"{work}/checkpoint")


# -- week over week ------------------------------------------------------------------

def comparable_tables(plan: LoadPlan) -> DataFrame:
    """Tables whose every loaded source still has content (a kept body or staged rows)."""
    kept = plan.inputs.fetches.where(F.col("body").isNotNull()).select("fetch_id")
    content = plan.staged_ids.unionByName(kept).distinct().withColumn("ok", F.lit(True))
    sources = plan.loadable.join(content, "fetch_id", "left").select("table_name", F.coalesce("ok", F.lit(False)).alias("ok"))
    ok = sources.groupBy("table_name").agg(F.min(F.col("ok").cast("int")).alias("ok"))
    failed = plan.table_status.where(F.col("failed")).select("table_name")
    return ok.where(F.col("ok") == 1).select("table_name").join(failed, "table_name", "left_anti")


def weekly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys added, removed or changed per table between the previous and the latest weekly run.

    The earlier rows are those of `target_rows`; tables without rows there are
    rebuilt from the inputs as they stood after the previous run (its fetches,
    its listing snapshots), as far as their files still have content. A table
    that fails or is left empty in the latest run keeps its target, so it shows
    no change. A row that was stored twice counts twice.
    """
    from sheetlake.inputs import AsOfRun

    base = Inputs(spark, folder)
    runs = base.fetches.groupBy("run_id").agg(F.max("fetched_at").alias("cutoff")) \
        .orderBy(F.col("run_id").desc()).limit(2).collect()
    if len(runs) < 2:
        return spark.createDataFrame([], "table_name string, key_value string, change string, "
                                         "rows_before bigint, rows_after bigint")
    latest, previous = runs
    now = LoadPlan(spark, AsOfRun(base, latest.run_id, latest.cutoff))
    stored = base.target_rows.select("table_name", F.transform("values", lambda v: F.coalesce(v, F.lit(""))).alias("values"))
    covered = stored.select("table_name").distinct()
    earlier = AsOfRun(base, previous.run_id, previous.cutoff)
    earlier.specs = base.specs.join(covered, "table_name", "left_anti")
    before = LoadPlan(spark, earlier)
    both = comparable_tables(now).join(comparable_tables(before).unionByName(covered), "table_name")
    written = now.prepared.select("table_name").distinct()
    tables = F.broadcast(both.join(written, "table_name"))
    rows_before = before.prepared.select("table_name", "values").unionByName(stored)
    found = changes.row_changes(rows_before.join(tables, "table_name"), now.prepared.join(tables, "table_name"),
                                base.specs, now.n_tables)
    return found.select(*changes.CHANGE_COLUMNS)
