"""The preparation plan: from table specs to positional, cleaned and cut rows.

`LoadPlan` builds, for one input folder, every stage of a load as a lazy
DataFrame:

    specs -> source_manifest -> current fetches -> names and classes
      -> files to decode (kept bodies not yet staged) -> archive members
      -> sheets -> decoded grid (written once) + staged sheet_rows
      -> table grid (select_sheets) -> row_range -> stack -> bind
      -> blank tokens -> cut at first blank key -> prepared rows

Partitioning: the selected grid rows are shuffled once, by (fetch_id, member_no, sheet_no,
block), a block being 2**16 consecutive row numbers of a sheet. That shuffle
removes repeated staged rows and also serves the numbering of rows within
blocks, whose window keys contain it, so no task holds more than one block of
a sheet however skewed the files and sheets are. Block offsets and the cuts
(first blank key per table or per sheet) are aggregates over the rows with
repeats, joined back after a size check, so no window spans a whole sheet or
table. Per-source and per-table side tables are broadcast only behind a row
bound.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.functions import text as T
from sheetlake.inputs import Inputs
from sheetlake.session import BROADCAST_MAX_ROWS, scratch_dir, small_side, stage
from sheetlake.sources.archives import expand_archives
from sheetlake.sources.fetches import attachment_names, latest_fetches, route_files
from sheetlake.sources.listing import discover_links, resolve_urls
from sheetlake.sources.manifest import listed_sources, source_manifest
from sheetlake.sources.workbooks import decode_units, list_sheets, plan_units

POS = ["source_no", "member_no", "sheet_no", "row_no"]
SHEET_KEY = ["table_name", "source_no", "fetch_id", "member_no", "sheet_no"]
GRID_KEY = ["fetch_id", "member_no", "sheet_no", "row_no"]
TABLE_ROW = ["table_name", "source_no", "member_no", "sheet_no", "row_no", "values"]

# Rows of a sheet are shuffled and numbered in blocks of 2**16 rows, so no task
# holds more than one block of a sheet, however many rows the sheet has.
BLOCK_ROWS_LOG2 = 16


def pos_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in POS])


def bounded_broadcast(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast `df` when its row count is proven to be at most `bound`."""
    return F.broadcast(df) if bound <= BROADCAST_MAX_ROWS else df


class LoadPlan:
    """Every stage of one load, over the tables of one input folder."""

    def __init__(self, spark: SparkSession, inputs: Inputs, work_dir: str | None = None,
                 tokens=T.DEFAULT_NULL_TOKENS, token_mode: str = "cell",
                 decode_bodies: bool = True, staged_rows: DataFrame | None = None,
                 block_rows_log2: int = BLOCK_ROWS_LOG2):
        """`decode_bodies=False` loads staged content only (kept bodies are ignored);
        `staged_rows` replaces the folder's sheet_rows (a stream's staged grid);
        a sheet's rows are handled in blocks of 2**`block_rows_log2` rows."""
        self.spark = spark
        self.inputs = inputs
        self.work_dir = work_dir or scratch_dir(spark, "load")
        self.tokens = tokens
        self.token_mode = token_mode
        self.decode_bodies = decode_bodies
        self._staged_override = staged_rows
        self.block_rows_log2 = block_rows_log2

    # -- specs and sources ---------------------------------------------------

    @cached_property
    def n_tables(self) -> int:
        return self.inputs.specs.count()

    @cached_property
    def specs(self) -> DataFrame:
        """Spec columns the row stages need, broadcast (one row per table)."""
        s = self.inputs.specs.select(
            "table_name", "spec_module", "structure", "index_col", "nvar_cols",
            (F.array_position("structure", F.col("index_col")) - 1).cast("int").alias("key_idx"),
            F.size("structure").alias("width"),
        )
        return bounded_broadcast(s, self.n_tables)

    @cached_property
    def resolved(self) -> DataFrame:
        """Links found on listing pages, resolved to URLs (written once: parsing HTML)."""
        i = self.inputs
        return stage(resolve_urls(i.specs, discover_links(i.specs, i.pages)), f"{self.work_dir}/links")

    @cached_property
    def manifest(self) -> DataFrame:
        """source_manifest over the staged links."""
        i = self.inputs
        return source_manifest(i.specs, i.pages, listed_sources(i.specs, i.pages, self.resolved))

    @cached_property
    def source_files(self) -> DataFrame:
        """Each manifest source with its current fetch, file name and class (written once)."""
        current = latest_fetches(self.manifest, self.inputs.fetches)
        routed = route_files(attachment_names(self.inputs.fetches))
        full = self.manifest.join(
            current.drop("url").withColumnRenamed("error", "fetch_error"),
            ["table_name", "source_no"], "left",
        ).join(routed, "fetch_id", "left")
        return stage(full, f"{self.work_dir}/source_files")

    @cached_property
    def n_sources(self) -> int:
        return self.source_files.count()

    @cached_property
    def loadable(self) -> DataFrame:
        """Sources whose current file is loaded: no option error, a fetch, not rejected."""
        ok = self.source_files.where(
            F.col("error").isNull() & F.col("fetch_id").isNotNull() & (F.col("class") != "rejected")
        ).select("table_name", "source_no", "fetch_id", "file_name", "extension", "class",
                 "sheet", "skip_row", "last_row")
        return bounded_broadcast(ok, self.n_sources)

    # -- files and the decoded grid -----------------------------------------

    @cached_property
    def staged_rows(self) -> DataFrame:
        if self._staged_override is not None:
            return self._staged_override
        return self.inputs.sheet_rows

    @cached_property
    def staged_ids(self) -> DataFrame:
        """fetch_id values present in sheet_rows (one row per staged file)."""
        return self.staged_rows.select("fetch_id").distinct()

    @cached_property
    def files_to_decode(self) -> DataFrame:
        """Distinct current files with a kept body that are not staged yet, with bytes."""
        wanted = self.loadable.select("fetch_id", "extension", "class").dropDuplicates(["fetch_id"])
        wanted = wanted.join(self.staged_ids, "fetch_id", "left_anti")
        if not self.decode_bodies:
            wanted = wanted.where(F.lit(False))
        bodies = self.inputs.fetches.where(F.col("body").isNotNull()).select("fetch_id", "body")
        return bodies.join(bounded_broadcast(wanted, self.n_sources), "fetch_id")

    @cached_property
    def needed_sheets(self) -> DataFrame:
        """Per file: all sheets, or the set of sheets its sources select."""
        return self.loadable.groupBy("fetch_id").agg(
            F.max(F.col("sheet").isNull()).alias("all_sheets"),
            F.collect_set("sheet").alias("sheets"),
        )

    @cached_property
    def decoded(self) -> DataFrame:
        """Grid and error rows of the files to decode, written once.

        files -> archive members -> sheets (only those some source selects)
        -> rows, one linear chain; each distinct sheet is decoded once even
        when several tables read it.
        """
        need = bounded_broadcast(self.needed_sheets, self.n_sources)
        units = plan_units(expand_archives(self.files_to_decode), need)
        return stage(decode_units(units), f"{self.work_dir}/decoded")

    @cached_property
    def decoded_rows(self) -> DataFrame:
        """Decoded grid rows of members that decoded fully."""
        raw = self.decoded
        failed = raw.where(F.col("error").isNotNull()).select("fetch_id", "member_no").distinct()
        rows = raw.where(F.col("error").isNull())
        return rows.join(small_side(failed), ["fetch_id", "member_no"], "left_anti")

    @cached_property
    def listed_sheets(self) -> DataFrame:
        """Every sheet of the files to decode, without bytes (for checks and listings)."""
        return list_sheets(expand_archives(self.files_to_decode))

    @cached_property
    def file_errors(self) -> DataFrame:
        """fetch_id, error for files whose archive or workbook cannot be read."""
        return self.decoded.where(F.col("error").isNotNull()).select("fetch_id", "error").distinct()

    @cached_property
    def grid_with_repeats(self) -> DataFrame:
        """Staged and decoded grid rows, repeated staged rows included (no shuffle).

        Repeats are exact copies, so minima, maxima and distinct counts over
        this frame equal those over each row once; aggregates use it to skip
        the grid's shuffle.
        """
        cols = ["fetch_id", "member_no", "member_name", "sheet_no", "sheet_name", "row_no", "cells"]
        rows = self.staged_rows.select(*cols).unionByName(self.decoded_rows.select(*cols))
        return rows.withColumn("block", self.row_block())

    def row_block(self) -> F.Column:
        """The block of a row within its sheet: row_no shifted right by the block size."""
        return F.shiftright(F.col("row_no"), self.block_rows_log2)

    # -- row stages ------------------------------------------------------------

    def table_grid_of(self, grid: DataFrame) -> DataFrame:
        """select_sheets over `grid`: each loadable source's rows, all sheets or the selected one."""
        if "block" not in grid.columns:
            grid = grid.withColumn("block", self.row_block())
        joined = grid.join(self.loadable, "fetch_id")
        kept = joined.where(F.col("sheet").isNull() | (F.col("sheet") == F.col("sheet_no")))
        return kept.select(
            "table_name", "source_no", "fetch_id", "member_no", "sheet_no", "block", "row_no", "cells",
            "member_name", "sheet_name", "skip_row", "last_row",
        )

    @staticmethod
    def ranged_of(table_grid: DataFrame) -> DataFrame:
        """row_range: rows from skip_row and, when last_row is set, before it."""
        return table_grid.where(
            (F.col("row_no") >= F.col("skip_row"))
            & (F.col("last_row").isNull() | (F.col("row_no") < F.col("last_row")))
        )

    def bound_of(self, ranged: DataFrame) -> DataFrame:
        """bind_columns: values[i] = cells[i] if present and not null, else ''."""
        r = ranged.join(self.specs.select("table_name", "width"), "table_name")
        values = F.transform(
            F.sequence(F.lit(0), F.col("width") - 1),
            lambda i: F.coalesce(F.get(F.col("cells"), i), F.lit("")),
        )
        values = F.when(F.col("width") > 0, values).otherwise(F.array().cast("array<string>"))
        return r.select("table_name", "source_no", "fetch_id", "member_no", "sheet_no", "row_no",
                        values.alias("values"))

    def clean_values(self, bound: DataFrame, mode: str, tokens=None) -> DataFrame:
        """Null tokens blanked as whole cells ('cell') or removed as substrings ('substring')."""
        tokens = tokens or self.tokens

        def clean(v):
            return T.blank_tokens(v, tokens) if mode == "cell" else T.remove_substrings(v, tokens)

        return bound.withColumn("values", F.transform("values", clean))

    @cached_property
    def table_grid(self) -> DataFrame:
        """select_sheets over the grid, each physical row once.

        Rows of superseded files and of sheets that no source selects are
        dropped before the shuffle, and so are those outside a source's row
        range where only `ranged` is read. The shuffle is by (fetch_id,
        member_no, sheet_no, block): the repeat removal and the numbering
        within blocks share it, and a sheet with many rows is spread over as
        many tasks as it has blocks. Repeated staged rows are exact copies (so
        they share a block), and removing them is a `distinct` over all
        columns, a hash aggregation with no buffer (dropping duplicates by key
        would carry the cell arrays in the aggregation buffer and sort instead).
        """
        rows = self.table_grid_of(self.grid_with_repeats)
        return rows.repartition("fetch_id", "member_no", "sheet_no", "block").distinct()

    @cached_property
    def ranged(self) -> DataFrame:
        return self.ranged_of(self.table_grid)

    @cached_property
    def stacked(self) -> DataFrame:
        """stack_sources: kept rows numbered 0.. per table in pos order.

        ordinal = rows of earlier blocks of the table (a running sum over
        per-block counts, blocks in position order) + the row's number within
        its block (a window over one block of one sheet, which needs no
        shuffle beyond the grid's and is bounded by the block size). Per-block
        counts are distinct row numbers over the rows with repeats, so they
        skip the grid shuffle; the offsets (one row per block) are broadcast
        after a size check.
        """
        block_key = [*SHEET_KEY, "block"]
        with_repeats = self.ranged_of(self.table_grid_of(self.grid_with_repeats))
        counts = with_repeats.groupBy(*block_key).agg(F.countDistinct("row_no").alias("n"))
        before = Window.partitionBy("table_name").orderBy("source_no", "member_no", "sheet_no", "block") \
            .rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(*block_key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
        offsets = stage(offsets, f"{self.work_dir}/block_offsets")
        in_block = Window.partitionBy(*block_key).orderBy("row_no")
        numbered = self.ranged.withColumn("in_block", F.row_number().over(in_block) - 1)
        return numbered.join(small_side(offsets), block_key).select(
            "table_name", (F.col("offset") + F.col("in_block")).cast("bigint").alias("ordinal"),
            "source_no", "member_no", "sheet_no", "row_no", "cells",
        )

    @cached_property
    def bound(self) -> DataFrame:
        return self.bound_of(self.ranged)

    def cleaned_with(self, mode: str, tokens=None) -> DataFrame:
        """bind_columns rows with null tokens blanked ('cell') or removed ('substring')."""
        return self.clean_values(self.bound, mode, tokens)

    @cached_property
    def cleaned(self) -> DataFrame:
        return self.cleaned_with(self.token_mode)

    def first_blank(self, mode: str | None = None, tokens=None) -> DataFrame:
        """table_name, cut: position of each table's first row whose key is ''.

        Computed over the rows with repeats (a minimum ignores copies), so it
        needs no grid shuffle; the result has one row per table.
        """
        mode = mode or self.token_mode
        rows = self.clean_values(
            self.bound_of(self.ranged_of(self.table_grid_of(self.grid_with_repeats))), mode, tokens
        )
        keyed = rows.join(self.specs.select("table_name", "key_idx"), "table_name")
        blank = keyed.where(F.get(F.col("values"), F.col("key_idx")) == "")
        return blank.groupBy("table_name").agg(F.min(pos_struct()).alias("cut"))

    def cut_table_scope(self, cleaned: DataFrame, mode: str | None = None, tokens=None) -> DataFrame:
        """Rows strictly before each table's first row (pos order) with key ''."""
        cuts = bounded_broadcast(self.first_blank(mode, tokens), self.n_tables)
        kept = cleaned.join(cuts, "table_name", "left").where(
            F.col("cut").isNull() | (pos_struct() < F.col("cut"))
        )
        return kept.select(*TABLE_ROW)

    def first_blank_per_sheet(self, mode: str | None = None, tokens=None) -> DataFrame:
        """SHEET_KEY, cut: row_no of each sheet's first row whose key is ''.

        An aggregate over the rows with repeats (partial minima per task, one
        row per sheet after the exchange), so a large sheet is never gathered
        into one task and the grid is not shuffled for it.
        """
        mode = mode or self.token_mode
        rows = self.clean_values(
            self.bound_of(self.ranged_of(self.table_grid_of(self.grid_with_repeats))), mode, tokens
        )
        keyed = rows.join(self.specs.select("table_name", "key_idx"), "table_name")
        blank = keyed.where(F.get(F.col("values"), F.col("key_idx")) == "")
        return blank.groupBy(*SHEET_KEY).agg(F.min("row_no").alias("cut"))

    def cut_sheet_scope(self, cleaned: DataFrame, mode: str | None = None, tokens=None) -> DataFrame:
        """Rows of each sheet strictly before that sheet's first row with key ''.

        The per-sheet cuts (one row per sheet with a blank key) are staged and
        broadcast after a size check; beyond it the join is shuffled, and AQE
        splits a sheet that carries a large share of the rows.
        """
        cuts = stage(self.first_blank_per_sheet(mode, tokens), f"{self.work_dir}/sheet_cuts_{uuid.uuid4().hex}")
        kept = cleaned.join(small_side(cuts), SHEET_KEY, "left").where(
            F.col("cut").isNull() | (F.col("row_no") < F.col("cut"))
        )
        return kept.select(*TABLE_ROW)

    @cached_property
    def cut(self) -> DataFrame:
        return self.cut_table_scope(self.cleaned)

    @cached_property
    def cut_per_sheet(self) -> DataFrame:
        return self.cut_sheet_scope(self.cleaned)

    @cached_property
    def sheet_origins(self) -> DataFrame:
        """Where the rows of each source's sheets come from: url, fetch, file, archive member and sheet name."""
        sheets = self.table_grid_of(self.grid_with_repeats).select(
            "table_name", "source_no", "member_no", "sheet_no", "member_name", "sheet_name").distinct()
        sources = self.source_files.select("table_name", "source_no", "url", "fetch_id", "file_name")
        return sheets.join(bounded_broadcast(sources, self.n_sources), ["table_name", "source_no"])

    # -- table status and the prepared rows -----------------------------------

    @cached_property
    def table_status(self) -> DataFrame:
        """table_name, failed, reason: why a table gives no rows.

        A table fails on a missing option entry, no sources, index_col outside
        its structure, or an unreadable archive or workbook among its files.
        """
        sf = self.source_files
        option = sf.where(F.col("error").isin("missing_option", "no_sources")).select(
            "table_name", F.col("error").alias("reason")
        )
        unreadable = self.loadable.join(self.file_errors, "fetch_id").select(
            "table_name", F.col("error").alias("reason")
        )
        key = self.specs.where(F.col("key_idx") < 0).select(
            "table_name", F.lit("index_col_not_in_structure").alias("reason")
        )
        reasons = option.unionByName(unreadable).unionByName(key)
        first = reasons.groupBy("table_name").agg(F.min("reason").alias("reason"))
        return self.specs.select("table_name").join(first, "table_name", "left").select(
            "table_name", F.col("reason").isNotNull().alias("failed"), "reason"
        )

    def without_failed_tables(self, rows: DataFrame) -> DataFrame:
        failed = self.table_status.where(F.col("failed")).select("table_name")
        return rows.join(bounded_broadcast(failed, self.n_tables), "table_name", "left_anti")

    @cached_property
    def prepared(self) -> DataFrame:
        """prepare_tables: the cut rows of every table that did not fail."""
        return self.without_failed_tables(self.cut)
