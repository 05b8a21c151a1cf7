"""Table specs to sources: the manifest, regenerated specs and column flags.

A spec lists its sources either as `urls` (position = source_no) or, for a
listing-driven spec, as the links found on listing pages. Options (`sheet`,
`skip_row`, `last_row`) are parallel lists matched by position; surplus
entries are ignored and missing ones make the source an error row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.functions.text import national_flags
from sheetlake.session import small_side
from sheetlake.sources.listing import discover_links, resolve_urls

MANIFEST_COLUMNS = ["table_name", "source_no", "url", "sheet", "skip_row", "last_row", "error"]

# Reference SQL (DuckDB, tables as views) for `national_text_columns`.
NATIONAL_TEXT_COLUMNS_SQL = """
WITH s AS (
  SELECT table_name, structure,
         CASE WHEN nvar_cols IS NOT NULL AND len(nvar_cols) > 0 THEN nvar_cols
              ELSE ['kaz', 'kz', 'name', 'address', 'activity', 'fio'] END AS keywords
  FROM load_specs
), cols AS (
  SELECT table_name, keywords, unnest(structure) AS column_name,
         unnest(range(len(structure))) AS col_no
  FROM s
)
SELECT table_name, col_no::INTEGER AS col_no, column_name,
       list_bool_or(list_transform(keywords, lambda k: contains(lower(column_name), k))) AS national
FROM cols
"""


def _options_at(i) -> list:
    """sheet, skip_row, last_row at position `i`, all null with an error if any is missing."""
    present = (F.size("sheet") > i) & (F.size("skip_row") > i) & (F.size("last_row") > i)
    return [
        F.when(present, F.get("sheet", i)).alias("sheet"),
        F.when(present, F.get("skip_row", i)).alias("skip_row"),
        F.when(present, F.get("last_row", i)).alias("last_row"),
        F.when(~present, F.lit("missing_option")).alias("error"),
    ]


def listed_sources(specs: DataFrame, pages: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Resolved links of listing-driven specs numbered 0.. per table.

    Numbering runs over pages in url order, then links in link order. It adds
    each page's link offset (a running sum over per-page counts, which are
    few) to link_no, so no window spans all links of a table. `resolved`
    (the output of `resolve_urls`) may be passed in when it is staged.
    """
    if resolved is None:
        resolved = resolve_urls(specs, discover_links(specs, pages))
    counts = resolved.groupBy("table_name", "page_url").agg(F.count("*").alias("n"))
    w = Window.partitionBy("table_name").orderBy("page_url").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "table_name", "page_url", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset")
    )
    return resolved.join(offsets, ["table_name", "page_url"]).select(
        "table_name", (F.col("offset") + F.col("link_no")).cast("int").alias("source_no"),
        "url", "page_url", "link_no", "source_id",
    )


def source_manifest(specs: DataFrame, pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """One row per table and source with the options at its list position.

    Columns: table_name, source_no, url, sheet, skip_row, last_row, error.
    error is 'missing_option' when an option list has no entry for the source
    (options are then null) and 'no_sources' for a spec with neither urls nor
    links (one row, all else null). `links` (the output of `listed_sources`)
    may be passed in when it is staged.
    """
    plain = specs.where(F.col("href_pattern").isNull())
    listed_specs = specs.where(F.col("href_pattern").isNotNull())
    from_urls = plain.select(
        "table_name", "sheet", "skip_row", "last_row", F.posexplode("urls").alias("i", "url")
    ).select(
        "table_name", F.col("i").cast("int").alias("source_no"), "url", *_options_at(F.col("i"))
    )
    options = small_side(listed_specs.select("table_name", *_options_at(0)))
    links = listed_sources(specs, pages) if links is None else links
    from_links = links.join(options, "table_name").select(*MANIFEST_COLUMNS)
    sourced = from_urls.select("table_name").unionByName(from_links.select("table_name")).distinct()
    empty = specs.select("table_name").join(sourced, "table_name", "left_anti").select(
        "table_name", F.lit(None).cast("int").alias("source_no"),
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("int").alias("sheet"),
        F.lit(None).cast("int").alias("skip_row"), F.lit(None).cast("int").alias("last_row"),
        F.lit("no_sources").alias("error"),
    )
    return from_urls.select(*MANIFEST_COLUMNS).unionByName(from_links).unionByName(empty)


def regenerate_specs(specs: DataFrame, pages: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Specs with listing-driven sources filled in from the latest listing pages.

    Columns: table_name, urls, sheet, skip_row, last_row. A listing-driven spec
    gets its resolved links in source order and its single option entries
    repeated once per url; others are kept as given.
    """
    plain = specs.where(F.col("href_pattern").isNull()).select(
        "table_name", "urls", "sheet", "skip_row", "last_row"
    )
    listed_specs = specs.where(F.col("href_pattern").isNotNull())
    links = listed_sources(specs, pages) if links is None else links
    gathered = links.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("source_no", "url"))).alias("links")
    )
    filled = listed_specs.join(gathered, "table_name", "left").select(
        "table_name",
        F.coalesce(F.transform("links", lambda s: s["url"]), F.array().cast("array<string>")).alias("urls"),
        "sheet", "skip_row", "last_row",
    )
    filled = filled.select(
        "table_name", "urls", *[_repeat_first(name) for name in ("sheet", "skip_row", "last_row")]
    )
    return plain.unionByName(filled)


def _repeat_first(name: str):
    """The list's single entry repeated once per url."""
    return F.transform("urls", lambda _: F.get(name, 0)).alias(name)


def national_text_columns(specs: DataFrame) -> DataFrame:
    """Per spec and structure position: is the column stored as national text?

    Columns: table_name, col_no, column_name, national.
    """
    flagged = specs.select(
        "table_name", "structure", national_flags(F.col("structure"), F.col("nvar_cols")).alias("flags")
    )
    return flagged.select(
        "table_name", F.posexplode(F.arrays_zip("structure", "flags")).alias("col_no", "z")
    ).select(
        "table_name", F.col("col_no").cast("int"), F.col("z.structure").alias("column_name"),
        F.col("z.flags").alias("national"),
    )
