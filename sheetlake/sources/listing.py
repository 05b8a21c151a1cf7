"""Listing pages: find file links, resolve them to source URLs, track new ones.

A listing page publishes register files as `<a href>` links inside one
container element. Parsing HTML is the only Python step (a `mapInArrow` over
page snapshots with the standard `html.parser`); choosing snapshots, matching
the href pattern, numbering links and comparing snapshots are Spark
expressions, aggregates and joins.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.session import limit_batches, small_side
from sheetlake.sources.batches import single_rows

ANCHOR_SCHEMA = (
    "table_name string, page_url string, page_id bigint, fetched_at timestamp, "
    "anchor_no int, href string, found boolean"
)

# Groups of elements as HTML5 tree building names them.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPE = frozenset("applet caption html marquee object table td template th".split())
CLOSES_P = HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li listing main menu nav ol p plaintext pre search section summary table "
    "ul xmp".split()
)
SPECIAL = SCOPE | CLOSES_P | VOID | frozenset(
    "body button colgroup frameset head iframe noembed noframes noscript script select style tbody "
    "textarea tfoot thead title tr".split()
)
LIST_LIMITS = SPECIAL - {"address", "div", "p"}
# Table parts and the elements they are placed in directly.
TABLE_PARTS = {
    "caption": {"table"}, "colgroup": {"table"}, "tbody": {"table"}, "thead": {"table"}, "tfoot": {"table"},
    "tr": {"tbody", "thead", "tfoot", "table"},
    "td": {"tr", "tbody", "thead", "tfoot", "table"}, "th": {"tr", "tbody", "thead", "tfoot", "table"},
}


class ContainerAnchors(HTMLParser):
    """Hrefs of the `a` elements inside the first element with a given tag and id.

    Keeps the stack of open elements and closes them as HTML5 tree building
    does: by end tags within their scope, and by start tags that imply an end.
    A container that is never closed runs to the end of the document. Of
    repeated attributes the first counts.
    """

    # Elements whose content is text, whatever tags it seems to have.
    CDATA_CONTENT_ELEMENTS = ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")

    def __init__(self, tag: str, element_id: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag.lower()
        self.element_id = element_id
        self.stack: list[tuple[str, bool]] = []  # name, whether it is the container
        self.found = False
        self.done = False
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag in TABLE_PARTS and self._nearest({"table"}, {"template"}) is None:
            return  # outside a table these tags make no element
        self._close_before(tag)
        if self.done:
            return
        is_container = not self.found and tag == self.tag and dict(reversed(attrs)).get("id") == self.element_id
        if is_container:
            self.found = True
            self.done = tag in VOID
        elif self.found and tag == "a":
            href = dict(reversed(attrs)).get("href")
            if href is not None:
                self.hrefs.append(href)
        if tag not in VOID:
            self.stack.append((tag, is_container))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # Only in drawings and formulas does the slash close an element.
        if self.stack and self.stack[-1][0] == tag and self._nearest({"svg", "math"}, set()) is not None:
            self._close(len(self.stack) - 1)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            return  # what follows still belongs to the body
        names, limits = {tag}, SPECIAL
        if tag in TABLE_PARTS or tag == "table":
            limits = {"table", "template"}
        elif tag in HEADINGS:
            names, limits = HEADINGS, SCOPE
        elif tag == "p":
            limits = SCOPE | {"button"}
        elif tag == "li":
            limits = SCOPE | {"ol", "ul"}
        elif tag in SPECIAL or tag in FORMATTING:
            limits = SCOPE
        at = self._nearest(names, limits)
        if at is None:
            return
        if tag in FORMATTING and any(name in SPECIAL for name, _ in self.stack[at + 1:]):
            self.done = self.done or self.stack[at][1]
            del self.stack[at]  # the blocks opened in it stay open
        else:
            self._close(at)

    def _close_before(self, tag: str):
        """Close what a start tag ends."""
        if tag in TABLE_PARTS:
            self._close(self._nearest(TABLE_PARTS[tag], set()) + 1)
        elif tag == "li":
            self._close(self._nearest({"li"}, LIST_LIMITS))
        elif tag in ("dd", "dt"):
            self._close(self._nearest({"dd", "dt"}, LIST_LIMITS))
        elif tag == "button":
            self._close(self._nearest({"button"}, SCOPE))
        elif tag == "a":
            self.handle_endtag("a")
        if tag in CLOSES_P:
            self._close(self._nearest({"p"}, SCOPE | {"button"}))
        open_name = self.stack[-1][0] if self.stack else None
        if (tag in HEADINGS and open_name in HEADINGS) or (tag in ("option", "optgroup") and open_name == "option"):
            self._close(len(self.stack) - 1)

    def _nearest(self, names, limits) -> int | None:
        """Place of the innermost open element of `names`, unless one of `limits` is further in."""
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] in names:
                return at
            if self.stack[at][0] in limits:
                return None
        return None

    def _close(self, at: int | None):
        if at is not None:
            self.done = self.done or any(is_container for _, is_container in self.stack[at:])
            del self.stack[at:]


def container_hrefs(html: str, tag: str, element_id: str) -> tuple[bool, list[str]]:
    """(container found, hrefs of its descendant anchors in document order)."""
    parser = ContainerAnchors(tag, element_id)
    parser.feed(html or "")
    parser.close()
    return parser.found, parser.hrefs


_ANCHOR_ARROW = pa.schema([
    ("table_name", pa.string()), ("page_url", pa.string()), ("page_id", pa.int64()),
    ("fetched_at", pa.timestamp("us", tz="UTC")), ("anchor_no", pa.int32()),
    ("href", pa.string()), ("found", pa.bool_()),
])


# An output batch ends with the page that fills it to this many anchors.
FLUSH_ANCHORS = 4096


def _anchor_batches(batches):
    out = {name: [] for name in _ANCHOR_ARROW.names}
    for page in single_rows(batches):
        found, hrefs = container_hrefs(page["html"], page["container_tag"] or "", page["container_id"] or "")
        rows = [(i, h, True) for i, h in enumerate(hrefs)] or [(None, None, found)]
        for row in rows:
            for name, value in zip(out, (page["table_name"], page["url"], page["page_id"], page["fetched_at"], *row)):
                out[name].append(value)
        if len(out["href"]) >= FLUSH_ANCHORS:
            yield pa.RecordBatch.from_pydict(out, schema=_ANCHOR_ARROW)
            out = {name: [] for name in _ANCHOR_ARROW.names}
    if out["href"]:
        yield pa.RecordBatch.from_pydict(out, schema=_ANCHOR_ARROW)


def listing_specs(specs: DataFrame) -> DataFrame:
    """Specs whose sources are found on listing pages."""
    return specs.where(F.col("href_pattern").isNotNull()).select(
        "table_name", "href_pattern", "url_root",
        F.col("listing_container.tag").alias("container_tag"),
        F.col("listing_container.id").alias("container_id"),
    )


def spec_pages(specs: DataFrame, pages: DataFrame) -> DataFrame:
    """Successful snapshots of every page whose url starts with a listing spec's url_root.

    Each page is matched by equality on its url's beginnings, of those lengths that
    the specs' roots have; the specs are broadcast after a size check, so the
    pages are never shuffled.
    """
    lspecs = listing_specs(specs)
    lengths = [r[0] for r in lspecs.select(F.length("url_root")).where("length(url_root) is not null").distinct().collect()]
    ok = pages.where(F.col("status") == 200).select("page_id", "url", "fetched_at", "html")
    starts = F.array(*[F.when(F.length("url") >= n, F.left("url", F.lit(n))) for n in sorted(lengths)]).cast("array<string>")
    return ok.withColumn("url_root", F.explode(starts)).join(small_side(lspecs), "url_root")


def page_anchors(snapshots: DataFrame) -> DataFrame:
    """Anchors of each snapshot's first container (ANCHOR_SCHEMA).

    A snapshot without the container gives one row with found false and
    href null; one with an empty container gives found true and href null.
    """
    limit_batches(snapshots.sparkSession)
    return snapshots.select(
        "table_name", "url", "page_id", "fetched_at", "html", "container_tag", "container_id"
    ).mapInArrow(_anchor_batches, ANCHOR_SCHEMA)


def latest_snapshots(specs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per listing spec and page url, the status-200 snapshot with the latest fetched_at.

    Ties go to the greatest page_id. Computed as a max over a struct, so the
    aggregation is partial (map-side) and needs no window.
    """
    snaps = spec_pages(specs, pages)
    latest = snaps.groupBy("table_name", "url").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("k")
    ).select("table_name", "url", F.col("k.page_id").alias("page_id"))
    return snaps.join(latest, ["table_name", "url", "page_id"])


def discover_links(specs: DataFrame, pages: DataFrame) -> DataFrame:
    """Matching anchors inside the first container of each page's latest snapshot.

    Columns: table_name, page_url, page_id, link_no, href, error. href must
    contain a match of the spec's href_pattern (case-sensitive); link_no
    numbers the matches from 0 in document order, repeats kept. A page without
    the container gives one row with error 'no_container'.
    """
    anchors = page_anchors(latest_snapshots(specs, pages))
    patterns = small_side(listing_specs(specs).select("table_name", "href_pattern"))
    anchors = anchors.join(patterns, "table_name")
    matched = anchors.where(F.col("href").isNotNull() & F.expr("href rlike href_pattern"))
    w = Window.partitionBy("table_name", "page_url").orderBy("anchor_no")
    links = matched.select(
        "table_name", "page_url", "page_id",
        (F.row_number().over(w) - 1).cast("int").alias("link_no"),
        "href", F.lit(None).cast("string").alias("error"),
    )
    missing = anchors.where(~F.col("found")).select(
        "table_name", "page_url", "page_id", F.lit(None).cast("int").alias("link_no"),
        F.lit(None).cast("string").alias("href"), F.lit("no_container").alias("error"),
    )
    return links.unionByName(missing)


def resolve_urls(specs: DataFrame, links: DataFrame) -> DataFrame:
    """Absolute source URLs (url_root + href) and source ids from the href pattern.

    Columns: table_name, page_url, link_no, url, source_id. source_id is the
    part of url from the first match of href_pattern to its end, or null.
    """
    roots = small_side(listing_specs(specs).select("table_name", "url_root", "href_pattern"))
    resolved = links.where(F.col("href").isNotNull()).join(roots, "table_name")
    url = F.concat(F.col("url_root"), F.col("href"))
    at = F.expr("regexp_instr(concat(url_root, href), href_pattern)")
    return resolved.select(
        "table_name", "page_url", "link_no", url.alias("url"),
        F.when(at > 0, F.expr("substring(concat(url_root, href), regexp_instr(concat(url_root, href), href_pattern))"))
        .alias("source_id"),
    )


def new_listing_links(specs: DataFrame, pages: DataFrame) -> DataFrame:
    """Links each snapshot added compared with the previous snapshot of its page.

    Snapshots (status 200, container found) are numbered per page url in
    fetched_at order, ties by page_id; a link is new when its href is absent
    from the snapshot numbered one less. The comparison is an anti-join on
    (url, number, href), so no window spans a page's whole history of links.
    """
    anchors = page_anchors(spec_pages(specs, pages))
    patterns = small_side(listing_specs(specs).select("table_name", "href_pattern"))
    anchors = anchors.join(patterns, "table_name")
    found = anchors.where(F.col("found")).select("page_url", "page_id", "fetched_at").distinct()
    w = Window.partitionBy("page_url").orderBy("fetched_at", "page_id")
    numbered = found.withColumn("snap_no", F.row_number().over(w))
    hrefs = anchors.where(F.col("href").isNotNull() & F.expr("href rlike href_pattern")).select(
        "page_url", "page_id", "href"
    ).distinct().join(numbered, ["page_url", "page_id"])
    previous = hrefs.select(
        "page_url", (F.col("snap_no") + 1).alias("snap_no"), "href"
    )
    return hrefs.join(previous, ["page_url", "snap_no", "href"], "left_anti").select(
        "page_url", "page_id", "fetched_at", "href"
    )
