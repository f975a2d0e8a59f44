"""Selection and record extraction from stored HTML pages.

Each page is repaired into XML and parsed once for all selectors (an Arrow UDF); selectors
beyond element names run as ``xpath`` expressions.  Everything after selection — stripping,
the price cut, label/value pairing and the label pivot — is built-in column
expressions, so extraction is a single narrow stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.markup import is_named_path, repair_html, select_strings
from listingflow.functions.text import cut_price, py_strip
from listingflow.functions.urls import absolute_url
from listingflow.schema import (
    ATTR_LABELS, ATTR_VALUES, ATTRIBUTE_FIELDS, FIELDS, LABEL_MAP, LINKS, NEXT, NEXT_MARKER, ORIGIN, PRICE, TITLE,
)

_XML = "_xml"
_FOUND = "_found"


def _empty() -> Column:
    return F.array().cast("array<string>")


def select_html(pages: DataFrame, first: Mapping[str, str] | None = None,
                every: Mapping[str, str] | None = None, html: str = "html",
                well_formed: bool = False) -> DataFrame:
    """Add one column per XPath selector.

    ``first`` selectors give the first match in document order or NULL; ``every``
    selectors give all matches in document order (``[]`` when none or the page is
    NULL).  Paths must end in ``text()`` or ``@attr``.  HTML is parsed leniently
    unless ``well_formed`` says it is already XML.
    """
    first, every = first or {}, every or {}
    paths = [*first.values(), *every.values()]
    if well_formed or not any(map(is_named_path, paths)):
        df = pages.withColumn(_XML, F.col(html) if well_formed else repair_html(F.col(html)))
        found = [F.xpath(F.col(_XML), F.lit(p)) for p in paths]
    else:
        df = pages.withColumn(_FOUND, select_strings(F.col(html), paths))
        found = [F.get(F.col(_FOUND), i) for i in range(len(paths))]
        found = [f if is_named_path(p) else F.xpath(F.get(f, 0), F.lit(p)) for f, p in zip(found, paths)]
    cols: dict[str, Column] = {name: F.get(f, 0) for name, f in zip(first, found)}
    cols |= {name: F.coalesce(f, _empty()) for name, f in zip(every, found[len(first):])}
    return df.withColumns(cols).drop(_XML, _FOUND)


def title_from(first_text) -> Column:
    """The stripped first text node, or ''."""
    return py_strip(F.coalesce(first_text, F.lit("")))


def pair_attributes(labels, values) -> Column:
    """Pair the i-th label with the i-th value, both stripped; surplus entries drop."""
    pairs = F.zip_with(labels, values, lambda l, v: F.struct(
        py_strip(l).alias("label"), py_strip(v).alias("value")))
    return F.filter(pairs, lambda p: p["label"].isNotNull() & p["value"].isNotNull())


def attribute_columns(attrs, label_map: Mapping[str, str] = LABEL_MAP,
                      fields=ATTRIBUTE_FIELDS) -> dict[str, Column]:
    """One column per record field: the value of the last pair whose label maps to it."""
    labels_of: dict[str, list[str]] = {f: [] for f in fields}
    for label, field in label_map.items():
        labels_of.setdefault(field, []).append(label)
    out = {}
    for field in fields:
        names = labels_of.get(field) or []
        if not names:
            out[field] = F.lit(None).cast("string")
            continue
        hits = F.filter(attrs, lambda p: p["label"].isin(*names))
        out[field] = F.try_element_at(hits, F.lit(-1))["value"]
    return out


@dataclass(frozen=True)
class DetailSelectors:
    """Where a site's detail pages hold title, price, attribute labels and values (XPath)."""

    title: str = TITLE
    price: str = PRICE
    labels: str = ATTR_LABELS
    values: str = ATTR_VALUES


SELECTORS = DetailSelectors()


@dataclass(frozen=True)
class Site:
    """What a crawl must know of a site: its origin, where its links are, and how records read.

    ``labels`` maps attribute labels to record fields; ``marker`` is what the link to a next
    page must hold.
    """

    origin: str = ORIGIN
    links: str = LINKS
    next_page: str = NEXT
    marker: str = NEXT_MARKER
    detail: DetailSelectors = SELECTORS
    labels: Mapping[str, str] = field(default_factory=lambda: LABEL_MAP)


SITE = Site()


def _detail_selectors(pages: DataFrame, site: DetailSelectors, first: Mapping[str, str] | None = None,
                      every: Mapping[str, str] | None = None) -> DataFrame:
    return select_html(
        pages,
        first={"_title": site.title, "_price": site.price, **(first or {})},
        every={"_labels": site.labels, "_values": site.values, **(every or {})},
    )


def read_as_any_kind(pages: DataFrame, site: Site = SITE) -> DataFrame:
    """Each page read both ways, in one parse: its links and its record.

    Adds ``next_url``, ``targets`` (URLs of its detail links in document order) and the thirteen
    record fields to the input's columns without ``html``.
    """
    sel = _detail_selectors(pages, site.detail, {"_next": site.next_page}, {"_hrefs": site.links})
    return listing_columns(sel, site.labels).withColumns({
        "next_url": F.when(F.col("_next").contains(site.marker), absolute_url(F.col("_next"), site.origin)),
        "targets": F.transform("_hrefs", lambda h: absolute_url(h, site.origin)),
    }).drop("html", "_title", "_price", "_labels", "_values", "_next", "_hrefs")


def extract_title(pages: DataFrame, site: DetailSelectors = SELECTORS) -> DataFrame:
    """(page_id, url, Title): the heading's first direct text node, stripped, or ''."""
    df = select_html(pages, first={"_title": site.title})
    return df.select("page_id", "url", title_from(F.col("_title")).alias("Title"))


def extract_price(pages: DataFrame, site: DetailSelectors = SELECTORS) -> DataFrame:
    """(page_id, url, Price): the raw price string cut as the spider cuts it."""
    df = select_html(pages, first={"_price": site.price})
    return df.select("page_id", "url", cut_price(F.col("_price")).alias("Price"))


def extract_attributes(pages: DataFrame, site: DetailSelectors = SELECTORS) -> DataFrame:
    """(page_id, url, attrs, misaligned): positional label/value pairs per page."""
    df = select_html(pages, every={"_labels": site.labels, "_values": site.values})
    return df.select(
        "page_id", "url",
        pair_attributes(F.col("_labels"), F.col("_values")).alias("attrs"),
        (F.size("_labels") != F.size("_values")).alias("misaligned"),
    )


def pivot_attributes(df: DataFrame, label_map: Mapping[str, str] = LABEL_MAP) -> DataFrame:
    """Spread known labels of ``attrs`` into the ten attribute columns; last repeat wins."""
    return df.withColumns(attribute_columns(F.col("attrs"), label_map))


def listing_columns(sel: DataFrame, label_map: Mapping[str, str] = LABEL_MAP) -> DataFrame:
    """From selected detail columns to the thirteen record fields (plus extras kept).

    The label/value pairs are computed once into a column that every attribute
    field then reads, instead of once per field.
    """
    paired = sel.withColumn("_attrs", pair_attributes(F.col("_labels"), F.col("_values")))
    cols = {"Title": title_from(F.col("_title")), "Price": cut_price(F.col("_price"))}
    cols.update(attribute_columns(F.col("_attrs"), label_map))
    cols["Link"] = F.col("url")
    return paired.withColumns(cols).drop("_attrs")


def extract_listings(pages: DataFrame, keep: tuple[str, ...] = ("page_id",),
                     site: DetailSelectors = SELECTORS,
                     label_map: Mapping[str, str] = LABEL_MAP) -> DataFrame:
    """Exactly one record per input page: the thirteen feed fields as strings.

    ``keep`` names input columns carried along (``page_id`` by default); ``site`` and
    ``label_map`` fit the extraction to another site's markup and labels.
    """
    sel = _detail_selectors(pages, site)
    return listing_columns(sel, label_map).select(*keep, *FIELDS)


def extract_page_facts(pages: DataFrame) -> DataFrame:
    """Every detail-page fact the quality reports need, from one parse per page.

    Keeps the input's non-HTML columns and adds the record fields, the label and
    value lists and the attribute pairs.
    """
    sel = _detail_selectors(pages, SELECTORS)
    out = listing_columns(sel).withColumns({
        "labels": F.col("_labels"),
        "n_labels": F.size("_labels"),
        "n_values": F.size("_values"),
        "misaligned": F.size("_labels") != F.size("_values"),
    })
    return out.drop("_title", "_price", "_labels", "_values", "html")


def strip_fields(df: DataFrame, exclude=("Title", "Price")) -> DataFrame:
    """Strip Python white space from every record field except ``exclude``; NULL stays NULL."""
    return df.withColumns({f: py_strip(f) for f in FIELDS if f in df.columns and f not in exclude})
