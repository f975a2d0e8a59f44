"""Links between stored pages: detail links, pagination, domain filter and the crawl walk.

The crawl is re-expressed as a graph job over the page store.  Each index page
has at most one successor, so the pagination graph is functional and the walk
from the start URLs is computed by pointer doubling: round k follows jumps of
2**k pages, and the jump table doubles by one self-join per round, so a chain of
L pages takes about log2(L) rounds instead of L.  Every round is cut from its
lineage through the shared checkpoint folder.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.urls import absolute_url, host_allowed, url_host
from listingflow.operators.extract import SITE, Site, read_as_any_kind, select_html
from listingflow.operators.records import first_per_key
from listingflow.schema import FIELDS, LINKS, NEXT, NEXT_MARKER, ORIGIN
from listingflow.session import checkpoint


def ok_pages(pages: DataFrame) -> DataFrame:
    """Responses that can be parsed: status 200 with a body."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def index_input(pages: DataFrame) -> DataFrame:
    """Parsable responses handled as index pages."""
    return ok_pages(pages).filter(F.col("kind") == "index")


def detail_input(pages: DataFrame) -> DataFrame:
    """Parsable responses handled as detail pages."""
    return ok_pages(pages).filter(F.col("kind") == "detail")


def extract_links(pages: DataFrame, xpath: str = LINKS,
                  keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """One row per link matched on each page, in document order; ``pos`` from 0.

    Pages are parsed first and their (small) link rows deduplicated by page_id,
    so repeated copies in the store never move HTML through a shuffle.
    """
    sel = select_html(pages.select(*keep, "html"), every={"_hrefs": xpath})
    rows = sel.select(*keep, F.posexplode("_hrefs").alias("pos", "href"))
    return rows.dropDuplicates(["page_id", "pos"]) if "page_id" in keep else rows


def with_target(links: DataFrame, base=ORIGIN, href: str = "href") -> DataFrame:
    """Add ``target``: the origin concatenated with the href, unresolved."""
    return links.withColumn("target", absolute_url(F.col(href), base))


def filter_domains(df: DataFrame, domains, url: str = "target") -> DataFrame:
    """Keep rows whose URL host is an allowed domain or a subdomain of one."""
    return df.filter(F.coalesce(host_allowed(url_host(F.col(url)), domains), F.lit(False)))


def next_url_of(next_href: Column, base=ORIGIN, marker: str = NEXT_MARKER) -> Column:
    """The successor URL: kept only when the href contains ``marker`` (case-sensitive)."""
    return F.when(next_href.contains(marker), absolute_url(next_href, base))


def next_page(pages: DataFrame, base=ORIGIN, xpath: str = NEXT,
              marker: str = NEXT_MARKER) -> DataFrame:
    """(page_id, url, next_href, next_url) for every input page."""
    sel = select_html(pages.select("page_id", "url", "html"), first={"next_href": xpath})
    out = sel.select("page_id", "url", "next_href",
                     next_url_of(F.col("next_href"), base, marker).alias("next_url"))
    return out.dropDuplicates(["page_id"])


def first_copies(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` that are the lowest page_id of their URL.

    The choice is made on (url, page_id) alone; the page rows are then picked by a
    semi-join, so a job parses each URL's page once instead of every stored copy.
    """
    firsts = pages.groupBy("url").agg(F.min("page_id").alias("page_id")).select("page_id")
    return pages.join(firsts, "page_id", "left_semi")


def current_copies(pages: DataFrame) -> DataFrame:
    """(url, page_id, kind): per URL the parsable row with the lowest page_id."""
    ok = ok_pages(pages).select("url", "page_id", "kind")
    return first_per_key(ok, "url", "page_id")


def page_facts(pages: DataFrame, base=ORIGIN, domains=None, next_path: str = NEXT,
               links_path: str = LINKS, marker: str = NEXT_MARKER) -> DataFrame:
    """Per URL its current copy, with the successor and detail targets if that is an index page.

    Columns: url, page_id, next_href, next_url, targets (allowed link targets in
    document order).  A copy counts as an index page unless its kind says 'detail'.  One
    scan serves all URLs; only index pages are parsed, and only small rows are shuffled.
    """
    index = ~F.col("kind").eqNullSafe("detail")
    src = ok_pages(pages).select("url", "page_id", F.when(index, F.col("html")).alias("html"))
    sel = select_html(src, first={"next_href": next_path}, every={"_hrefs": links_path})
    targets = F.transform("_hrefs", lambda h: absolute_url(h, base))
    if domains is not None:
        targets = F.filter(targets, lambda t: F.coalesce(
            host_allowed(url_host(t), domains), F.lit(False)))
    facts = sel.select("url", "page_id", "next_href",
                       next_url_of(F.col("next_href"), base, marker).alias("next_url"),
                       targets.alias("targets"))
    return first_per_key(facts, "url", "page_id")


def _stable(df: DataFrame) -> DataFrame:
    return checkpoint(df)


def _pack(reached: DataFrame, jump: DataFrame) -> DataFrame:
    """One table of reached nodes (tag R) and jumps (tag J), written once per round."""
    r = reached.select(F.lit("R").alias("tag"), "start", F.col("url").alias("a"),
                       F.lit(None).cast("string").alias("b"), F.col("pos").alias("n"))
    j = jump.select(F.lit("J").alias("tag"), F.lit(None).cast("string").alias("start"),
                    F.col("src").alias("a"), F.col("dst").alias("b"), F.col("len").alias("n"))
    return r.unionByName(j)


def _reached(table: DataFrame) -> DataFrame:
    return table.filter(F.col("tag") == "R").select(
        "start", F.col("a").alias("url"), F.col("n").alias("pos"))


def _jumps(table: DataFrame) -> DataFrame:
    return table.filter(F.col("tag") == "J").select(
        F.col("a").alias("src"), F.col("b").alias("dst"), F.col("n").alias("len"))


def chain_walk(succ: DataFrame, starts: DataFrame, per_start: bool) -> DataFrame:
    """Shortest distance along a functional graph from a set of start nodes.

    ``succ`` has (src, dst): at most one row per src.  ``starts`` has (start).
    With ``per_start`` the result is (start, url, pos) for every node on each
    start's chain; otherwise (url, pos) with the distance from the nearest start.
    """
    origin = F.col("start") if per_start else F.lit(None).cast("string")
    reached = starts.select(origin.alias("start"), F.col("start").alias("url"),
                            F.lit(0).alias("pos")).dropDuplicates(["start", "url"])
    out = spread(succ.select("src", "dst", F.lit(1).alias("len")), reached, operator.add)
    return out if per_start else out.drop("start")


def spread(jump: DataFrame, reached: DataFrame, extend: Callable[[Column, Column], Column]) -> DataFrame:
    """Carry values along a functional graph; every node keeps the lowest that reaches it.

    ``jump`` has (src, dst, len), at most one row per src; ``reached`` has (start, url, pos),
    one row per start and url.  A value ``pos`` that goes over an edge becomes
    ``extend(pos, len)``, which must be associative, such as a sum or a maximum.

    Round k extends every reached node by a jump of exactly 2**k steps, then the
    jump table is squared.  When a round adds no node and lowers no value,
    every node on every chain has been found (any distance d = q*2**k + r with
    r < 2**k is reached by jumps from a node already found).  Reached nodes and
    jumps are written together, one table per round.
    """
    table = _stable(_pack(reached, jump))

    def stats(t: DataFrame):
        return tuple(t.filter(F.col("tag") == "R").agg(
            F.count(F.lit(1)), F.sum(F.col("n").cast("decimal(38,0)"))).first())

    before = stats(table)
    while True:
        reached, jump = _reached(table), _jumps(table)
        step = (reached.join(jump, reached["url"] == jump["src"])
                .select("start", F.col("dst").alias("url"),
                        extend(F.col("pos"), F.col("len")).alias("pos")))
        reached = (reached.unionByName(step).groupBy("start", "url")
                   .agg(F.min("pos").alias("pos")))
        a, b = jump.alias("a"), jump.alias("b")
        jump = a.join(b, F.col("a.dst") == F.col("b.src")).select(
            F.col("a.src").alias("src"), F.col("b.dst").alias("dst"),
            extend(F.col("a.len"), F.col("b.len")).alias("len"))
        table = _stable(_pack(reached, jump))
        after = stats(table)
        if after == before:
            return _reached(table)
        before = after


def pagination_graph(pages: DataFrame, base=ORIGIN, domains=None, **site):
    """(facts, succ, stored): page facts, successor edges between stored pages, stored URLs.

    The facts are written once; everything that follows reads that small table.
    """
    facts = _stable(page_facts(pages, base, domains, **site))
    stored = facts.select("url")
    succ = (facts.filter(F.col("next_url").isNotNull())
            .join(stored.withColumnRenamed("url", "next_url"), "next_url", "left_semi")
            .select(F.col("url").alias("src"), F.col("next_url").alias("dst")))
    return facts, succ, stored


def reachable_pages(pages: DataFrame, start_urls: DataFrame, domains,
                    base=ORIGIN, **site) -> DataFrame:
    """(url, kind, hop): stored pages a crawl from the start URLs would visit.

    Index pages are the pagination chains from every start URL with a stored
    copy; detail pages are the stored targets of their listing links.  ``hop``
    is the fewest links from a start; ``kind`` is 'index' if reached as one.  ``site`` may
    name other paths for pagination and listing links, as in ``page_facts``.
    """
    facts, succ, stored = pagination_graph(pages, base, domains, **site)
    starts = start_urls.select("start").distinct().join(
        stored.withColumnRenamed("url", "start"), "start", "left_semi")
    index = chain_walk(succ, starts, per_start=False)
    links = (index.join(facts, "url")
             .select(F.explode("targets").alias("url"), (F.col("pos") + 1).alias("pos"))
             .join(stored, "url", "left_semi"))
    both = (index.select("url", "pos", F.lit(1).alias("is_index"))
            .unionByName(links.select("url", "pos", F.lit(0).alias("is_index"))))
    out = both.groupBy("url").agg(F.min("pos").alias("hop"), F.max("is_index").alias("is_index"))
    return out.select(
        "url",
        F.when(F.col("is_index") == 1, F.lit("index")).otherwise(F.lit("detail")).alias("kind"),
        F.col("hop").cast("int").alias("hop"))


def records_by_run(pages: DataFrame, runs: DataFrame, site: Site = SITE) -> DataFrame:
    """(run_id, feed_uri, started_at, record fields): what each run's crawl of its own pages extracts.

    All runs are walked at once, over a graph whose nodes are pages of one run.  Of a URL that a
    run stored repeatedly, the copy fetched first counts.  Links are followed to hosts that the
    run allows and to pages it stored; a page reached as an index page gives no record.
    """
    ok = ok_pages(pages)
    first = first_per_key(ok.select("run_id", "url", "fetched_at", "page_id"), ["run_id", "url"], ["fetched_at", "page_id"])
    copies = ok.join(first.select("page_id"), "page_id", "left_semi").select("page_id", "run_id", "url", "html")
    # Repeated rows of the page store are dropped once they are small.
    read = read_as_any_kind(copies, site).dropDuplicates(["page_id"])
    allowed = runs.select("run_id", "allowed_domains", "feed_uri", "started_at")

    def node(url: str) -> Column:
        return F.concat(F.col("run_id").cast("string"), F.lit(" "), F.col(url))

    def followed(url: Column) -> Column:
        return F.coalesce(host_allowed(url_host(url), F.col("allowed_domains")), F.lit(False))

    facts = checkpoint(read.join(allowed, "run_id").withColumns({
        "node": node("url"), "next_url": F.when(followed(F.col("next_url")), F.col("next_url")),
        "targets": F.filter("targets", followed)}).drop("allowed_domains"))
    stored = facts.select("node")
    succ = facts.filter("next_url is not null").select(F.col("node").alias("src"), node("next_url").alias("dst")).join(
        stored.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst")
    starts = runs.select(node("start_url").alias("start")).join(stored.withColumnRenamed("node", "start"), "start", "left_semi")
    index = checkpoint(chain_walk(succ, starts, per_start=False).select(F.col("url").alias("node")))
    linked = facts.join(index, "node", "left_semi").select("run_id", F.explode("targets").alias("target")).select(
        node("target").alias("node")).distinct().join(index, "node", "left_anti")
    return facts.join(linked, "node", "left_semi").select("run_id", "feed_uri", "started_at", *FIELDS)


def pagination_chains(pages: DataFrame, start_urls: DataFrame, base=ORIGIN) -> DataFrame:
    """(start_url, url, position, end_reason) for each start URL's pagination chain."""
    facts, succ, stored = pagination_graph(pages, base)
    starts = start_urls.select("start").distinct().join(
        stored.withColumnRenamed("url", "start"), "start", "left_semi")
    chain = chain_walk(succ, starts, per_start=True)
    last = first_per_key(chain.select("start", "url", (-F.col("pos")).alias("neg")),
                         "start", "neg").select("start", F.col("url").alias("last_url"))
    ends = (last.join(facts.select(F.col("url").alias("last_url"), "next_url"), "last_url", "left")
            .join(stored.select(F.col("url").alias("next_url"), F.lit(True).alias("next_stored")),
                  "next_url", "left"))
    in_chain = chain.select("start", F.col("url").alias("next_url"), F.lit(True).alias("looped"))
    ends = ends.join(in_chain, ["start", "next_url"], "left")
    reason = (F.when(F.col("next_url").isNull(), F.lit("end"))
              .when(F.col("next_stored").isNull(), F.lit("missing"))
              .when(F.col("looped"), F.lit("loop")))
    ends = ends.select("start", F.col("last_url").alias("url"), reason.alias("end_reason"))
    return (chain.join(ends, ["start", "url"], "left")
            .select(F.col("start").alias("start_url"), "url",
                    F.col("pos").cast("int").alias("position"), "end_reason"))
