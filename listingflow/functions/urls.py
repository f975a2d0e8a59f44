"""URL expressions: host extraction, domain tests and canonical forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow.functions.text import col_of

# scheme "://" authority; the authority runs to the first '/', '?' or '#'.
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def url_host(url) -> Column:
    """The lower-cased host of an absolute URL, or NULL when it has none.

    User info before '@' and a port after ':' are removed; tabs and line breaks
    inside the URL are ignored, as URL parsers do.
    """
    u = F.regexp_replace(col_of(url), r"[\t\r\n]", "")
    auth = F.regexp_extract(u, _AUTHORITY, 1)
    host = F.regexp_replace(auth, r"^.*@", "")
    host = F.lower(F.regexp_replace(host, r":.*\z", ""))
    return F.nullif(host, F.lit(""))


def domain_array(domains) -> Column:
    """Allowed domains as a lower-cased array column, from a column or a Python list."""
    if isinstance(domains, Column):
        return F.transform(domains, F.lower)
    return F.array(*[F.lit(d.lower()) for d in domains])


def host_allowed(host, domains) -> Column:
    """True when ``host`` equals an allowed domain or is a subdomain of one.

    NULL hosts give NULL (callers treat it as not allowed).
    """
    h = col_of(host)
    arr = domain_array(domains)
    return F.when(h.isNotNull(), F.exists(
        arr, lambda d: (h == d) | h.endswith(F.concat(F.lit("."), d))))


def absolute_url(href, base) -> Column:
    """Origin followed directly by the href: plain concatenation, no resolution."""
    b = base if isinstance(base, Column) else F.lit(base)
    return F.concat(b, col_of(href))


def canonical_link(link) -> Column:
    """The URL cut before the first '?', then without one trailing '/'; case kept."""
    cut = F.substring_index(col_of(link), "?", 1)
    return F.when(cut.endswith("/"), F.left(cut, F.length(cut) - 1)).otherwise(cut)

