"""Lenient HTML -> well-formed XML, and what XPath selectors find in it.

Stored pages are real-world HTML: unclosed ``<p>``/``<li>``/``<meta>``, named
entities such as ``&nbsp;``, ``</p>`` inside script strings, missing end tags.
Spark's ``xpath`` functions need well-formed XML, so each page is rewritten once,
in an Arrow-batched UDF, with a small set of browser tree-building rules (implied end
tags, void elements, stray end tags ignored).  Plainly written markup is cut into tokens
by one regular expression; a page with anything else goes through the standard library's
HTML tokenizer, which gives the same tokens.

Spark's ``xpath`` functions parse the whole page again for every selector.  So all selectors
that only name elements on the way to a text or an attribute are read in the UDF, from one
parse; Spark's functions read the others.

Text-node boundaries are preserved: every comment becomes an empty comment, so
``Kia<!-- x --> Rio`` still has two text nodes, and whitespace-only text is kept.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from html import unescape
from html.parser import HTMLParser
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content.
VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta "
    "param source track wbr".split()
)

# Elements of the HTML "special" category (tree-construction scope barriers).
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br "
    "button caption center col colgroup dd details dir div dl dt embed fieldset "
    "figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html iframe img input keygen li link listing main marquee menu meta "
    "nav noembed noframes noscript object ol p param plaintext pre script section "
    "select source style summary table tbody td template textarea tfoot th thead "
    "title tr track ul wbr xmp".split()
)

# Start tags that close an open <p> first.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt main "
    "menu nav ol p pre section summary table ul".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Boundaries of the default element scope; <button> also bounds the scope of <p>.
SCOPE = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE | {"button"}

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.\-]*\Z")
_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff\ud800-\udfff]")


_TEXT_SPECIAL = re.compile("[&<>\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff\ud800-\udfff]")
_ATTR_SPECIAL = re.compile("[&<\"\t\n\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff\ud800-\udfff]")

# Plainly written markup: a tag with double-quoted attributes, a comment or a document type.
_PLAIN = re.compile(
    r'''<(?:([a-zA-Z][a-zA-Z0-9]*)((?:[ \n\t]+[a-zA-Z_][a-zA-Z0-9_.\-]*="[^"]*")*)[ \n\t]*(/?)>'''
    r'''|/([a-zA-Z][a-zA-Z0-9]*)>|!--[^<>-]*(?:-[^<>-]+)*-->|![dD][oO][cC][tT][yY][pP][eE][^<>]*>)''')
_PLAIN_ATTR = re.compile(r'([a-zA-Z_][a-zA-Z0-9_.\-]*)="([^"]*)"')
# Attributes that XML writes in the same way.
_XML_ATTRS = re.compile('(?: [a-z_][a-z0-9_.\\-]*="[^\"&<\x00-\x1f\ufffe\uffff\ud800-\udfff]*")+')
# Elements whose content is text up to their end tag; only that of scripts and styles is read plainly.
_RAW_END = {"script": re.compile("</script>", re.I), "style": re.compile("</style>", re.I)}
_RAW_OTHER = frozenset("iframe noembed noframes noscript plaintext textarea xmp".split())
# Documents made into Python strings at a time; tags that a parser keeps, and their greatest length.
_DOCS = 128
_KNOWN = 1024
_SHORT = 256
_STRINGS = pa.list_(pa.list_(pa.string()))


def _text(s: str) -> str:
    if not _TEXT_SPECIAL.search(s):
        return s
    s = _ILLEGAL.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _attr(s: str) -> str:
    if not _ATTR_SPECIAL.search(s):
        return s
    s = _ILLEGAL.sub("", s)
    return (s.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;")
            .replace("\t", "&#9;").replace("\n", "&#10;"))


def _attrs(attrs) -> str:
    parts, names = [], set()
    for name, value in attrs:
        if not _NAME.match(name) or name == "xmlns" or name in names:
            continue
        names.add(name)
        parts.append(f' {name}="{_attr(value or "")}"')
    return "".join(parts)


def _plain_attrs(source: str) -> str:
    """The attributes of a plainly written tag as XML."""
    found = _PLAIN_ATTR.findall(source)
    if _XML_ATTRS.fullmatch(source) and len(names := {n for n, _ in found}) == len(found) and "xmlns" not in names:
        return source
    return _attrs((n.lower(), unescape(v)) for n, v in found)


class _Repair(HTMLParser):
    """Streams tokens into XML text while tracking the open-element stack."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.known: dict[str, tuple[str | None, str, str | None, str | None]] = {}

    def run(self, doc: str) -> str:
        self.reset()
        self.begin()
        # Browsers normalise line breaks before tokenising.
        self.feed(doc.replace("\r\n", "\n").replace("\r", "\n"))
        self.close()
        return self.end()

    def run_plain(self, doc: str) -> str | None:
        """``run`` for a document that is plainly written throughout; None for any other."""
        doc = doc.replace("\r\n", "\n").replace("\r", "\n")
        self.begin()
        out, stack, known, at = self.out, self.stack, self.known, 0
        while (start := doc.find("<", at)) >= 0:
            if start > at:
                text = doc[at:start]
                out.append(_text(unescape(text) if "&" in text else text))
            at = doc.find(">", start) + 1
            token = known.get(doc[start:at])
            if token is None:
                found = _PLAIN.match(doc, start)
                if found is None:
                    return None
                at = found.end()
                token = self.plain_token(found)
            tag, attrs, empty, end = token
            if end:
                if stack and stack[-1] == end:
                    stack.pop()
                    out.append(f"</{end}>")
                else:
                    self.handle_endtag(end)
            elif tag:
                self.open(tag, attrs)
                if tag in _RAW_END:
                    close = _RAW_END[tag].search(doc, at)
                    if empty or close is None or "<!--" in (raw := doc[at:close.start()]) or f"</{tag}" in raw.lower():
                        return None
                    out.append(_text(raw))
                    at = close.start()
                elif tag in _RAW_OTHER:
                    return None
            elif doc.startswith("<!--", start):
                out.append("<!---->")
        out.append(_text(unescape(doc[at:])))
        return self.end()

    # -- helpers -----------------------------------------------------------
    def begin(self) -> None:
        self.out: list[str] = []
        self.stack: list[str] = []
        self.root_attrs = ""
        self.seen_root = False
        self.seen: set[str] = set()

    def end(self) -> str:
        tail = "".join(f"</{t}>" for t in reversed(self.stack))
        return f"<html{self.root_attrs}>" + "".join(self.out) + tail + "</html>"

    def plain_token(self, found: re.Match) -> tuple[str | None, str, str | None, str | None]:
        """Name, attributes as XML, slash and end name of a plainly written tag; recent short ones are kept."""
        tag, attrs, empty, end = found.groups()
        token = tag and tag.lower(), _plain_attrs(attrs) if attrs else "", empty, end and end.lower()
        # A kept tag is looked up by its text up to the first ">", so it must end there.
        source = found[0]
        if len(source) <= _SHORT and source.find(">") == len(source) - 1:
            if len(self.known) >= _KNOWN:
                self.known.clear()
            self.known[source] = token
        return token

    def _pop_to(self, i: int) -> None:
        while len(self.stack) > i:
            self.out.append(f"</{self.stack.pop()}>")

    def _find(self, tag: str, barriers) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i]
            if t == tag:
                return i
            if t in barriers:
                return -1
        return -1

    def _close_list_item(self, names) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i]
            if t in names:
                self._pop_to(i)
                return
            if t in SPECIAL and t not in ("address", "div", "p"):
                return

    # -- tokens ------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if _NAME.match(tag):
            self.open(tag, _attrs(attrs))

    def open(self, tag: str, attrs: str) -> None:
        if tag == "html":
            if not self.seen_root:
                self.seen_root = True
                self.root_attrs = attrs
            return
        if tag in ("head", "body"):
            if tag in self.seen:
                return
            self.seen.add(tag)
            if tag == "body":
                i = self._find("head", ())
                if i >= 0:
                    self._pop_to(i)
        if tag == "li":
            self._close_list_item(("li",))
        elif tag in ("dd", "dt"):
            self._close_list_item(("dd", "dt"))
        if tag in CLOSES_P and "p" in self.stack:
            i = self._find("p", BUTTON_SCOPE)
            if i >= 0:
                self._pop_to(i)
        if tag in HEADINGS and self.stack and self.stack[-1] in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        if tag in VOID:
            self.out.append(f"<{tag}{attrs}/>")
            return
        self.out.append(f"<{tag}{attrs}>")
        self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        # A self-closing flag only counts on void elements, as in browsers.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not _NAME.match(tag) or tag == "html":
            return
        if tag == "br":
            self.out.append("<br/>")
            return
        if tag in VOID:
            return
        if tag in SPECIAL:
            barriers = BUTTON_SCOPE if tag == "p" else SCOPE
            if tag == "li":
                barriers = SCOPE | {"ol", "ul"}
            i = self._find(tag, barriers)
            if i >= 0:
                self._pop_to(i)
            elif tag == "p":
                self.out.append("<p></p>")
            return
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i]
            if t == tag:
                self._pop_to(i)
                return
            if t in SPECIAL:
                return

    def handle_data(self, data):
        self.out.append(_text(data))

    def handle_comment(self, data):
        self.out.append("<!---->")

    def handle_pi(self, data):
        self.out.append("<!---->")

    def unknown_decl(self, data):
        self.out.append("<!---->")

    def handle_decl(self, decl):
        pass


_parser: _Repair | None = None


def html_to_xml(doc: str | None) -> str | None:
    """Rewrite one HTML document as well-formed XML; ``None`` stays ``None``."""
    global _parser
    if doc is None:
        return None
    if _parser is None:
        _parser = _Repair()
    plain = _parser.run_plain(doc)
    return _parser.run(doc) if plain is None else plain


# A selector that names elements, each with one attribute's value at most, up to a text or an attribute.
_STEP = r"//?[A-Za-z_][A-Za-z0-9_.\-]*(?:\[@[A-Za-z_][A-Za-z0-9_.\-]*='[^']*'\])?"
_NAMED_PATH = re.compile(rf"((?:{_STEP})+)/(?:text\(\)|@([A-Za-z_][A-Za-z0-9_.\-]*))")
_NAMED_START = re.compile(rf"(?:{_STEP})+(?=/)")


def _tree(doc: str) -> ElementTree.Element:
    """The repaired document below an element that stands for the document itself."""
    # Comments part text nodes, so they are kept.
    parser = ElementTree.XMLParser(target=ElementTree.TreeBuilder(insert_comments=True))
    document = ElementTree.Element("")
    document.append(ElementTree.fromstring(doc, parser))
    return document


def _texts_in(document: ElementTree.Element, wanted: set[ElementTree.Element]) -> list[str]:
    """The text nodes that stand directly in ``wanted`` elements, in document order."""
    texts, around = [], [(document, iter(document))]
    while around:
        element, children = around[-1]
        child = next(children, None)
        if child is not None:
            if child in wanted and child.text:
                texts.append(child.text)
            around.append((child, iter(child)))
            continue
        around.pop()
        if element.tail and around[-1][0] in wanted:
            texts.append(element.tail)
    return texts


def find_strings(document: ElementTree.Element, path: str, attribute: str | None) -> list[str]:
    """The texts, or values of ``attribute``, of the elements at ``path``: each once, in document order."""
    wanted = set(document.iterfind(f".{path}"))
    if not wanted:
        return []
    if attribute is None and any(map(len, wanted)):
        return _texts_in(document, wanted)
    found = [e for e in document.iter(next(iter(wanted)).tag) if e in wanted]
    strings = [e.text or None if attribute is None else e.get(attribute) for e in found]
    return [s for s in strings if s is not None]


def is_named_path(path: str) -> bool:
    """Whether ``select_strings`` reads this XPath itself."""
    return _NAMED_PATH.fullmatch(path) is not None


def select_strings(html, paths: Sequence[str]):
    """Column expression: per XPath the strings that it finds in the HTML column, in document order.

    For a path that is not ``is_named_path``, the array holds the page as XML instead, or nothing
    where the elements that the path begins with are missing.  NULL stays NULL.
    """
    named = [m.groups() if (m := _NAMED_PATH.fullmatch(p)) else None for p in paths]
    starts = [None if "|" in p or (m := _NAMED_START.match(p)) is None else f".{m[0]}" for p in paths]

    def strings(doc: str | None) -> list[list[str]] | None:
        if doc is None:
            return None
        xml = html_to_xml(doc)
        document = _tree(xml)
        return [find_strings(document, *path) if path else
                [xml] if start is None or document.find(start) is not None else []
                for path, start in zip(named, starts)]

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def select(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for docs in batches:
            for first in range(0, len(docs), _DOCS):
                yield pa.array([strings(d) for d in docs.slice(first, _DOCS).to_pylist()], _STRINGS)

    return select.asNondeterministic()(html)


def _first_text(element: ElementTree.Element, path: str) -> str | None:
    """The first text node that stands directly in an element below ``element`` at ``path``."""
    for found in element.iterfind(path):
        for text in (found.text, *(child.tail for child in found)):
            if text:
                return text
    return None


def item_texts(doc: str, item: str, paths: list[str]) -> list[list[str | None]]:
    """For each element at ``item``, the first text at every one of ``paths`` below it."""
    # Comments part text nodes, so they are kept.
    parser = ElementTree.XMLParser(target=ElementTree.TreeBuilder(insert_comments=True))
    root = ElementTree.fromstring(html_to_xml(doc), parser)
    return [[_first_text(found, path) for path in paths] for found in root.iterfind(item)]


def select_items(html, item: str, first: dict[str, str]):
    """Column expression: an array with one struct per element at ``item``, in document order.

    ``first`` maps each field to a path below the element; the field is the first text node
    directly in what the path finds, or NULL.  So values stay with the element they belong to.
    Paths are those of ElementTree, such as ``.//div[@class='x']``.
    """
    paths = list(first.values())

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def texts(docs: pd.Series) -> pd.Series:
        return pd.Series([item_texts(d, item, paths) if isinstance(d, str) else None for d in docs], dtype=object)

    return F.transform(texts.asNondeterministic()(html), lambda found: F.struct(
        *[found[i].alias(name) for i, name in enumerate(first)]))


@F.arrow_udf(T.StringType())
def _repair_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    # A few documents at a time, so memory does not grow with the rows of a batch.
    for docs in batches:
        for first in range(0, len(docs), _DOCS):
            yield pa.array([html_to_xml(d) for d in docs.slice(first, _DOCS).to_pylist()], pa.string())


# Marked non-deterministic so that the optimiser never copies the repair into a filter
# above it, which would parse every page twice.
_repair_once = _repair_udf.asNondeterministic()


def repair_html(col):
    """Column expression: the HTML column rewritten as well-formed XML."""
    return _repair_once(col)
