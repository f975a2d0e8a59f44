"""Extraction rules on hand-written pages, and properties of the HTML repair."""

import xml.etree.ElementTree as ET

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingflow.functions import markup
from listingflow.functions.markup import html_to_xml
from listingflow.operators import extract as X
from listingflow.schema import PY_WHITESPACE


def pages(spark, bodies):
    return spark.createDataFrame(
        [(i, f"https://x.example/{i}", b) for i, b in enumerate(bodies)],
        "page_id long, url string, html string")


TITLES = [
    (" Kia Rio\n", "Kia Rio"),
    ("Kia <b>Rio</b> 2020", "Kia"),
    (" <b>Rio</b> 2020", ""),
    ("<b>Rio</b> 2020", "2020"),
    ("Kia<!-- x --> Rio", "Kia"),
    ("&#160;A &amp; B", "A & B"),
    ("", ""),
]


def test_titles(spark):
    bodies = [f'<div class="usedCarTitleWrap"><h1>{t}</h1></div>' for t, _ in TITLES]
    bodies.append('<div class="usedCarTitleWrap big"><h1>Kia</h1></div>')
    got = {r.page_id: r.Title for r in X.extract_title(pages(spark, bodies)).collect()}
    assert [got[i] for i in range(len(TITLES))] == [e for _, e in TITLES]
    assert got[len(TITLES)] == ""


PRICES = [
    (" 1,250,000 EGP ", "1250000"),
    ("1,250.50 EGP", "1250.50"),
    ("EGP 500,000", "EGP"),
    ("Call us", "Call"),
    ("-5 EGP", "-5"),
    ("750,000&nbsp;EGP", "750000 EGP"),
    ("750,000\nEGP", "750000\nEGP"),
    ("  ", ""),
    ("", ""),
]


def test_prices(spark):
    bodies = [f'<div class="usedUnitPriceNumb"><span class="usedUnitCarPrice">{p}</span></div>'
              for p, _ in PRICES]
    bodies.append("<p>no price block</p>")
    got = {r.page_id: r.Price for r in X.extract_price(pages(spark, bodies)).collect()}
    assert [got[i] for i in range(len(PRICES))] == [e for _, e in PRICES]
    assert got[len(PRICES)] == ""


def item(label, value):
    return (f'<div class="DescDataItem"><span class="DescDataSubTit">{label}</span>'
            f'<span class="DescDataVal">{value}</span></div>')


ATTRS = [
    ([(" Make ", " Kia "), ("Model", "Rio"), ("City", "Giza")], ["Kia", "Rio", "Giza"], False),
    ([("Make", "Kia"), ("Model", ""), ("City", "Giza")], ["Kia", "Giza", None], True),
    ([("Make", "Kia"), ("Model", " "), ("City", "Giza")], ["Kia", "", "Giza"], False),
    ([("Make", "Kia<br/>Motors"), ("Model", "Rio")], ["Kia", "Motors", None], True),
    ([("Make", "Kia"), ("Make", "Fiat")], ["Fiat", None, None], False),
    ([("Make", "Kia"), ("Make", "")], ["Kia", None, None], True),
    ([("Engine", "1600"), ("make", "x"), ("City", "Giza")], [None, None, "Giza"], False),
    ([], [None, None, None], False),
]


def test_attributes_pair_by_position(spark):
    bodies = ["<html><body>" + "".join(item(l, v) for l, v in items) for items, _, _ in ATTRS]
    recs = {r.page_id: r for r in X.extract_listings(pages(spark, bodies)).collect()}
    flags = {r.page_id: r.misaligned
             for r in X.extract_attributes(pages(spark, bodies)).collect()}
    for i, (_, want, mis) in enumerate(ATTRS):
        r = recs[i]
        assert [r.Make, r.Model, r.City] == want, i
        assert flags[i] == mis, i


def test_one_record_per_page_even_without_matches(spark):
    bodies = [None, "", "<html>", "plain text"]
    df = pages(spark, bodies)
    out = X.extract_listings(df).collect()
    assert len(out) == 4
    assert all(r.Title == "" and r.Price == "" and r.Make is None for r in out)


def test_select_html_first_and_every(spark):
    body = ("<div class='DescDataItem'><span class='DescDataSubTit'> A </span></div>"
            "<div class='DescDataItem'><span class='DescDataSubTit'>B</span></div>"
            "<div class='usedCarTitleWrap'><h1> T </h1></div>")
    df = pages(spark, [body, None])
    out = {r.page_id: r for r in X.select_html(
        df, first={"t": "//div[@class='usedCarTitleWrap']/h1/text()"},
        every={"l": "//div[@class='DescDataItem']//span[@class='DescDataSubTit']/text()"}
    ).collect()}
    assert out[0].t == " T " and out[0].l == [" A ", "B"]
    assert out[1].t is None and out[1].l == []


# Made-up pages with nested matches, text parted by comments and elements, and empty values.
NESTED = [
    "<div class='a'>1<div class='a'>2<b>x</b>3<!-- c -->4</div>5<div>6<div class='a'>7</div></div>8</div>9",
    "<div class='a'><i id='p'>1<i id=''>2</i>3</i><i>4</i></div><div class='a b'><i id='q'>5</i></div>",
    "<div class='a'><ul><li class='on'>1<li><i id='n'>2</i></ul></div>", "<ul><li class='on'>1<li>2</ul>", "plain", "", None,
]
PATHS = ["//div[@class='a']/text()", "//div//i/text()", "//div/div/text()", "//div[@class='a']//i/@id", "//html/@lang",
         "//li[@class='on']/following-sibling::li[1]/i/@id", "//li/text() | //i/text()", "/html/ul/li/text()"]


def test_selectors_find_what_xpath_finds(spark):
    every = {f"p{i}": path for i, path in enumerate(PATHS)}
    found = X.select_html(pages(spark, NESTED), every=every)
    xml = pages(spark, [html_to_xml(page) for page in NESTED])
    assert found.orderBy("page_id").drop("html").collect() == X.select_html(
        xml, every=every, well_formed=True).orderBy("page_id").drop("html").collect()
    assert found.filter("page_id = 0").first().p0 == ["1", "2", "3", "4", "5", "7", "8"]


def test_record_selectors_share_one_parse(spark):
    records = X.extract_listings(pages(spark, [PAGES[0]]))
    assert "xpath" not in records._jdf.queryExecution().executedPlan().toString()


def test_strip_fields_keeps_title_and_price(spark):
    df = spark.createDataFrame([(" T ", " 1 ", " Kia ", None, " Giza ")],
                               "Title string, Price string, Make string, City string, Link string")
    r = X.strip_fields(df).first()
    assert (r.Title, r.Price, r.Make, r.City, r.Link) == (" T ", " 1 ", "Kia", None, "Giza")


def test_python_whitespace_set():
    assert len(PY_WHITESPACE) == 29 and "​" not in PY_WHITESPACE


fragments = st.lists(st.sampled_from([
    "<p>", "</p>", "<div class='a'>", "</div>", "<br>", "<br/>", "&nbsp;", "&amp;", "&copy;",
    "<!-- c -->", "<li>", "</li>", "<ul>", "<script>var s='</p>';</script>", "<b>", "</b>",
    "<meta charset='utf-8'>", "<!DOCTYPE html>", "text", " ", "ال", "<", ">", "&",
    "<a href=\"x?a=1&b=2\">", "</a>", "<td>", "<table>", "\x00", "\x0c", "<h1>", "</h2>",
    "<x:y>", "<a b c=d c=e>",
]), max_size=40)


@settings(max_examples=300, deadline=None)
@given(fragments)
def test_repair_always_gives_xml(parts):
    ET.fromstring(html_to_xml("".join(parts)))


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=200))
def test_repair_of_any_text_is_xml(s):
    ET.fromstring(html_to_xml(s))


@pytest.mark.parametrize("s", ["", "  ", " x　", "a b", "​q"])
def test_strip_matches_python(spark, s):
    from listingflow.functions.text import py_strip
    got = spark.createDataFrame([(s,)], "s string").select(py_strip("s").alias("v")).first().v
    assert got == s.strip()


# Made-up pages: plainly written ones, and some that only the full tokenizer reads.
PAGES = [
    '<!DOCTYPE html><html lang="en"><head><title>A &amp; B</title><script>var t = "</p>";</script></head>'
    '<body class="x"><p>one<p>two<!-- note --> three<br/><img src="a&amp;b" alt="">&copy; 2026</body></html>',
    '<ul><li>1<li><b Class="a" class="b">2</b></ul> tail &nbsp',
    "<p class=bare>x</p>", "<a href='q'>x</a>", "<p", "a < b", "<script>never closed", "<![CDATA[x]]>y", "",
]


@pytest.mark.parametrize("page", PAGES)
def test_plain_markup_gives_the_tokens_of_the_full_tokenizer(page):
    plain, full = markup._Repair().run_plain(page), markup._Repair().run(page)
    assert plain == (full if page in (*PAGES[:2], "") else None)
    assert html_to_xml(page) == full


def test_repair_holds_few_documents_at_a_time():
    pages = ["<p>x", None] * 1000
    out = list(markup._repair_udf.func(iter([pa.array(pages)])))
    assert max(map(len, out)) <= 200
    assert [x for part in out for x in part.to_pylist()] == ["<html><p>x</p></html>", None] * 1000


def test_long_tags_are_not_kept_in_memory():
    parser = markup._Repair()
    picture = f'<img src="data:{"A" * 100_000}">'
    for end in range(20):
        assert parser.run_plain(f'<div class="a>b">{picture}<i id="{end}">x</i></div>').count("<i id=") == 1
    assert sum(map(len, parser.known)) < 1000
