"""Schemas, field names, selectors and the label map of the listing site.

The default selectors, the label map and the site origin are parameters of the
operators, so the same code runs on another site with other markup.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen fields of a listing record, in feed column order.
FIELDS = (
    "Title", "Price", "Make", "Model", "Fuel", "Transmission", "Color",
    "Class", "Km", "Used_since", "Body_style", "City", "Link",
)

# The ten attribute fields filled from label/value pairs.
ATTRIBUTE_FIELDS = (
    "Make", "Model", "Fuel", "Transmission", "Color", "Class", "Km",
    "Used_since", "Body_style", "City",
)

# Attribute label on the detail page (stripped, case-sensitive) -> record field.
LABEL_MAP = {
    "Make": "Make",
    "Model": "Model",
    "Fuel": "Fuel",
    "Transmission": "Transmission",
    "Color": "Color",
    "Class": "Class",
    "Km": "Km",
    "Used since": "Used_since",
    "Body Style": "Body_style",
    "City": "City",
}

# The same labels as the site's Arabic pages write them, and one in lower case.
ARABIC_LABEL_MAP = {
    "make": "Make",
    "الماركة": "Make",
    "الموديل": "Model",
    "سنة الصنع": "Used_since",
    "الكيلومترات": "Km",
    "ناقل الحركة": "Transmission",
    "الوقود": "Fuel",
    "اللون": "Color",
    "الشكل": "Body_style",
    "الفئة": "Class",
    "المدينة": "City",
}

# Feed field -> typed column name.
TYPED_NAMES = {
    "Title": "title", "Price": "price", "Make": "make", "Model": "model",
    "Fuel": "fuel", "Transmission": "transmission", "Color": "color",
    "Class": "trim_class", "Km": "km", "Used_since": "used_since",
    "Body_style": "body_style", "City": "city", "Link": "link",
}
TYPED_COLUMNS = tuple(TYPED_NAMES[f] for f in FIELDS)

# Default XPath selectors of the listing site.  Class tests are whole-string.
LINKS = "//div[@class='newCarListUnit_header']/span/a/@href"
NEXT = ("//div[@class='pagination pagination-right']//li[@class='active']"
        "/following-sibling::li[1]/a/@href")
TITLE = "//div[@class='usedCarTitleWrap']/h1/text()"
PRICE = "//div[@class='usedUnitPriceNumb']//span[@class='usedUnitCarPrice']/text()"
ATTR_LABELS = "//div[@class='DescDataItem']//span[@class='DescDataSubTit']/text()"
ATTR_VALUES = "//div[@class='DescDataItem']//span[@class='DescDataVal']/text()"

# The element around one label and its value, and the two below it (ElementTree paths).
ATTRIBUTE_ITEM = ".//div[@class='DescDataItem']"
ITEM_LABEL = ".//span[@class='DescDataSubTit']"
ITEM_VALUE = ".//span[@class='DescDataVal']"

# Origin prefixed to relative hrefs, and the substring a next-page href must hold.
ORIGIN = "https://eg.carsouq.example"
NEXT_MARKER = "page"

# Every character for which Python's str.isspace() is true (29 of them); the
# spider strips with str.strip(), which removes exactly these.
PY_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("html", T.StringType()),
])

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("spider", T.StringType()),
    T.StructField("start_url", T.StringType()),
    T.StructField("allowed_domains", T.ArrayType(T.StringType())),
    T.StructField("user_agent", T.StringType()),
    T.StructField("feed_uri", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("stopped_at", T.TimestampType()),
    T.StructField("finish_reason", T.StringType()),
    T.StructField("resumed_from", T.LongType()),
])

LISTING_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])

FEED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("feed_file", T.StringType())]
    + list(LISTING_SCHEMA.fields)
)

ATTRS_TYPE = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
]))
