"""Pulling data out of landed web pages and documents held as text columns: links, label/value
pairs, embedded JSON, HTML tables (as cell tables), nested JSON records and XML time series.

Everything that a regular expression or Spark's JSON/XML readers can express stays in the JVM.
HTML tables, whose row and column spans need a real parser, are decoded per page inside
``mapInArrow`` with the standard library parser; pages are independent, so that scales with the
number of tasks.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ANCHOR = r"(?is)<a\s[^>]*?href\s*=\s*[\"']([^\"']*)[\"'][^>]*>(.*?)</a>"


def resolve_url(base: Column, href: Column) -> Column:
    """Absolute form of ``href`` relative to the page ``base``."""
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)
    folder = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^?#]*/)", 1)
    return (F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .when(href.startswith("#") | (href == ""), base)
            .otherwise(F.concat(F.when(folder != "", folder).otherwise(F.concat(origin, F.lit("/"))), href)))


def extract_links(pages: DataFrame, html: str = "html", base: str = "url", keep=("page_id",),
                  target_pattern: str | None = None, text_pattern: str | None = None) -> DataFrame:
    """One row per anchor: position on the page, raw ``href``, visible ``text`` (tags removed,
    white space collapsed), absolute ``link`` and its ``host``; optionally only anchors whose
    target or text matches a pattern (a file catalogue of ``.csv`` or ``.xlsx`` links)."""
    hrefs = F.regexp_extract_all(F.col(html), F.lit(_ANCHOR), 1)
    texts = F.regexp_extract_all(F.col(html), F.lit(_ANCHOR), 2)
    rows = pages.select(*keep, base, F.posexplode(F.arrays_zip(hrefs.alias("href"), texts.alias("text"))).alias("pos", "_a"))
    text = F.trim(F.regexp_replace(F.regexp_replace(F.col("_a.text"), r"<[^>]*>", " "), r"\s+", " "))
    out = rows.select(*keep, F.col("pos").cast("int").alias("pos"), F.col("_a.href").alias("href"), text.alias("text"),
                      resolve_url(F.col(base), F.col("_a.href")).alias("link"))
    host = F.regexp_extract(F.col("link"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)", 1)
    out = out.withColumn("host", F.when(host != "", host))
    if target_pattern:
        out = out.where(F.col("link").rlike(target_pattern))
    if text_pattern:
        out = out.where(F.col("text").rlike(text_pattern))
    return out


def label_values(pages: DataFrame, label_pattern: str, value_pattern: str, keep=("page_id",), html: str = "html") -> DataFrame:
    """Dashboard pairs: the n-th label element goes with the n-th value element (both patterns
    capture their text in group 1)."""
    labels = F.regexp_extract_all(F.col(html), F.lit(label_pattern), 1)
    values = F.regexp_extract_all(F.col(html), F.lit(value_pattern), 1)
    z = pages.select(*keep, F.inline(F.arrays_zip(labels.alias("label"), values.alias("value"))))
    return z.select(*keep, F.trim("label").alias("label"), F.trim("value").alias("value"))


def embedded_json(pages: DataFrame, marker: str, schema, keep=("page_id",), html: str = "html") -> DataFrame:
    """The JSON payload assigned after ``marker`` in a script (``var data = {...};``), parsed
    with ``schema`` into column ``payload``."""
    raw = F.regexp_extract(F.col(html), rf"(?s){marker}\s*=?\s*(\{{.*?\}}|\[.*?\])\s*;", 1)
    return pages.select(*keep, F.from_json(F.when(raw != "", raw), schema).alias("payload"))


def json_records(docs: DataFrame, body: str, schema, record_path: str, keep=(), parent_fields=(),
                 twice_encoded: bool = False) -> DataFrame:
    """One row per nested record under ``record_path`` (a top-level array field), with parent
    fields and the record's 0-based position. ``twice_encoded`` reads a JSON string holding JSON."""
    text = F.col(body)
    if twice_encoded:
        text = F.get_json_object(F.concat(F.lit('{"v":'), text, F.lit("}")), "$.v")
    parsed = docs.select(*keep, F.from_json(text, schema).alias("_d"))
    rec = parsed.select(*keep, *[F.col(f"_d.{p}").alias(p) for p in parent_fields],
                        F.posexplode(F.col(f"_d.{record_path}")).alias("record_pos", "_r"))
    return rec.select(*keep, *parent_fields, "record_pos", "_r.*")


# Market XML time series: TimeSeries -> Period -> (timeInterval start, resolution, Point[]).
TIMESERIES_XML = T.StructType([
    T.StructField("mRID", T.StringType()),
    T.StructField("Period", T.ArrayType(T.StructType([
        T.StructField("timeInterval", T.StructType([T.StructField("start", T.StringType()), T.StructField("end", T.StringType())])),
        T.StructField("resolution", T.StringType()),
        T.StructField("Point", T.ArrayType(T.StructType([T.StructField("position", T.LongType()),
                                                         T.StructField("quantity", T.DoubleType())]))),
    ]))),
])

_RESOLUTION_MINUTES = {"PT15M": 15, "PT30M": 30, "PT60M": 60, "PT1H": 60, "P1D": 1440}


def xml_timeseries(docs: DataFrame, xml: str = "xml", keep=()) -> DataFrame:
    """Points of every ``TimeSeries`` of every period in XML documents (one series per value of
    ``xml``). Point time is ``start + resolution * (position - 1)``; all series and all periods
    are read, starting from each period's own start."""
    series = docs.select(*keep, F.from_xml(F.col(xml), TIMESERIES_XML).alias("s"))
    periods = series.select(*keep, F.col("s.mRID").alias("series_id"), F.explode("s.Period").alias("p"))
    points = periods.select(*keep, "series_id", F.col("p.timeInterval.start").alias("start"),
                            F.col("p.resolution").alias("resolution"), F.explode("p.Point").alias("pt"))
    minutes = F.create_map(*[F.lit(x) for kv in _RESOLUTION_MINUTES.items() for x in kv])
    start = F.try_to_timestamp(F.regexp_replace("start", "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm")).cast("timestamp_ntz")
    step = F.try_element_at(minutes, F.col("resolution"))
    ts = F.timestamp_add("MINUTE", (F.col("pt.position") - 1) * step, start)
    return points.select(*keep, "series_id", "resolution", F.col("pt.position").alias("position"), ts.alias("ts"),
                         F.col("pt.quantity").alias("quantity"))


class _TableCells(HTMLParser):
    """Collects (table, row, col, text) of every table, expanding row and column spans."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells, self.table, self.stack = [], -1, []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.table += 1
            self.stack.append({"id": self.table, "row": -1, "taken": {}, "cell": None})
        elif not self.stack:
            return
        elif tag == "tr":
            t = self.stack[-1]
            t["row"] += 1
            t["col"] = 0
        elif tag in ("td", "th"):
            t = self.stack[-1]
            if t["row"] < 0:
                t["row"], t["col"] = 0, 0
            a = dict(attrs)
            span_r = int(a.get("rowspan") or 1) if str(a.get("rowspan") or "1").isdigit() else 1
            span_c = int(a.get("colspan") or 1) if str(a.get("colspan") or "1").isdigit() else 1
            while (t["row"], t["col"]) in t["taken"]:
                t["col"] += 1
            t["cell"] = {"row": t["row"], "col": t["col"], "rs": max(span_r, 1), "cs": max(span_c, 1), "text": []}
        elif tag == "br" and self.stack[-1]["cell"] is not None:
            self.stack[-1]["cell"]["text"].append(" ")

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1]
        if tag in ("td", "th") and t["cell"] is not None:
            c = t["cell"]
            text = " ".join("".join(c["text"]).split())
            for dr in range(c["rs"]):
                for dc in range(c["cs"]):
                    t["taken"][(c["row"] + dr, c["col"] + dc)] = True
                    self.cells.append((t["id"], c["row"] + dr, c["col"] + dc, text))
            t["col"] = c["col"] + c["cs"]
            t["cell"] = None
        elif tag == "table":
            self.stack.pop()

    def handle_data(self, data):
        if self.stack and self.stack[-1]["cell"] is not None:
            self.stack[-1]["cell"]["text"].append(data)


CELLS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()), T.StructField("col", T.IntegerType()), T.StructField("text", T.StringType()),
])


def html_table_cells(pages: DataFrame, source: str = "url", html: str = "html") -> DataFrame:
    """Every table of every page as a cell table: ``sheet`` is ``table_<n>`` (0-based in document
    order), spans are expanded so each covered position carries the text. Only the two needed
    columns are sent to Python."""
    arrow_schema = pa.schema([("source", pa.string()), ("sheet", pa.string()), ("row", pa.int32()),
                              ("col", pa.int32()), ("text", pa.string())])

    def decode(batches):
        for batch in batches:
            out = {"source": [], "sheet": [], "row": [], "col": [], "text": []}
            for src, doc in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if doc is None:
                    continue
                parser = _TableCells()
                parser.feed(doc)
                for table, row, col, text in parser.cells:
                    out["source"].append(src)
                    out["sheet"].append(f"table_{table}")
                    out["row"].append(row)
                    out["col"].append(col)
                    out["text"].append(text if text != "" else None)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return pages.select(F.col(source).alias("source"), F.col(html).alias("html")).mapInArrow(decode, CELLS_SCHEMA)
