"""Readers: round trips through rendered files, and the link catalogue against SQL."""

import datetime as dt
import gzip
import io
import tarfile
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_same, duck
from wattline.plans import pages as PG
from wattline.sources import documents as DOC
from wattline.sources import files as FL


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_extract_links_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(PG.extract_links(spark, root), duck(root), PG.EXTRACT_LINKS_SQL)


def test_link_resolution(spark):
    html = '<a href="/f/a.csv">A</a> <a class="x" href="b.xlsx"><b>B</b> file</a> <a href="https://o.org/c.zip">C</a>'
    pages = spark.createDataFrame([(1, "https://h.example.com/dir/page?x=1", html)], "page_id long, url string, html string")
    got = [(r.link, r.text, r.host) for r in DOC.extract_links(pages, target_pattern=r"\.(csv|xlsx)$").orderBy("pos").collect()]
    assert got == [("https://h.example.com/f/a.csv", "A", "h.example.com"),
                   ("https://h.example.com/dir/b.xlsx", "B file", "h.example.com")]


def test_html_table_round_trip(spark):
    # A made-up table with a row span and a column span.
    html = ("<table><tr><th>Region</th><th colspan='2'>2024</th></tr>"
            "<tr><td rowspan='2'>North</td><td>1,0</td><td>2</td></tr><tr><td>3</td><td>4</td></tr></table>"
            "<table><tr><td>x</td></tr></table>")
    pages = spark.createDataFrame([("p", html)], "url string, html string")
    cells = {(r.sheet, r.row, r.col): r.text for r in DOC.html_table_cells(pages).collect()}
    assert cells[("table_0", 0, 2)] == "2024" and cells[("table_0", 2, 0)] == "North"
    assert cells[("table_0", 2, 1)] == "3" and cells[("table_0", 2, 2)] == "4" and cells[("table_1", 0, 0)] == "x"
    assert len(cells) == 10


def test_label_values_and_embedded_json(spark):
    html = ('<span class="k">Demand</span><span class="v">1 200</span><span class="k">Solar</span><span class="v">300</span>'
            '<script>var data = {"load": [1, 2]};</script>')
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    pairs = [(r.label, r.value) for r in DOC.label_values(pages, r'<span class="k">(.*?)</span>', r'<span class="v">(.*?)</span>').collect()]
    assert pairs == [("Demand", "1 200"), ("Solar", "300")]
    payload = DOC.embedded_json(pages, "var data", "load array<int>").first().payload
    assert payload.load == [1, 2]


def test_json_records(spark):
    docs = spark.createDataFrame([('{"region": "N", "items": [{"t": 1, "v": 2.5}, {"t": 2, "v": null}]}',)], "b string")
    out = DOC.json_records(docs, "b", "region string, items array<struct<t:int,v:double>>", "items", parent_fields=["region"])
    assert [(r.region, r.record_pos, r.t, r.v) for r in out.collect()] == [("N", 0, 1, 2.5), ("N", 1, 2, None)]
    twice = spark.createDataFrame([('"{\\"region\\": \\"S\\", \\"items\\": [{\\"t\\": 5, \\"v\\": 1.0}]}"',)], "b string")
    out2 = DOC.json_records(twice, "b", "region string, items array<struct<t:int,v:double>>", "items",
                            parent_fields=["region"], twice_encoded=True)
    assert [(r.region, r.t) for r in out2.collect()] == [("S", 5)]


def test_xml_timeseries(spark):
    # Made-up market document: two periods of one series at different resolutions.
    xml = ("<TimeSeries><mRID>1</mRID>"
           "<Period><timeInterval><start>2024-01-01T00:00Z</start><end>2024-01-01T01:00Z</end></timeInterval>"
           "<resolution>PT30M</resolution><Point><position>1</position><quantity>10</quantity></Point>"
           "<Point><position>2</position><quantity>11</quantity></Point></Period>"
           "<Period><timeInterval><start>2024-01-02T00:00Z</start><end>2024-01-02T01:00Z</end></timeInterval>"
           "<resolution>PT60M</resolution><Point><position>1</position><quantity>12</quantity></Point></Period>"
           "</TimeSeries>")
    docs = spark.createDataFrame([(xml,)], "xml string")
    got = [(r.ts, r.quantity) for r in DOC.xml_timeseries(docs).orderBy("ts").collect()]
    assert got == [(dt.datetime(2024, 1, 1, 0, 0), 10.0), (dt.datetime(2024, 1, 1, 0, 30), 11.0), (dt.datetime(2024, 1, 2), 12.0)]


def test_archives_round_trip(spark, tmp_path):
    zbuf = io.BytesIO()
    with zipfile.ZipFile(zbuf, "w") as z:
        z.writestr("a/1.csv", "x;1\n")
        z.writestr("a/readme.txt", "notes")
    (tmp_path / "one.zip").write_bytes(zbuf.getvalue())
    tbuf = io.BytesIO()
    with tarfile.open(fileobj=tbuf, mode="w:gz") as t:
        data = b"y;2\n"
        info = tarfile.TarInfo("2024/2.csv")
        info.size = len(data)
        t.addfile(info, io.BytesIO(data))
    (tmp_path / "two.tar.gz").write_bytes(tbuf.getvalue())
    rows = FL.explode_archives(spark, str(tmp_path), member_glob="*.csv").collect()
    assert sorted((r.member, bytes(r.content)) for r in rows) == [("2024/2.csv", b"y;2\n"), ("a/1.csv", b"x;1\n")]


def _xlsx(sheets: dict) -> bytes:
    """A minimal xlsx written by hand (made up for the test): shared strings and numbers."""
    strings, ssi = [], {}
    sheet_parts = []
    for name, cells in sheets.items():
        rows = {}
        for (r, c), v in cells.items():
            rows.setdefault(r, []).append((c, v))
        xml_rows = []
        for r in sorted(rows):
            cs = []
            for c, v in sorted(rows[r]):
                ref = f"{chr(65 + c)}{r + 1}"
                if isinstance(v, str):
                    ssi.setdefault(v, len(strings)) == len(strings) and strings.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{ssi[v]}</v></c>')
                else:
                    cs.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
        sheet_parts.append('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                           + "".join(xml_rows) + "</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
                   + "</Relationships>")
        for i, part in enumerate(sheet_parts):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", part)
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def test_workbook_cells_round_trip(spark, tmp_path):
    sheets = {"Production": {(0, 0): "Unit: kb/d", (3, 0): "Month", (3, 1): "Crude", (4, 0): "2024", (5, 0): "January", (5, 1): 12.5},
              "Notes": {(0, 0): "skip me"}}
    (tmp_path / "book.xlsx").write_bytes(_xlsx(sheets))
    cells = FL.workbook_cells(spark, str(tmp_path), exclude="^Notes$")
    got = {(r.sheet, r.row, r.col): r.text for r in cells.collect()}
    assert got == {("Production", r, c): (str(v) if not isinstance(v, str) else v) for (r, c), v in sheets["Production"].items()}


def test_fixed_width_and_whitespace(spark, tmp_path):
    path = tmp_path / "stations.txt.gz"
    path.write_bytes(gzip.compress(b"010010 JAN MAYEN       NO\n010014 SORSTOKKEN      NO\n"))
    rows = FL.fixed_width(spark, str(path), {"station": (1, 6), "name": (8, 16), "country": (24, 2)}).collect()
    assert [(r.station, r.name, r.country) for r in rows] == [("010010", "JAN MAYEN", "NO"), ("010014", "SORSTOKKEN", "NO")]
    ws = FL.whitespace_columns(spark, str(path), ["station", "first"]).collect()
    assert ws[0].first == "JAN"


def test_delimited_typed_and_lineage(spark, tmp_path):
    folder = tmp_path / "landing" / "2024"
    folder.mkdir(parents=True)
    (folder / "trade_202401.csv").write_text("month;kg;partner;extra\n202401;1000;FR;\n202402;-;?;\n")
    df = FL.read_delimited(spark, str(folder), sep=";", null_values=["-", "?"])
    typed = FL.typed_columns(df, T.StructType([T.StructField("month", T.IntegerType()), T.StructField("kg", T.DoubleType()),
                                               T.StructField("partner", T.StringType())]))
    assert [tuple(r) for r in typed.collect()] == [(202401, 1000.0, "FR"), (202402, None, None)]
    lineage = FL.with_lineage(df, {"period": r"_([0-9]{6})\.csv$"}).select("period", "folder").distinct().collect()
    assert lineage[0].period == "202401" and lineage[0].folder.endswith("landing/2024")


def test_decode_with_fallback(spark):
    df = spark.createDataFrame([(b"caf\xc3\xa9",), (b"caf\xe9",)], "b binary")
    assert [r[0] for r in df.select(FL.decode_with_fallback(F.col("b"))).collect()] == ["café", "café"]
