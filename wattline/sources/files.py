"""Readers for landed files: delimited text, typed columns with null tokens, charset fallback,
fixed-width text, archives, xlsx workbooks (as cell tables) and file lineage.

Unsplittable formats (archives, workbooks) are read with ``binaryFile`` and decoded per file
inside ``mapInArrow``; only the path and bytes cross to Python, and the decoded rows are
repartitioned so later stages do not inherit one task per archive.
"""

from __future__ import annotations

import fnmatch
import io
import re
import tarfile
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.sources.documents import CELLS_SCHEMA


def read_delimited(spark: SparkSession, paths, sep: str = ",", header: bool = True, charset: str = "UTF-8",
                   null_values=(), schema=None) -> DataFrame:
    """Delimited text with a header row. Columns are read as text unless a schema is given;
    ``null_values`` are read as null (Spark takes one token; the rest are nulled afterwards)."""
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", charset)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(paths)
    return null_tokens(df, null_values) if null_values else df


def null_tokens(df: DataFrame, tokens, columns=None) -> DataFrame:
    """Turn marker tokens (``-``, ``?``, ``n/a``) into null in text columns."""
    cols = columns or [c for c, t in df.dtypes if t == "string"]
    return df.withColumns({c: F.when(~F.trim(F.col(c)).isin(list(tokens)), F.col(c)) for c in cols})


def typed_columns(df: DataFrame, schema: T.StructType, drop_extra: bool = True) -> DataFrame:
    """Apply a positional schema to text columns: the i-th column gets the i-th field's name and
    type (``try_cast``, so bad values become null); columns beyond the schema (a stray trailing
    separator) are dropped."""
    fields = schema.fields
    cols = [F.col(c).try_cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)]
    if not drop_extra:
        cols += [F.col(c) for c in df.columns[len(fields):]]
    return df.select(*cols)


def decode_with_fallback(content: Column, charsets=("UTF-8", "ISO-8859-1")) -> Column:
    """Text of file bytes: UTF-8 when the bytes are valid UTF-8, else the first fallback charset."""
    primary, fallback = charsets[0], charsets[1]
    return F.when(F.is_valid_utf8(content), F.decode(content, primary)).otherwise(F.decode(content, fallback))


def fixed_width(spark: SparkSession, paths, widths: dict) -> DataFrame:
    """Fixed-width text (gzip is read transparently): ``widths`` maps column name to
    (1-based start, length); values are trimmed text."""
    lines = spark.read.text(paths)
    return lines.select(*[F.trim(F.substring("value", start, length)).alias(name) for name, (start, length) in widths.items()])


def whitespace_columns(spark: SparkSession, paths, names) -> DataFrame:
    """Whitespace-separated text: the i-th field of each line is column ``names[i]``."""
    parts = F.split(F.trim(F.col("value")), r"\s+")
    return spark.read.text(paths).select(*[F.try_element_at(parts, F.lit(i + 1)).alias(n) for i, n in enumerate(names)])


def with_lineage(df: DataFrame, patterns: dict | None = None) -> DataFrame:
    """Add the source ``file`` and ``folder`` (from the hidden ``_metadata`` column of file
    sources) and, per ``patterns`` (name -> regex with one group), values taken from the path."""
    path = F.col("_metadata.file_path")
    out = df.withColumn("file", path).withColumn("folder", F.regexp_extract(path, r"^(.*)/[^/]*$", 1))
    for name, pattern in (patterns or {}).items():
        out = out.withColumn(name, F.regexp_extract(F.col("file"), pattern, 1))
    return out


MEMBERS_SCHEMA = T.StructType([T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
                               T.StructField("content", T.BinaryType())])


def explode_archives(spark: SparkSession, paths, member_glob: str = "*", first_only: bool = False,
                     partitions: int | None = None) -> DataFrame:
    """Members of zip and tar(.gz) archives as rows (archive, member, content), optionally only
    members matching ``member_glob`` or only the first one. Rows are repartitioned afterwards."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    arrow_schema = pa.schema([("archive", pa.string()), ("member", pa.string()), ("content", pa.binary())])

    def members(batches):
        for batch in batches:
            out = {"archive": [], "member": [], "content": []}
            for path, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = []
                if zipfile.is_zipfile(io.BytesIO(blob)):
                    with zipfile.ZipFile(io.BytesIO(blob)) as z:
                        for info in z.infolist():
                            if not info.is_dir() and fnmatch.fnmatch(info.filename, member_glob):
                                found.append((info.filename, z.read(info)))
                                if first_only:
                                    break
                else:
                    try:
                        with tarfile.open(fileobj=io.BytesIO(blob), mode="r:*") as t:
                            for m in t.getmembers():
                                if m.isfile() and fnmatch.fnmatch(m.name, member_glob):
                                    found.append((m.name, t.extractfile(m).read()))
                                    if first_only:
                                        break
                    except tarfile.TarError:
                        found = []
                for name, data in found:
                    out["archive"].append(path)
                    out["member"].append(name)
                    out["content"].append(data)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    rows = files.mapInArrow(members, MEMBERS_SCHEMA)
    return rows.repartition(partitions) if partitions else rows.repartition("archive", "member")


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def xlsx_cells(blob: bytes, sheet_filter=None):
    """Yield (sheet, row, col, text) of every non-empty cell of an xlsx workbook (0-based)."""
    with zipfile.ZipFile(io.BytesIO(blob)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        for sheet in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
            name = sheet.get("name")
            if sheet_filter and not sheet_filter(name):
                continue
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            root = ET.fromstring(z.read(part))
            for c in root.iter(f"{{{_NS['m']}}}c"):
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                kind = c.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    text = None if v is None else v.text
                    if kind == "s" and text is not None:
                        text = shared[int(text)]
                if text is None or text == "":
                    continue
                yield name, int(m.group(2)) - 1, _col_index(m.group(1)), text


def workbook_cells(spark: SparkSession, paths, sheet_pattern: str | None = None, exclude: str | None = None) -> DataFrame:
    """A folder of xlsx workbooks as one cell table (source, sheet, row, col, text); sheets
    chosen by a name pattern and/or an exclusion pattern."""
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    arrow_schema = pa.schema([("source", pa.string()), ("sheet", pa.string()), ("row", pa.int32()),
                              ("col", pa.int32()), ("text", pa.string())])
    keep = re.compile(sheet_pattern) if sheet_pattern else None
    drop = re.compile(exclude) if exclude else None

    def chosen(name):
        return (keep is None or keep.search(name)) and not (drop and drop.search(name))

    def decode(batches):
        for batch in batches:
            out = {"source": [], "sheet": [], "row": [], "col": [], "text": []}
            for path, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for sheet, row, col, text in xlsx_cells(blob, chosen):
                    out["source"].append(path)
                    out["sheet"].append(sheet)
                    out["row"].append(row)
                    out["col"].append(col)
                    out["text"].append(text)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return files.mapInArrow(decode, CELLS_SCHEMA).repartition("source", "sheet")
