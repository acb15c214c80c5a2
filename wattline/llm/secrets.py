"""Secret scan with corpus-wide ownership frequency, in built-in Spark expressions only.

Every whole text is searched for credential-like strings. Only digests of their values travel: per
digest, the distinct owners and repositories that hold it are counted over the whole corpus. A value
that several owners hold is a widely copied example; one that a single owner holds looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.sources.tables import read_table

# Kind, pattern, group that holds the value, least characters of the value; in the order in which
# kinds that start together are listed. Leftmost matches that don't overlap count, kind by kind.
KINDS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("opaque", r"[A-Za-z0-9+/_-]{24,}", 0, 24),
]
# The last kind is any long run, so it counts only if it mixes cases and digits and looks live.
MIXED = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).*$"
MASK = "[secret]"


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Per match: characters since the last one, its width, and its value's size and digest. Null
    without a match."""
    part = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))
    value = lambda v: F.struct(F.length(v).alias("size"), F.sha2(v, 256).alias("digest"), v.rlike(MIXED).alias("mixed"))
    return F.when(text.rlike(pattern), F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(part(0), F.length).alias("width"), F.transform(part(group), value).alias("value")))


def _text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def secret_spans(documents: DataFrame, text: str = "text", owner: str = "source", repository: str = "doc_id",
                 live_owners: int = 1) -> DataFrame:
    """One row for each different text that holds secrets: ``text_key`` (MD5 of the text) and
    ``secrets``, an array of (start, rank of the kind, end, kind, live, owners, repositories) in
    order of start, then kind. Offsets count code points; ends are exclusive. ``live`` tells that at
    most ``live_owners`` owners hold the value. Null owners count as one owner, null texts as empty."""
    found = [_matches(F.col("text"), pattern, group).alias(kind) for kind, pattern, group, _ in KINDS]
    hits = (documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(owner).cast("string").alias("owner"),
                             F.col(repository).cast("string").alias("repository"))
            .select(_text_key(F.col("text")).alias("text_key"), "owner", "repository", *found)
            .where(F.coalesce(*(F.col(k) for k, *_ in KINDS)).isNotNull())
            .checkpoint())
    kinds = [F.struct(F.lit(i).alias("rank"), F.lit(k).alias("kind"), F.lit(least).alias("least"), F.col(k).alias("matches"))
             for i, (k, _, _, least) in enumerate(KINDS)]
    before = Window.partitionBy("text_key", "rank").orderBy("pos")
    spans = (hits.dropDuplicates(["text_key"])
             .select("text_key", F.explode(F.array(*kinds)).alias("k"))
             .select("text_key", "k.rank", "k.kind", "k.least", F.posexplode("k.matches").alias("pos", "m"))
             .where(F.col("m.width").isNotNull())
             .withColumn("end", F.sum(F.col("m.gap") + F.col("m.width")).over(before))
             .where((F.col("m.value.size") >= F.col("least")) & ((F.col("kind") != "opaque") | F.col("m.value.mixed")))
             .select("text_key", "rank", "kind", (F.col("end") - F.col("m.width")).alias("start"), "end",
                     F.col("m.value.digest").alias("digest")))
    holders = hits.select("text_key", "owner", "repository").distinct()
    frequency = (spans.select("text_key", "digest").distinct().join(holders, "text_key")
                 .groupBy("digest", "owner", "repository").agg(F.lit(1).alias("held"))
                 .groupBy("digest", "owner").agg(F.count("*").alias("held"))
                 .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("held").alias("repositories")))
    live = F.col("owners") <= live_owners
    return (spans.join(frequency, "digest").where((F.col("kind") != "opaque") | live)
            .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct(
                "start", "rank", "end", "kind", live.alias("live"), "owners", "repositories"))).alias("secrets")))


def with_secrets(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """``documents`` with their ``secrets`` (see :func:`secret_spans`; an empty array without any).
    Columns ``secrets`` and ``text_key`` are replaced; every row gives one row."""
    found = secret_spans(documents, text, **options)
    return (documents.drop("secrets", "text_key").withColumn("text_key", _text_key(F.col(text)))
            .join(found, "text_key", "left")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType))).drop("text_key"))


def mask_live_secrets(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """``documents`` with each live-looking secret in the text replaced by a mark. Copied examples
    and all other text stay as they are."""
    marked = with_secrets(documents, text, **options)
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def mask(done: Column, span: Column) -> Column:
        between = F.col(text).substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        fresh = F.struct(F.concat(done["text"], between, F.lit(MASK)).alias("text"), span["end"].alias("at"))
        longer = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] >= done["at"], fresh).otherwise(longer)

    rest = lambda done: F.concat(done["text"], F.col(text).substr((done["at"] + 1).cast("int"), F.length(F.col(text))))
    live = F.filter("secrets", lambda s: s["live"])
    masked = F.when(F.size(live) > 0, F.aggregate(live, start, mask, rest)).otherwise(F.col(text))
    return marked.withColumn(text, masked).select(*documents.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document. Its source is the owner; as the table names no repositories,
    each document counts as one."""
    found = with_secrets(read_table(spark, root, "documents").select("doc_id", "text", "source")).drop("text", "source")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: number(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "opaque")
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"), number(lambda s: ~s["live"]).alias("n_copied"))
