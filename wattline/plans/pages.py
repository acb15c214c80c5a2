"""Jobs over landed web pages: the link catalogue that file discovery starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.sources import documents as DOC
from wattline.sources.tables import read_table

# DuckDB reference SQL for the link catalogue.
EXTRACT_LINKS_SQL = r"""
WITH a AS (
  SELECT page_id, url,
         regexp_extract_all(html, '(?is)<a\s[^>]*?href\s*=\s*["'']([^"'']*)["''][^>]*>(.*?)</a>', 1) AS hrefs,
         regexp_extract_all(html, '(?is)<a\s[^>]*?href\s*=\s*["'']([^"'']*)["''][^>]*>(.*?)</a>', 2) AS texts
  FROM pages),
e AS (SELECT page_id, url, unnest(range(len(hrefs))) AS i, hrefs, texts FROM a),
l AS (
  SELECT page_id, CAST(i AS INTEGER) AS pos, hrefs[i + 1] AS href,
         trim(regexp_replace(regexp_replace(texts[i + 1], '<[^>]*>', ' ', 'g'), '\s+', ' ', 'g')) AS text,
         CASE WHEN regexp_matches(hrefs[i + 1], '^[A-Za-z][A-Za-z0-9+.-]*:') THEN hrefs[i + 1]
              WHEN starts_with(hrefs[i + 1], '//') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1) || ':' || hrefs[i + 1]
              WHEN starts_with(hrefs[i + 1], '/') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || hrefs[i + 1]
              WHEN starts_with(hrefs[i + 1], '#') OR hrefs[i + 1] = '' THEN url
              ELSE coalesce(nullif(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^?#]*/)', 1), ''),
                            regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || '/') || hrefs[i + 1] END AS link
  FROM e)
SELECT page_id, pos, href, text, link,
       nullif(regexp_extract(link, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)', 1), '') AS host
FROM l
"""


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor of every landed page with its absolute target and host: the catalogue that
    file discovery filters (by target or text pattern) to find landed files."""
    return DOC.extract_links(read_table(spark, root, "pages", ["page_id", "url", "html"]))
