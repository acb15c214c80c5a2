"""Plant register jobs: label normalisation, plant codes, country and fuel resolution, and the
enriched register that the reading jobs join against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.text import make_code
from wattline.functions.text import normalize_text as normalize
from wattline.operators.lookup import country_iso3 as resolve_country
from wattline.operators.lookup import REGISTER_BROADCAST_ROWS, broadcast_if_small, has_at_most, tag_texts
from wattline.session import run_folder
from wattline.sinks import tables as sinks
from wattline.sources.tables import read_table

# DuckDB reference for the normalised labels.
NORMALIZE_TEXT_SQL = r"""
SELECT text, lower(regexp_replace(replace(text, '$', 'dollars'), '[^A-z0-9\s]', ' ', 'g')) AS normalized
FROM (SELECT plant_name AS text FROM plants UNION SELECT fuel_label FROM plants) t
WHERE text IS NOT NULL
"""

MAKE_PLANT_CODES_SQL = r"""
SELECT plant_name,
       'PLANT_' || regexp_replace(upper(trim(split_part(plant_name, '(', 1))), '\s+', '_', 'g') AS code
FROM (SELECT DISTINCT plant_name FROM plants WHERE plant_name IS NOT NULL) t
"""

COUNTRY_ISO3_SQL = r"""
WITH labels AS (SELECT DISTINCT country FROM plants WHERE country IS NOT NULL),
n AS (SELECT long_name k, min(iso_alpha_3) iso FROM areas WHERE long_name IS NOT NULL GROUP BY 1),
a AS (SELECT iso_alpha_2 k, min(iso_alpha_3) iso FROM areas WHERE iso_alpha_2 IS NOT NULL GROUP BY 1)
SELECT l.country,
       CASE WHEN n.k IS NOT NULL THEN n.iso WHEN a.k IS NOT NULL THEN a.iso
            WHEN c.k IS NOT NULL THEN c.iso ELSE l.country END AS iso3,
       (n.k IS NOT NULL OR a.k IS NOT NULL OR c.k IS NOT NULL) AS matched
FROM labels l
LEFT JOIN n ON n.k = l.country
LEFT JOIN a ON a.k = l.country
LEFT JOIN n c ON c.k = split_part(l.country, ',', 1)
"""

# Shared DuckDB fragment: earliest-occurrence keyword tagging of fuel labels.
RECODE_FUELS_SQL = r"""
WITH labels AS (
  SELECT DISTINCT fuel_label,
         lower(regexp_replace(replace(fuel_label, '$', 'dollars'), '[^A-z0-9\s]', ' ', 'g')) AS norm
  FROM plants WHERE fuel_label IS NOT NULL),
terms AS (
  SELECT DISTINCT code, ordinal,
         lower(regexp_replace(replace(t, '$', 'dollars'), '[^A-z0-9\s]', ' ', 'g')) AS term
  FROM (SELECT code, ordinal, unnest(list_concat([code, long_name], keywords)) AS t
        FROM term_vocabulary WHERE dimension = 'product' AND code <> 'None') x
  WHERE t IS NOT NULL),
hits AS (
  SELECT l.fuel_label, instr(l.norm, t.term) AS pos, t.ordinal, t.code
  FROM labels l JOIN terms t ON length(t.term) > 0 AND instr(l.norm, t.term) > 0)
SELECT l.fuel_label,
       (SELECT h.code FROM hits h WHERE h.fuel_label = l.fuel_label ORDER BY h.pos, h.ordinal LIMIT 1) AS product
FROM labels l
"""


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plant names and fuel labels with their normalised matching form."""
    plants = read_table(spark, root, "plants", ["plant_name", "fuel_label"])
    texts = plants.select(F.col("plant_name").alias("text")).union(plants.select("fuel_label")) \
        .where(F.col("text").isNotNull()).distinct()
    return texts.select("text", normalize(F.col("text")).alias("normalized"))


def make_plant_codes(spark: SparkSession, root: str) -> DataFrame:
    """Stable entity codes ``PLANT_<NAME>`` from plant names; colliding names share a code."""
    names = read_table(spark, root, "plants", ["plant_name"]).where(F.col("plant_name").isNotNull()).distinct()
    return names.select("plant_name", make_code(F.col("plant_name"), "PLANT_").alias("code"))


def country_iso3(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct country label of the register with its ISO alpha-3 code and a match flag."""
    labels = read_table(spark, root, "plants", ["country"]).where(F.col("country").isNotNull()).distinct()
    return resolve_country(labels, "country", read_table(spark, root, "areas"))


def fuel_products(plants: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(fuel_label, product): each distinct fuel label tagged with the product whose term occurs
    earliest in the normalised label; null when nothing matches."""
    labels = plants.select("fuel_label").where(F.col("fuel_label").isNotNull()).distinct()
    return tag_texts(labels, "fuel_label", vocabulary, ["product"], rule="earliest")


def recode_fuels(spark: SparkSession, root: str) -> DataFrame:
    """Map each distinct fuel label of the register to a product code."""
    return fuel_products(read_table(spark, root, "plants", ["fuel_label"]), read_table(spark, root, "term_vocabulary"))


def enriched_register(plants: DataFrame, vocabulary: DataFrame, areas: DataFrame, small: bool | None = None) -> DataFrame:
    """The plant register with ``product`` (recoded fuel) and ``iso3`` / ``country_matched``.

    Labels are resolved once per distinct value and joined back. One bounded count on the
    register proves the size of everything derived from it (distinct labels cannot outnumber
    register rows), so the label tables are broadcast without further counting jobs.
    """
    if small is None:
        small = has_at_most(plants, REGISTER_BROADCAST_ROWS)
    products = fuel_products(plants, vocabulary)
    countries = resolve_country(plants.select("country").where(F.col("country").isNotNull()).distinct(),
                                "country", areas, out="iso3", matched="country_matched", small=small)
    return plants.join(broadcast_if_small(products, small=small), "fuel_label", "left") \
        .join(broadcast_if_small(countries, small=small), "country", "left")


def register_members(plants: DataFrame, areas: DataFrame) -> DataFrame:
    """Dimension members (code, category, long_name) of all plants, their regions and the areas. Names that
    give one code make one member, under the first name."""
    named = lambda df, column, prefix, category: df.select(
        make_code(F.col(column), prefix).alias("code"), F.lit(category).alias("category"), F.col(column).alias("long_name"))
    members = named(plants, "plant_name", "PLANT_", "plant").unionAll(named(plants, "region", "REGION_", "region")).unionAll(
        areas.select("code", F.lit("area").alias("category"), "long_name"))
    return members.where("code is not null").groupBy("code", "category").agg(F.min("long_name").alias("long_name"))


def reference_entities(spark: SparkSession, root: str) -> DataFrame:
    """Load plants, regions and areas into the entity dimension, without any facts; returns it."""
    members = register_members(read_table(spark, root, "plants", ["plant_name", "region"]), read_table(spark, root, "areas"))
    return sinks.add_members(members, run_folder(spark, "entities"))
