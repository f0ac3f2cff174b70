"""Filter panel: declared characteristics, their distinct values, and how
completely variants fill them."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions import text
from vitrina.operators import ordered
from vitrina.operators.taxonomy import lead_entity
from vitrina.operators.views import standing_values, unique_objects
from vitrina.sources.tables import Catalog

# Binary logarithm of the distinct-count sketch's size; smaller counts are exact.
SKETCH_SIZE = 14
# A number inside a value: up to twelve digits, and six after a point.
_NUMBER = r"-?[0-9]{1,12}(?:\.[0-9]{1,6})?"


def entity_characteristic_names(cat: Catalog) -> DataFrame:
    """Every declared characteristic of every stored entity."""
    ents = cat.entities.select(F.col("id").alias("entity_id"), F.col("name").alias("entity_name"))
    return (cat.entity_characteristics
            .select(F.col("id").alias("characteristic_id"), "entity_id",
                    F.col("name").alias("characteristic_name"))
            .join(ents, "entity_id", "inner")
            .select("entity_id", "entity_name", "characteristic_id", "characteristic_name"))


def _entity_values(cat: Catalog) -> DataFrame:
    """Standing values whose characteristic is declared for the object's own
    entity: entity_id, characteristic_id, object_id, value."""
    objs = unique_objects(cat).select(F.col("id").alias("object_id"), "entity_id")
    decl = cat.entity_characteristics.select(F.col("id").alias("characteristic_id"),
                                             "entity_id")
    return (standing_values(cat, objs).select("object_id", "characteristic_id", "value")
            .join(objs, "object_id", "inner")
            .join(decl, ["characteristic_id", "entity_id"], "inner"))


def facet_values(cat: Catalog) -> DataFrame:
    """Distinct (entity, characteristic, value) triples; NULL and '' included."""
    return _entity_values(cat).select("entity_id", "characteristic_id", "value").distinct()


def facet_panel(cat: Catalog) -> DataFrame:
    """Every declared characteristic with its sorted distinct non-NULL values."""
    vals = (facet_values(cat).where(F.col("value").isNotNull())
            .groupBy("entity_id", "characteristic_id")
            .agg(F.sort_array(F.collect_list("value")).alias("values")))
    names = entity_characteristic_names(cat)
    return (names.join(vals, ["entity_id", "characteristic_id"], "left")
            .select("entity_id", "characteristic_id", F.col("characteristic_name").alias("name"),
                    F.coalesce("values", F.array().cast("array<string>")).alias("values")))


def page_facets(cat: Catalog) -> DataFrame:
    """The filter panel of every category page: that of the page's first family."""
    lead = lead_entity(cat)
    ids = lead.select("entity_id").distinct()
    shown = replace(cat, objects=cat.objects.join(ids, "entity_id", "left_semi"),
                    entity_characteristics=cat.entity_characteristics.join(ids, "entity_id", "left_semi"))
    return (lead.join(facet_panel(shown), "entity_id", "inner")
            .select("category", "subcategory", "entity_id", "entity_name", "characteristic_id",
                    "name", "values"))


def range_facets(cat: Catalog) -> DataFrame:
    """The numbers in each characteristic's values, and how many variants suit each.

    A range suits all numbers from its one end to the other, an open one all on
    its side. The count at a number is that of the ranges begun up to it less
    those that ended before, so no range meets every number inside it.
    """
    def number(pattern: str, group: int = 1) -> Column:
        found = F.regexp_extract("value", f"^{pattern}\\z", group)
        return F.nullif(found, F.lit("")).cast("decimal(18,6)")

    between = f"({_NUMBER}){re.escape(text.RANGE_SEPARATOR)}({_NUMBER})"
    single = number(f"({_NUMBER})")
    ends = _entity_values(cat).select(
        "entity_id", "characteristic_id",
        F.coalesce(number(between), number(f"{text.LOWER_BOUND}({_NUMBER})"), single).alias("low"),
        F.coalesce(number(between, 2), number(f"{text.UPPER_BOUND}({_NUMBER})"), single).alias("high"))
    ends = ends.where("low <= high or (low is null) <> (high is null)")
    marks = ends.select("entity_id", "characteristic_id", F.expr("""inline(array(
        struct(low as stop, 1L as begun, 0L as ended, 0L as open), struct(high as stop, 0L as begun, 1L as ended, bigint(low is null) as open)))"""))
    stops = marks.where("stop is not null").groupBy("entity_id", "characteristic_id", "stop").agg(
        *[F.sum(c).alias(c) for c in ("begun", "ended", "open")])
    placed = ordered.positions(stops, ["characteristic_id"], ["stop"], "_position").withColumn("_step", F.expr("begun - ended"))
    running = ordered.running_total(placed, ["characteristic_id"], "_position", "_step", "_inside")
    from_below = placed.groupBy("characteristic_id").agg(F.sum("open").alias("_open"))
    names = cat.entity_characteristics.select(F.col("id").alias("characteristic_id"), "name", "unit")
    return (running.join(from_below, "characteristic_id").join(names, "characteristic_id")
            .join(cat.entities.select(F.col("id").alias("entity_id")), "entity_id", "left_semi")
            .select("entity_id", "characteristic_id", "name", "unit", "stop",
                    F.expr("_open + _inside + ended").alias("variants")))


def approx_facet_cardinality(cat: Catalog, size: int = SKETCH_SIZE) -> DataFrame:
    """Distinct non-NULL values per characteristic, from one mergeable sketch
    each. The sketch takes hashes, because it leaves out empty strings."""
    value = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    est = _entity_values(cat).groupBy("entity_id", "characteristic_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(value, size)).alias("est"))
    return (entity_characteristic_names(cat).join(est, ["entity_id", "characteristic_id"], "left")
            .select("entity_id", "characteristic_id",
                    F.coalesce("est", F.lit(0)).cast("double").alias("approx_distinct")))


def catalog_completeness(cat: Catalog) -> DataFrame:
    """Per entity: declared characteristics, objects, filled (object,
    characteristic) pairs and the fill ratio."""
    ents = cat.entities.select(F.col("id").alias("entity_id"))
    declared = (entity_characteristic_names(cat).groupBy("entity_id")
                .agg(F.count("*").alias("declared")))
    objects = (unique_objects(cat).groupBy("entity_id").agg(F.count("*").alias("objects")))
    filled = (_entity_values(cat)
              .where(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
              .groupBy("entity_id").agg(F.count("*").alias("filled")))
    out = (ents.join(declared, "entity_id", "left").join(objects, "entity_id", "left")
           .join(filled, "entity_id", "left")
           .select("entity_id",
                   F.coalesce("declared", F.lit(0)).cast("long").alias("declared"),
                   F.coalesce("objects", F.lit(0)).cast("long").alias("objects"),
                   F.coalesce("filled", F.lit(0)).cast("long").alias("filled")))
    denom = F.col("objects") * F.col("declared")
    return out.withColumn("fill_ratio", F.when(denom > 0, F.col("filled") / denom)
                          .cast("double"))
