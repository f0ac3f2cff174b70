"""Category sidebar, category pages and breadcrumbs.

The taxonomy (categories and subcategories) is small and fixed in size;
entities and objects grow with the catalog. Counts are therefore computed
bottom-up: objects are counted per entity with a map-side partial
aggregate, and only those per-entity counts meet the taxonomy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import text
from vitrina.operators import ordered
from vitrina.operators.views import (entity_taxonomy, subcategory_names, unique_objects,
                                     with_children)
from vitrina.sources.tables import Catalog

# Binary logarithm of the distinct-count sketch's size. Counts below half that
# size are exact; larger ones stay well within a few percent.
SKETCH_SIZE = 14


def taxonomy_rows(cat: Catalog) -> DataFrame:
    """Paths category > subcategory > entity > object, empty branches kept."""
    c = cat.categories.select(F.col("id").alias("category_id"))
    s = cat.subcategories.select(F.col("id").alias("subcategory_id"), "category_id")
    e = cat.entities.select(F.col("id").alias("entity_id"), "subcategory_id")
    o = unique_objects(cat).select(F.col("id").alias("object_id"), "entity_id")
    return (c.join(s, "category_id", "left")
            .join(e, "subcategory_id", "left")
            .transform(with_children, o, "entity_id")
            .select("category_id", "subcategory_id", "entity_id", "object_id"))


def _objects_per_subcategory(cat: Catalog) -> DataFrame:
    per_entity = unique_objects(cat).groupBy("entity_id").agg(F.count("*").alias("n"))
    ents = cat.entities.select(F.col("id").alias("entity_id"), "subcategory_id")
    return (per_entity.join(ents, "entity_id", "inner")
            .groupBy("subcategory_id").agg(F.sum("n").alias("n")))


def _childless_categories(cat: Catalog) -> DataFrame:
    subs = cat.subcategories.select(F.col("category_id").alias("id"))
    return cat.categories.join(subs, "id", "left_anti")


def subcategory_counts(cat: Catalog) -> DataFrame:
    """Distinct objects per stored (category, subcategory); empty branches 0;
    a category without subcategories gives one row with NULL subcategory."""
    subs = subcategory_names(cat).where(F.col("category").isNotNull())
    counted = (subs.join(_objects_per_subcategory(cat), "subcategory_id", "left")
               .select("category", "subcategory",
                       F.coalesce("n", F.lit(0)).cast("long").alias("object_count")))
    empty = _childless_categories(cat).select(
        F.col("name").alias("category"), F.lit(None).cast("string").alias("subcategory"),
        F.lit(0).cast("long").alias("object_count"))
    return counted.unionByName(empty)


def _named(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def category_totals(cat: Catalog) -> DataFrame:
    """Per category, the sum over its named subcategories (0 without any)."""
    return (subcategory_counts(cat).groupBy("category")
            .agg(F.sum(F.when(_named("subcategory"), F.col("object_count")).otherwise(F.lit(0)))
                 .cast("long").alias("total")))


def category_tree(cat: Catalog) -> DataFrame:
    """Sidebar tree: per category its position by name, total and the
    (name, count) list of its named subcategories sorted by name."""
    counts = subcategory_counts(cat)
    item = F.when(_named("subcategory"),
                  F.struct(F.col("subcategory").alias("name"),
                           F.col("object_count").alias("count")))
    per_cat = counts.groupBy("category").agg(
        F.sum(F.when(_named("subcategory"), F.col("object_count")).otherwise(F.lit(0)))
        .cast("long").alias("total"),
        F.sort_array(F.collect_list(item)).alias("subcategories"))
    cats = cat.categories.select("id", F.col("name").alias("category"))
    ranked = ordered.positions(cats, [], ["category", "id"], "position", num_slices=1)
    return (ranked.join(per_cat, "category", "left")
            .select("position", F.col("category").alias("name"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("subcategories", F.array().cast(
                        "array<struct<name:string,count:bigint>>")).alias("subcategories")))


def default_selection(cat: Catalog) -> DataFrame:
    """One row: the first non-empty category and, independently, the
    subcategory of the first row with a non-empty subcategory, in
    (category, subcategory) order."""
    counts = subcategory_counts(cat)
    first_cat = F.min(F.when(_named("category"), F.col("category")))
    first_pair = F.min(F.when(_named("subcategory"), F.struct("category", "subcategory")))
    return counts.agg(first_cat.alias("category"),
                      first_pair.getField("subcategory").alias("subcategory"))


def browse_category(cat: Catalog) -> DataFrame:
    """Entities of every stored subcategory with their display position."""
    subs = subcategory_names(cat)
    ents = cat.entities.select(F.col("id").alias("entity_id"),
                               F.col("name").alias("entity_name"), "subcategory_id")
    rows = subs.join(ents, "subcategory_id", "inner")
    ranked = ordered.positions(rows, ["subcategory_id"], ["entity_name", "entity_id"], "position")
    return ranked.select("category", "subcategory", "entity_id", "entity_name", "position")


def lead_entity(cat: Catalog) -> DataFrame:
    """First entity by (name, id) of every subcategory that has entities."""
    subs = subcategory_names(cat)
    first = (cat.entities.where(F.col("subcategory_id").isNotNull())
             .groupBy("subcategory_id")
             .agg(F.min(F.struct(F.col("name").alias("n"), F.col("id").alias("i"))).alias("f")))
    return (subs.join(first, "subcategory_id", "inner")
            .select("category", "subcategory", F.col("f.i").alias("entity_id"),
                    F.col("f.n").alias("entity_name")))


def approx_subcategory_counts(cat: Catalog, size: int = SKETCH_SIZE) -> DataFrame:
    """subcategory_counts from one mergeable distinct-count sketch per
    subcategory."""
    ents = cat.entities.select(F.col("id").alias("entity_id"), "subcategory_id")
    objs = cat.objects.select(F.col("id").alias("object_id"), "entity_id")
    est = (objs.join(ents, "entity_id", "inner").groupBy("subcategory_id")
           .agg(F.theta_sketch_estimate(F.theta_sketch_agg("object_id", size)).alias("est")))
    subs = subcategory_names(cat).where(F.col("category").isNotNull())
    counted = (subs.join(est, "subcategory_id", "left")
               .select("category", "subcategory",
                       F.coalesce("est", F.lit(0)).cast("double").alias("approx_count")))
    empty = _childless_categories(cat).select(
        F.col("name").alias("category"), F.lit(None).cast("string").alias("subcategory"),
        F.lit(0.0).alias("approx_count"))
    return counted.unionByName(empty)


def category_paths(cat: Catalog) -> DataFrame:
    """Breadcrumb label and percent-encoded browse link of every entity."""
    et = entity_taxonomy(cat)
    c = text.blank_if_null("category")
    s = text.blank_if_null("subcategory")
    return et.select(
        "entity_id",
        F.concat(c, F.lit(" > "), s).alias("label"),
        F.concat(F.lit("/filter?category="), text.uri_component(c),
                 F.lit("&subcategory="), text.uri_component(s)).alias("link"))
