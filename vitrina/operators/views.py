"""Clean views over the stored catalog that every query starts from.

The stored tables are an export with repeated rows, a few value pairs held
twice and dangling references. These views settle that once: a repeated
row counts once, and for an (object, characteristic) pair with several
value rows the one with the largest id stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.sources.tables import Catalog


def unique_objects(cat: Catalog) -> DataFrame:
    """Objects with repeated rows counted once (rows equal in id are copies)."""
    return cat.objects.dropDuplicates(["id"])


def with_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """``parents`` left-joined to ``children`` on ``key``.

    Written as an inner join plus the parents without children: Spark splits a
    skewed side of an inner join, but not the right side of a left join, and
    one family may hold a large share of all variants.
    """
    alone = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(alone, allowMissingColumns=True)


def standing_values(cat: Catalog, objects: DataFrame | None = None) -> DataFrame:
    """One value row per (object, characteristic): the one with the largest id.
    With ``objects`` (a column object_id), only the values of those are read on.

    An aggregate, not a window: Spark keeps a partial max per pair on the
    map side, so a hot object or characteristic does not pile up in a task.
    """
    top = F.max(F.struct("id", "value")).alias("t")
    rows = cat.object_values
    if objects is not None:
        rows = rows.join(objects.select("object_id"), "object_id", "left_semi")
    return (rows.groupBy("object_id", "characteristic_id").agg(top)
            .select(F.col("t.id").alias("id"), "object_id", "characteristic_id",
                    F.col("t.value").alias("value")))


def subcategory_names(cat: Catalog) -> DataFrame:
    """Each stored subcategory with its own and its parent's name (NULL if the
    parent is missing). The taxonomy is small and does not grow with the
    catalog."""
    c = cat.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (cat.subcategories
            .select(F.col("id").alias("subcategory_id"), "category_id",
                    F.col("name").alias("subcategory"))
            .join(c, "category_id", "left"))


def entity_taxonomy(cat: Catalog) -> DataFrame:
    """Every stored entity with category and subcategory names reached
    through subcategory_id; NULL when it is NULL or dangles."""
    names = subcategory_names(cat).select("subcategory_id", "category", "subcategory")
    return (cat.entities
            .select(F.col("id").alias("entity_id"), F.col("name").alias("entity_name"),
                    "subcategory_id")
            .join(names, "subcategory_id", "left")
            .select("entity_id", "entity_name", "category", "subcategory", "subcategory_id"))


def declared_characteristics(cat: Catalog) -> DataFrame:
    return cat.entity_characteristics.select(
        F.col("id").alias("characteristic_id"),
        F.col("entity_id").alias("characteristic_entity_id"),
        F.col("name").alias("characteristic_name"), "data_type", "unit")


def valued_rows(cat: Catalog, objects: DataFrame | None = None) -> DataFrame:
    """Standing value rows with their characteristic looked up by id
    (NULL name, data type and unit when undeclared)."""
    return (standing_values(cat, objects)
            .select("object_id", "characteristic_id", "value")
            .join(declared_characteristics(cat), "characteristic_id", "left"))


FLAT_COLUMNS = ["entity_id", "entity_name", "category", "subcategory", "object_id",
                "object_name", "characteristic_id", "characteristic_name", "data_type",
                "unit", "value"]


def entity_rows(cat: Catalog) -> DataFrame:
    """Flat view rooted at entities: one row per entity, object and value row.

    Entities without objects keep one row with NULL object fields, objects
    without values one row with NULL value fields.
    """
    alone = entity_taxonomy(cat).drop("subcategory_id").join(
        cat.objects.select("entity_id").distinct(), "entity_id", "left_anti")
    return object_rows(cat).unionByName(alone, allowMissingColumns=True)


def object_rows(cat: Catalog) -> DataFrame:
    """The flat view rooted at objects: objects of stored entities only."""
    objs = unique_objects(cat).select(F.col("id").alias("object_id"), "entity_id",
                                      F.col("name").alias("object_name"))
    ents = entity_taxonomy(cat).drop("subcategory_id")
    return (objs.join(ents, "entity_id", "inner")
            .join(valued_rows(cat), "object_id", "left")
            .select(*FLAT_COLUMNS))
