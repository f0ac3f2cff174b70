"""Nested product documents: one per family, its variants and their values.

Documents are built bottom-up with aggregates: values fold into one map per
object, objects into one array per entity. Any restriction (a category, a
filter, a cart) is applied as a semi-join on ids *before* nesting, because
Catalyst cannot push a predicate through ``collect_list``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions import text
from vitrina.operators import ordered
from vitrina.operators.views import (entity_taxonomy, object_rows, unique_objects,
                                     valued_rows, with_children)
from vitrina.session import materialize, work_dir
from vitrina.sources.tables import Catalog

def empty_map():
    return F.map_from_arrays(
        F.array().cast("array<bigint>"),
        F.array().cast("array<struct<name:string,value:string,unit:string>>"))


def empty_characteristics():
    return F.array().cast("array<struct<id:bigint,name:string,data_type:string,unit:string>>")


def empty_objects():
    return F.array().cast(
        "array<struct<id:bigint,name:string,characteristics_info:"
        "map<bigint,struct<name:string,value:string,unit:string>>>>")


def _shown(value: Column) -> Column:
    return value.isNotNull() & (value != F.lit(""))


def attribute_maps(cat: Catalog, objects: DataFrame | None = None) -> DataFrame:
    """object_id -> map(characteristic_id -> (name, value, unit)) over
    declared characteristics with a shown value; '' for a missing unit.
    Objects without such values are absent here (callers default to {})."""
    rows = valued_rows(cat, objects).where(F.col("characteristic_name").isNotNull()
                                           & _shown(F.col("value")))
    entry = F.struct(
        F.col("characteristic_id").alias("key"),
        F.struct(F.col("characteristic_name").alias("name"), F.col("value").alias("value"),
                 text.blank_if_null("unit").alias("unit")).alias("value"))
    return rows.groupBy("object_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("characteristics_info"))


def stored_objects(cat: Catalog) -> DataFrame:
    """Distinct objects whose entity is stored: object_id, entity_id, object_name."""
    ents = cat.entities.select(F.col("id").alias("entity_id"))
    return (unique_objects(cat)
            .select(F.col("id").alias("object_id"), "entity_id",
                    F.col("name").alias("object_name"))
            .join(ents, "entity_id", "left_semi"))


def object_attribute_maps(cat: Catalog) -> DataFrame:
    objs = stored_objects(cat)
    return (objs.join(attribute_maps(cat), "object_id", "left")
            .select("object_id", "entity_id",
                    F.coalesce("characteristics_info", empty_map()).alias("characteristics_info")))


def _characteristic_item() -> Column:
    return F.struct(F.col("characteristic_id").alias("id"),
                    F.col("characteristic_name").alias("name"),
                    text.blank_if_null("data_type").alias("data_type"),
                    text.blank_if_null("unit").alias("unit"))


def valued_characteristics(cat: Catalog, objects: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group of ``objects`` (object_id plus keys), the distinct
    declared characteristics reached through the objects' value rows, sorted
    by id. De-duplication happens before collecting, map-side."""
    rows = (valued_rows(cat, objects).where(F.col("characteristic_name").isNotNull())
            .join(objects.select("object_id", *keys), "object_id", "inner")
            .dropDuplicates([*keys, "characteristic_id"]))
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(_characteristic_item())).alias("characteristics"))


def entity_valued_characteristics(cat: Catalog) -> DataFrame:
    objs = unique_objects(cat).select(F.col("id").alias("object_id"), "entity_id")
    per_entity = valued_characteristics(cat, objs, ["entity_id"])
    ents = cat.entities.select(F.col("id").alias("entity_id"))
    return (ents.join(per_entity, "entity_id", "left")
            .select("entity_id", F.coalesce("characteristics", empty_characteristics())
                    .alias("characteristics")))


def _by_name_then_id(a: Column, b: Column) -> Column:
    return (F.when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1)
            .when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0))


def nest_objects(objects_with_maps: DataFrame, keys: list[str],
                 details: Sequence[str] = ()) -> DataFrame:
    """Group (keys, object_id, object_name, details, characteristics_info) rows
    into a name-ordered array of (id, name, details, characteristics_info) per key."""
    item = F.struct(F.col("object_id").alias("id"), F.col("object_name").alias("name"), *details,
                    F.col("characteristics_info").alias("characteristics_info"))
    return objects_with_maps.groupBy(*keys).agg(
        F.array_sort(F.collect_list(item), _by_name_then_id).alias("objects"))


def objects_with_maps(cat: Catalog, objects: DataFrame) -> DataFrame:
    maps = attribute_maps(cat, objects)
    return (objects.join(maps, "object_id", "left")
            .withColumn("characteristics_info",
                        F.coalesce("characteristics_info", empty_map())))


def entity_documents(cat: Catalog, entity_ids: DataFrame | None = None) -> DataFrame:
    """One document per stored entity (or per entity in ``entity_ids``)."""
    et = entity_taxonomy(cat)
    objs = unique_objects(cat).select(F.col("id").alias("object_id"), "entity_id",
                                      F.col("name").alias("object_name"))
    if entity_ids is not None:
        ids = entity_ids.select("entity_id")
        et = et.join(ids, "entity_id", "left_semi")
        objs = objs.join(ids, "entity_id", "left_semi")
    nested = nest_objects(objects_with_maps(cat, objs), ["entity_id"])
    chars = valued_characteristics(cat, objs, ["entity_id"])
    return (et.join(chars, "entity_id", "left").join(nested, "entity_id", "left")
            .select(F.col("entity_id").alias("id"), F.col("entity_name").alias("name"),
                    text.blank_if_null("category").alias("category"),
                    text.blank_if_null("subcategory").alias("subcategory"),
                    F.coalesce("characteristics", empty_characteristics()).alias("characteristics"),
                    F.coalesce("objects", empty_objects()).alias("objects")))


def documents_json(documents: DataFrame) -> DataFrame:
    """(entity_id, document): each document as JSON with every id, also in
    arrays and as map keys, written as a decimal string (ids exceed 2^53)."""
    chars = F.transform("characteristics", lambda c: F.struct(
        c["id"].cast("string").alias("id"), c["name"].alias("name"),
        c["data_type"].alias("data_type"), c["unit"].alias("unit")))
    objs = F.transform("objects", lambda o: F.struct(
        o["id"].cast("string").alias("id"), o["name"].alias("name"),
        F.transform_keys(o["characteristics_info"], lambda k, v: k.cast("string"))
        .alias("characteristics_info")))
    doc = F.struct(F.col("id").cast("string").alias("id"), "name", "category", "subcategory",
                   chars.alias("characteristics"), objs.alias("objects"))
    return documents.select(F.col("id").alias("entity_id"), F.to_json(doc).alias("document"))


def write_documents_jsonl(documents: DataFrame, path: str) -> None:
    """Write one JSON document per line into a folder of text files."""
    documents_json(documents).select("document").write.mode("errorifexists").text(path)


def read_documents_jsonl(spark, path: str) -> DataFrame:
    docs = spark.read.text(path)
    return docs.select(F.get_json_object("value", "$.id").cast("long").alias("entity_id"),
                       F.col("value").alias("document"))


def ordered_listing(cat: Catalog) -> DataFrame:
    """Display positions: entities by (name, id) over the whole catalog,
    objects by (name, id) within their entity; one NULL-object row per
    entity without objects."""
    ents = cat.entities.select(F.col("id").alias("entity_id"), F.col("name").alias("entity_name"))
    ent_pos = ordered.positions(ents, [], ["entity_name", "entity_id"], "entity_position")
    objs = stored_objects(cat)
    obj_pos = ordered.positions(objs, ["entity_id"], ["object_name", "object_id"],
                                "object_position")
    return (with_children(ent_pos, obj_pos.select("entity_id", "object_id", "object_position"),
                          "entity_id")
            .select("entity_id", "object_id", "entity_position", "object_position"))


def value_display(cat: Catalog) -> DataFrame:
    """Rendered value with its unit, and whether it is a link, for every
    shown value of a declared characteristic."""
    rows = object_rows(cat).where(F.col("characteristic_name").isNotNull()
                                  & _shown(F.col("value")))
    return rows.select("object_id", "characteristic_id",
                       text.display_value("value", "unit").alias("display"),
                       text.is_link("value").alias("is_link"))


def landing_documents(cat: Catalog, selection: DataFrame) -> DataFrame:
    """Documents of the entities under the selected (category, subcategory);
    all documents when either half of the selection is NULL.

    ``selection`` is a global aggregate, so it has exactly one row; that
    proven bound is what allows broadcasting it.
    """
    sel = F.broadcast(selection.select(F.col("category").alias("sel_category"),
                                       F.col("subcategory").alias("sel_subcategory")))
    et = entity_taxonomy(cat)
    cond = (F.col("sel_category").isNull() | F.col("sel_subcategory").isNull()
            | ((et["category"] == F.col("sel_category"))
               & (et["subcategory"] == F.col("sel_subcategory"))))
    ids = et.join(sel, cond, "left_semi").select("entity_id")
    return entity_documents(cat, ids)


def documents_for_objects(cat: Catalog, chosen: DataFrame, keys: list[str],
                          details: Sequence[str] = ()) -> DataFrame:
    """Per ``keys`` group (e.g. a session) and entity, a document holding only
    the chosen objects, and only the characteristics those objects carry.

    ``chosen``: keys + object_id + details, which each object then carries.
    Objects must be stored under a stored entity; others drop out. The chosen
    objects are written once, as maps, characteristics and documents all read them.
    """
    objs = stored_objects(cat)
    sel = materialize(chosen.select(*keys, "object_id", *details).distinct().join(objs, "object_id", "inner"),
                      work_dir(chosen.sparkSession, "chosen-objects"))
    nested = nest_objects(objects_with_maps(cat, sel), [*keys, "entity_id"], details)
    chars = valued_characteristics(cat, sel, [*keys, "entity_id"])
    et = entity_taxonomy(cat)
    return (nested.join(chars, [*keys, "entity_id"], "left").join(et, "entity_id", "inner")
            .select(*keys, F.col("entity_id").alias("id"), F.col("entity_name").alias("name"),
                    text.blank_if_null("category").alias("category"),
                    text.blank_if_null("subcategory").alias("subcategory"),
                    F.coalesce("characteristics", empty_characteristics()).alias("characteristics"),
                    "objects"))
