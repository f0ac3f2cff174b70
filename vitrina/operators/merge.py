"""Merging staged workbook rows into the stored catalog.

Parents are merged before children: categories, subcategories, entities,
characteristics, objects, values. Merges never delete: a stored row either
stays as it is, or (for upserts) takes the incoming columns while keeping
its id. New rows get ids from their natural-key path, so loading the same
workbooks again reproduces the same catalog. Every step is a join on
natural keys; no row is looked up one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.text import stable_id
from vitrina.operators.ingest import Staged
from vitrina.sources.tables import Catalog

INSERTED, UPDATED, KEPT = "inserted", "updated", "kept"


def with_new_ids(rows: DataFrame, stored: DataFrame, table: str, *parts: str) -> DataFrame:
    """``rows`` with the ``id`` each gets if it is new, from its natural-key path.

    A row whose id belongs to a stored row or to another of ``rows`` gets a
    second hash of the same path instead. Only the new rows go through a
    window; of the stored table only ids are read.
    """
    taken = stored.select("id").distinct().withColumn("_taken", F.lit(True))
    shared = F.count("*").over(Window.partitionBy("id")) > 1
    return (rows.withColumn("id", stable_id(table, *parts)).withColumn("_shared", shared).join(taken, "id", "left")
            .withColumn("id", F.when(F.col("_shared") | F.col("_taken"), stable_id(table, *parts, F.lit("second")))
                        .otherwise(F.col("id"))).drop("_shared", "_taken"))


def merge_categories(stored: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(name, id, inserted): stored categories plus new staged names."""
    old = stored.select("name", "id", F.lit(False).alias("inserted"))
    new = (taxonomy.where(F.col("level") == "category").select(F.col("category").alias("name"))
           .distinct().join(stored.select("name"), "name", "left_anti"))
    return old.unionByName(with_new_ids(new, stored, "categories", "name")
                           .select("name", "id", F.lit(True).alias("inserted")))


def merge_subcategories(stored: DataFrame, categories: DataFrame,
                        taxonomy: DataFrame) -> DataFrame:
    """(category, name, id, category_id, inserted): stored subcategories with
    their parent's name, plus staged pairs under a known parent."""
    parents = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    old = (stored.join(parents, "category_id", "left")
           .select("category", "name", "id", "category_id", F.lit(False).alias("inserted")))
    pairs = (taxonomy.where((F.col("level") == "subcategory") & F.col("category").isNotNull())
             .select("category", F.col("subcategory").alias("name")).distinct())
    new = (pairs.join(parents, "category", "inner")
           .join(stored.select("category_id", "name"), ["category_id", "name"], "left_anti"))
    return old.unionByName(with_new_ids(new, stored, "subcategories", "category", "name")
                           .select("category", "name", "id", "category_id", F.lit(True).alias("inserted")))


def resolve_subcategory(entities: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Staged entities with the id of the subcategory named by both names."""
    subs = subcategories.select(F.col("category").alias("_c"), F.col("name").alias("_s"),
                                F.col("id").alias("subcategory_id"))
    cond = (entities["category"] == subs["_c"]) & (entities["subcategory"] == subs["_s"])
    return (entities.join(subs, cond, "left")
            .select("entity", "category", "subcategory", "subcategory_id"))


def upsert_entities(stored: DataFrame, staged: DataFrame, subcategories: DataFrame) -> DataFrame:
    """(name, id, description, category, subcategory, subcategory_id, inserted)."""
    linked = with_new_ids(resolve_subcategory(staged, subcategories), stored, "entities", "entity")
    incoming = linked.select(
        F.col("entity").alias("name"), F.col("id").alias("_new_id"), F.col("category").alias("_category"),
        F.col("subcategory").alias("_subcategory"), F.col("subcategory_id").alias("_sub_id"),
        F.lit(True).alias("_staged"))
    j = stored.join(incoming, "name", "full_outer")
    staged_row = F.col("_staged").isNotNull()
    is_new = F.col("id").isNull()
    return j.select(
        "name",
        F.coalesce("id", "_new_id").alias("id"),
        F.col("description"),
        F.when(staged_row, F.col("_category")).otherwise(F.col("category")).alias("category"),
        F.when(staged_row, F.col("_subcategory")).otherwise(F.col("subcategory")).alias("subcategory"),
        F.when(staged_row, F.col("_sub_id")).otherwise(F.col("subcategory_id")).alias("subcategory_id"),
        is_new.alias("inserted"))


def _entity_names(entities: DataFrame) -> DataFrame:
    return entities.select(F.col("id").alias("entity_id"), F.col("name").alias("entity"))


def upsert_characteristics(stored: DataFrame, stored_entities: DataFrame,
                           staged: DataFrame) -> DataFrame:
    """(entity, name, id, data_type, unit, inserted); staged data type and
    unit overwrite, NULL included."""
    old = stored.join(_entity_names(stored_entities), "entity_id", "inner").select(
        "entity", "name", "id", "data_type", "unit")
    named = with_new_ids(staged, stored, "entity_characteristics", "entity", "characteristic")
    incoming = named.select("entity", F.col("characteristic").alias("name"), F.col("id").alias("_new_id"),
                             F.col("data_type").alias("_dt"), F.col("unit").alias("_unit"),
                             F.lit(True).alias("_staged"))
    j = old.join(incoming, ["entity", "name"], "full_outer")
    staged_row = F.col("_staged").isNotNull()
    is_new = F.col("id").isNull()
    return j.select(
        "entity", "name",
        F.coalesce("id", "_new_id").alias("id"),
        F.when(staged_row, F.col("_dt")).otherwise(F.col("data_type")).alias("data_type"),
        F.when(staged_row, F.col("_unit")).otherwise(F.col("unit")).alias("unit"),
        is_new.alias("inserted"))


def merge_objects(stored: DataFrame, stored_entities: DataFrame, staged: DataFrame) -> DataFrame:
    """(entity, name, id, inserted): get-or-create objects by (entity, name)."""
    old = (stored.dropDuplicates(["id"]).join(_entity_names(stored_entities), "entity_id", "inner")
           .select("entity", "name", "id", F.lit(False).alias("inserted")))
    new = (staged.select("entity", F.col("object").alias("name")).distinct()
           .join(old.select("entity", "name"), ["entity", "name"], "left_anti"))
    return old.unionByName(with_new_ids(new, stored, "objects", "entity", "name")
                           .select("entity", "name", "id", F.lit(True).alias("inserted")))


def stored_value_names(cat: Catalog) -> DataFrame:
    """Stored values by (entity, object, characteristic) names, with ids; the
    largest value id stands where a name triple has several rows."""
    objs = cat.objects.dropDuplicates(["id"]).select(
        F.col("id").alias("object_id"), "entity_id", F.col("name").alias("object"))
    chars = cat.entity_characteristics.select(F.col("id").alias("characteristic_id"),
                                              F.col("name").alias("characteristic"))
    rows = (cat.object_values.join(objs, "object_id", "inner")
            .join(_entity_names(cat.entities), "entity_id", "inner")
            .join(chars, "characteristic_id", "inner"))
    top = F.max(F.struct(F.col("id"), F.col("value"), F.col("object_id"),
                         F.col("characteristic_id"))).alias("t")
    return (rows.groupBy("entity", "object", "characteristic").agg(top)
            .select("entity", "object", "characteristic", F.col("t.id").alias("id"),
                    F.col("t.value").alias("value"), F.col("t.object_id").alias("object_id"),
                    F.col("t.characteristic_id").alias("characteristic_id")))


def upsert_values(stored_names: DataFrame, staged: DataFrame, stored: DataFrame) -> DataFrame:
    """(entity, object, characteristic, value, status, changed, id, characteristic_id):
    staged values overwrite; stored values absent from the load survive as
    'kept'. ``changed`` tells whether a stored value gets another text. A new
    value has no characteristic_id yet."""
    keys = ["entity", "object", "characteristic"]
    incoming = with_new_ids(staged, stored, "object_values", *keys).select(
        *keys, F.col("id").alias("_new_id"), F.col("value").alias("_value"), F.lit(True).alias("_staged"))
    j = stored_names.select(*keys, "id", "value", "characteristic_id").join(incoming, keys, "full_outer")
    staged_row = F.col("_staged").isNotNull()
    status = (F.when(F.col("id").isNull(), F.lit(INSERTED))
              .when(staged_row, F.lit(UPDATED)).otherwise(F.lit(KEPT)))
    return j.select(
        *keys, F.when(staged_row, F.col("_value")).otherwise(F.col("value")).alias("value"),
        status.alias("status"),
        (F.col("id").isNotNull() & staged_row & ~F.col("value").eqNullSafe(F.col("_value"))).alias("changed"),
        F.coalesce("id", "_new_id").alias("id"),
        "characteristic_id")


@dataclass
class MergeResult:
    """Every intermediate of one incremental load, as lazy DataFrames."""

    staged: Staged
    categories: DataFrame
    subcategories: DataFrame
    entities: DataFrame
    characteristics: DataFrame
    objects: DataFrame
    values: DataFrame

    _TABLES = ("categories", "subcategories", "entities", "characteristics", "objects", "values")

    def persisted(self) -> "MergeResult":
        """The same load with merged tables kept in executor memory."""
        from pyspark import StorageLevel

        return MergeResult(self.staged, *[getattr(self, n).persist(StorageLevel.MEMORY_AND_DISK)
                                          for n in self._TABLES])

    def unpersist(self) -> None:
        for n in self._TABLES:
            getattr(self, n).unpersist()

    def materialized(self, root: str) -> "MergeResult":
        """The same load with every merged table written once under ``root``."""
        from vitrina.session import materialize

        return MergeResult(
            self.staged,
            *[materialize(getattr(self, n), f"{root}/{n}") for n in self._TABLES])

    def result_rows(self, stored: Catalog) -> DataFrame:
        """Upserted values with their characteristic's data type and unit and
        their entity's taxonomy, all as they are after the load. A stored
        value may use a characteristic that another entity declares."""
        own = self.characteristics.select("entity", F.col("name").alias("characteristic"),
                                          F.col("id").alias("_own"))
        metadata = (self.catalog(stored).entity_characteristics.dropDuplicates(["id"])
                    .select(F.col("id").alias("characteristic_id"), "data_type", "unit"))
        ents = self.entities.select(F.col("name").alias("entity"), "category", "subcategory")
        return (self.values.join(own, ["entity", "characteristic"], "left")
                .withColumn("characteristic_id", F.coalesce("characteristic_id", "_own"))
                .join(metadata, "characteristic_id", "left").join(ents, "entity", "left")
                .select("entity", "object", "characteristic", "value", "status", "data_type",
                        "unit", "category", "subcategory"))

    def catalog(self, stored: Catalog) -> Catalog:
        """The merged six tables, ready to publish. Stored rows are never
        dropped, orphans included; upserted columns change in place."""
        cats = self.categories.select("id", "name")
        subs = self.subcategories.select("id", "category_id", "name")
        ents = self.entities.select("id", "name", "description", "category", "subcategory",
                                    "subcategory_id")
        ent_ids = self.entities.select(F.col("id").alias("entity_id"), F.col("name").alias("entity"))
        char_rows = self.characteristics.join(ent_ids, "entity", "inner").select(
            "id", "entity_id", "name", "data_type", "unit")
        orphan_chars = stored.entity_characteristics.join(char_rows.select("id"), "id", "left_anti")
        obj_rows = self.objects.join(ent_ids, "entity", "inner").select("id", "entity_id", "name")
        orphan_objs = stored.objects.dropDuplicates(["id"]).join(obj_rows.select("id"), "id",
                                                                 "left_anti")
        objs_by_name = obj_rows.select(F.col("id").alias("object_id"), "entity_id",
                                       F.col("name").alias("object"))
        chars_by_name = char_rows.select(F.col("id").alias("characteristic_id"), "entity_id",
                                         F.col("name").alias("characteristic"))
        new_vals = (self.values.where(F.col("status") == INSERTED).drop("characteristic_id")
                    .join(ent_ids, "entity", "inner")
                    .join(objs_by_name, ["entity_id", "object"], "inner")
                    .join(chars_by_name, ["entity_id", "characteristic"], "inner")
                    .select("id", "object_id", "characteristic_id", "value"))
        changed = (self.values.where(F.col("status") == UPDATED)
                   .select("id", F.col("value").alias("_new"), F.lit(True).alias("_changed")))
        old_vals = (stored.object_values.dropDuplicates(["id"]).join(changed, "id", "left")
                    .select("id", "object_id", "characteristic_id",
                            F.when(F.col("_changed"), F.col("_new"))
                            .otherwise(F.col("value")).alias("value")))
        return Catalog(categories=cats, subcategories=subs, entities=ents,
                       entity_characteristics=char_rows.unionByName(orphan_chars),
                       objects=obj_rows.unionByName(orphan_objs),
                       object_values=old_vals.unionByName(new_vals))


def merge_taxonomy(stored: Catalog, taxonomy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged categories and subcategories, with unique ids."""
    cats = merge_categories(stored.categories, taxonomy)
    return cats, merge_subcategories(stored.subcategories, cats, taxonomy)


def merge_load(stored: Catalog, staged: Staged) -> MergeResult:
    """One incremental load of staged workbooks into the stored catalog."""
    cats, subs = merge_taxonomy(stored, staged.taxonomy)
    ents = upsert_entities(stored.entities, staged.entities, subs)
    chars = upsert_characteristics(stored.entity_characteristics, stored.entities, staged.characteristics)
    objs = merge_objects(stored.objects, stored.entities, staged.objects)
    vals = upsert_values(stored_value_names(stored), staged.values, stored.object_values)
    return MergeResult(staged, cats, subs, ents, chars, objs, vals)


def load_change_summary(stored: Catalog, merged: MergeResult) -> DataFrame:
    """Per table: rows the load inserts, stored rows it changes, and stored
    rows it leaves as they were."""

    def flags(df: DataFrame, table: str, changed=None) -> DataFrame:
        ch = F.lit(False) if changed is None else changed
        return df.agg(
            F.count_if(F.col("inserted")).alias("inserted"),
            F.count_if(~F.col("inserted") & ch).alias("updated"),
            F.count_if(~F.col("inserted") & ~ch).alias("unchanged"),
        ).select(F.lit(table).alias("table_name"), "*")

    def differs(a: str, b: str):
        return ~F.col(a).eqNullSafe(F.col(b))

    old_e = stored.entities.select("id", F.col("category").alias("_c"),
                                   F.col("subcategory").alias("_s"),
                                   F.col("subcategory_id").alias("_i"))
    ents = merged.entities.join(old_e, "id", "left")
    old_c = stored.entity_characteristics.select("id", F.col("data_type").alias("_d"),
                                                 F.col("unit").alias("_u"))
    chars = merged.characteristics.join(old_c, "id", "left")
    vals = merged.values.withColumn("inserted", F.col("status") == INSERTED)
    parts = [
        flags(merged.categories, "categories"),
        flags(merged.subcategories, "subcategories"),
        flags(ents, "entities", differs("category", "_c") | differs("subcategory", "_s")
              | differs("subcategory_id", "_i")),
        flags(chars, "entity_characteristics", differs("data_type", "_d") | differs("unit", "_u")),
        flags(merged.objects, "objects"),
        flags(vals, "object_values", F.col("changed")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", *[F.col(c).cast("long").alias(c)
                                      for c in ("inserted", "updated", "unchanged")])


def load_counts(merged: MergeResult) -> DataFrame:
    """Total characteristic and value rows after the load."""
    return (merged.characteristics.agg(F.count("*").alias("row_count"))
            .select(F.lit("entity_characteristics").alias("table_name"), "row_count")
            .unionByName(merged.values.agg(F.count("*").alias("row_count"))
                         .select(F.lit("object_values").alias("table_name"), "row_count")))


def full_catalog(staged: Staged) -> Catalog:
    """A new catalog built from staged rows alone (a full reload)."""
    taxonomy = staged.taxonomy
    cats = (taxonomy.where(F.col("level") == "category")
            .select(F.col("category").alias("name")).distinct()
            .select(stable_id("categories", "name").alias("id"), "name"))
    named_cats = cats.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    subs_named = (taxonomy.where((F.col("level") == "subcategory") & F.col("category").isNotNull())
                  .select("category", F.col("subcategory").alias("name")).distinct()
                  .join(named_cats, "category", "inner")
                  .select(stable_id("subcategories", "category", "name").alias("id"),
                          "category_id", "category", "name"))
    ents = (resolve_subcategory(staged.entities, subs_named)
            .select(stable_id("entities", "entity").alias("id"), F.col("entity").alias("name"),
                    F.lit(None).cast("string").alias("description"), "category", "subcategory",
                    "subcategory_id"))
    chars = staged.characteristics.select(
        stable_id("entity_characteristics", "entity", "characteristic").alias("id"),
        stable_id("entities", "entity").alias("entity_id"),
        F.col("characteristic").alias("name"), "data_type", "unit")
    objs = staged.objects.select(stable_id("objects", "entity", "object").alias("id"),
                                 stable_id("entities", "entity").alias("entity_id"),
                                 F.col("object").alias("name"))
    vals = staged.values.select(
        stable_id("object_values", "entity", "object", "characteristic").alias("id"),
        stable_id("objects", "entity", "object").alias("object_id"),
        stable_id("entity_characteristics", "entity", "characteristic").alias("characteristic_id"),
        "value")
    return Catalog(categories=cats, subcategories=subs_named.select("id", "category_id", "name"),
                   entities=ents, entity_characteristics=chars, objects=objs, object_values=vals)


def stable_catalog_ids(staged: Staged) -> DataFrame:
    """(table_name, natural_key, id) for every staged catalog row."""
    from vitrina.functions.text import natural_key

    def rows(df: DataFrame, table: str, *parts: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"),
                         natural_key(*parts).alias("natural_key"),
                         stable_id(table, *parts).alias("id"))

    tax = staged.taxonomy
    parts = [
        rows(tax.where(F.col("level") == "category"), "categories", "category"),
        rows(tax.where(F.col("level") == "subcategory"), "subcategories", "category", "subcategory"),
        rows(staged.entities, "entities", "entity"),
        rows(staged.characteristics, "entity_characteristics", "entity", "characteristic"),
        rows(staged.objects, "objects", "entity", "object"),
        rows(staged.values, "object_values", "entity", "object", "characteristic"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def resolve_value_keys(stored: Catalog, values: DataFrame) -> DataFrame:
    """Staged values with the ids of the stored object and characteristic of
    the stored entity of that name; no match, no row."""
    ents = _entity_names(stored.entities)
    objs = stored.objects.dropDuplicates(["id"]).select(
        F.col("id").alias("object_id"), "entity_id", F.col("name").alias("object"))
    chars = stored.entity_characteristics.select(
        F.col("id").alias("characteristic_id"), "entity_id", F.col("name").alias("characteristic"))
    return (values.join(ents, "entity", "inner")
            .join(objs, ["entity_id", "object"], "inner")
            .join(chars, ["entity_id", "characteristic"], "inner")
            .select("entity", "object", "characteristic", "value", "object_id",
                    "characteristic_id"))
