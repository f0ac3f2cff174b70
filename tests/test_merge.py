"""Loads: merges keep ids and never delete, a load is idempotent, the
integrity gate refuses a broken catalog, versions publish atomically."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.fixtures import edge_catalog
from tests.test_ingest import golden_sheet
from vitrina.operators import ingest, merge
from vitrina.sources.tables import Catalog, read_catalog, read_sheet_rows


def _load(stored, sheet):
    return merge.merge_load(stored, ingest.Staged(sheet).persisted()).persisted()


def test_stored_ids_survive(spark, sf001):
    stored = read_catalog(spark, sf001)
    result = _load(stored, read_sheet_rows(spark, sf001))
    kept = result.entities.where(~F.col("inserted")).select("name", "id")
    assert rows_of(kept) == rows_of(stored.entities.select("name", "id"))
    new_ids = result.objects.where("inserted").select("id")
    assert new_ids.join(stored.objects.select("id"), "id").count() == 0


def test_upserts_overwrite_with_null(spark):
    cat = edge_catalog(spark)
    sheet = golden_sheet(spark).withColumn("c1", F.regexp_replace("c1", "Насос", "Drill"))
    result = _load(cat, sheet)
    chars = {(r.entity, r.name): (r.data_type, r.unit) for r in result.characteristics.collect()}
    assert chars[("Drill", "power")] == (None, "W")          # not named: unchanged
    assert chars[("Drill", "Цвет")] == ("текст", None)       # new, NULL unit
    drill = [r for r in result.entities.collect() if r.name == "Drill"][0]
    new_sub = [r.id for r in result.subcategories.collect()
               if (r.category, r.name) == ("Техника", "Насосы")]
    assert (drill.id, drill.category, drill.subcategory_id) == (1, "Техника", new_sub[0])


def test_new_row_whose_id_is_taken_gets_another(spark):
    cat = edge_catalog(spark)
    sheet = golden_sheet(spark)
    new = [r for r in _load(cat, sheet).categories.collect() if r.inserted][0]
    taken = spark.createDataFrame([(new.id, "Garden")], cat.categories.schema)
    crowded = Catalog(**{**cat.tables(), "categories": cat.categories.unionByName(taken)})
    result = _load(crowded, sheet)
    ids = {r.name: r.id for r in result.categories.collect()}
    assert ids["Garden"] == new.id and len(set(ids.values())) == len(ids)
    once = result.catalog(crowded)
    assert ids[new.name] in {r.category_id for r in once.subcategories.collect()}
    again = _load(once, sheet)
    assert {r.name: r.id for r in again.categories.collect()} == ids


def test_metadata_follows_the_characteristic_of_the_stored_value(spark):
    """A variant of one family may hold a value of another family's attribute."""
    cat = edge_catalog(spark)
    foreign = spark.createDataFrame([(6, 4, 1, "7")], cat.object_values.schema)
    cat = Catalog(**{**cat.tables(), "object_values": cat.object_values.unionByName(foreign)})
    rows = _load(cat, golden_sheet(spark)).result_rows(cat).where("object = '50% off'").collect()
    assert [(r.entity, r.characteristic, r.value, r.unit, r.status) for r in rows] == [
        ("Loose", "power", "7", "W", "kept")]


def workbooks(spark):
    """Three workbooks made up for the test; each changes some values, units and places of the last."""
    from datetime import datetime

    base = golden_sheet(spark, "a.xlsx")
    second = (golden_sheet(spark, "b.xlsx").withColumn("received_at", F.lit(datetime(2026, 3, 2)))
              .withColumn("c8", F.when(F.col("row_no") == 16, F.lit("чёрный")).otherwise(F.col("c8")))
              .withColumn("c14", F.when(F.col("row_no") == 15, F.lit("Офис")).otherwise(F.col("c14")))
              .withColumn("c10", F.when(F.col("row_no") == 9, F.lit(None)).otherwise(F.col("c10"))))
    third = (golden_sheet(spark, "c.xlsx").withColumn("received_at", F.lit(datetime(2026, 3, 3)))
             .where(F.col("row_no") <= 12).withColumn("c1", F.regexp_replace("c1", "Насос", "Drill"))
             .withColumn("c11", F.when(F.col("row_no") == 8, F.lit("Помпы")).otherwise(F.col("c11"))))
    return [base, second, third]


def test_stored_values_that_get_another_text_are_marked(spark):
    keys = "entity string, object string, characteristic string"
    stored = spark.createDataFrame([("e", "o", c, i, v, i) for i, (c, v) in enumerate([("a", "x"), ("b", "y"), ("c", None)])],
                                   f"{keys}, id long, value string, characteristic_id long")
    staged = spark.createDataFrame([("e", "o", c, v) for c, v in [("a", "x"), ("b", "z"), ("d", "n")]], f"{keys}, value string")
    assert {r.characteristic: r.changed for r in merge.upsert_values(stored, staged, stored).collect()} == {
        "a": False, "b": True, "c": False, "d": False}
