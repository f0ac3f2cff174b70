"""Workbooks written from the catalog, and workbooks taken back."""

from __future__ import annotations

from pyspark.sql import functions as F
from tests.fixtures import edge_catalog
from tests.test_merge import workbooks
from vitrina.operators import export
from vitrina.plans import loads
from vitrina.session import work_dir


def test_a_full_load_of_the_export_returns_its_values(spark, data_root):
    target = work_dir(spark, "export-test")
    rows = loads.export_workbooks(spark, str(data_root / "sf0.001"), target)
    assert rows.agg(F.min("row_no")).first()[0] == 6
    assert rows.groupBy("workbook").agg((F.max("row_no") - 5 - F.count("*")).alias("gaps")).where("gaps <> 0").count() == 0
    named = rows.withColumn("c1", F.expr("last(c1, true) over (partition by workbook order by row_no)"))
    exported = {(r.c1, r.c5, r.c8) for r in named.where("c5 is not null").collect()}
    assert exported
    assert {(r.object, r.characteristic, r.value) for r in loads.import_catalog_full(spark, target).collect()} <= exported
    found = {(r.object, r.characteristic) for r in loads.import_catalog_full(spark, target).collect()}
    assert found == {x[:2] for x in exported}


def test_variants_of_other_families_are_left_out(spark):
    cat = edge_catalog(spark)
    assert export.workbook_rows(cat).count() == 0
    assert {r.object_name for r in export.left_out_variants(cat).collect()} == {"D 2", "D 10", "D 3", "50% off"}
