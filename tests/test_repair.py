"""Repair of catalogs made up for the tests, with hand-made expected rows."""

from __future__ import annotations

import json

from tests.conftest import rows_of
from vitrina import schemas
from vitrina.operators import repair
from vitrina.session import work_dir
from vitrina.sources.tables import Catalog

ROWS = {
    "categories": [(1, "Tools"), (4, "Tools"), (2, "Garden")],
    # 11 and 12 become one once their categories are one; 13 has no category.
    "subcategories": [(11, 1, "Saws"), (12, 4, "Saws"), (13, 9, "Lost")],
    "entities": [(21, "Saw", None, "Tools", "Saws", 11), (22, "Axe", None, None, None, 13), (23, "Saw", "old", None, None, 99), (22, "Axe", None, None, None, 13)],
    "entity_characteristics": [(31, 21, "power", None, "W"), (32, 23, "power", "number", "kW"), (33, 77, "gone", None, None)],
    "objects": [(41, 21, "Saw 1"), (42, 23, "Saw 1"), (43, 23, "saw 1"), (44, None, "nameless")],
    # 51 and 52 meet on one variant and characteristic; 53 needs a dropped characteristic, 54 a dropped variant.
    "object_values": [(51, 41, 31, "5"), (52, 42, 32, "6"), (53, 41, 33, "7"), (54, 44, 31, "8"), (55, 43, 31, None)],
}


def broken_catalog(spark) -> Catalog:
    return Catalog(**{n: spark.createDataFrame(rows, schemas.CATALOG_TABLES[n]) for n, rows in ROWS.items()})


def test_references_follow_merged_and_dropped_parents(spark):
    found = repair.repair_catalog(broken_catalog(spark), work_dir(spark, "repair-test"))
    assert {r.id: r.standing_id for r in found.standing.collect()} == {
        1: 4, 4: 4, 2: 2, 11: 12, 12: 12, 13: None, 21: 23, 22: 22, 23: 23, 31: 32, 32: 32, 33: None,
        41: 42, 42: 42, 43: 43, 44: None, 51: 52, 52: 52, 53: None, 54: None, 55: 55}
    now = {name: rows_of(table) for name, table in found.catalog.tables().items()}
    assert now == {
        "categories": [(2, "Garden"), (4, "Tools")], "subcategories": [(12, 4, "Saws")],
        "entities": [(22, "Axe", None, None, None, None), (23, "Saw", "old", None, None, None)],
        "entity_characteristics": [(32, 23, "power", "number", "kW")],
        "objects": [(42, 23, "Saw 1"), (43, 23, "saw 1")], "object_values": [(52, 42, 32, "6"), (55, 43, 32, None)]}
    dropped = {r.id: (r.table_name, r.reason, json.loads(r.stored_row)) for r in found.dropped.collect()}
    assert dropped[44] == ("objects", repair.NO_VALUE, {"id": 44, "name": "nameless"})
    assert dropped[53] == ("object_values", repair.NO_PARENT, {"id": 53, "object_id": 41, "characteristic_id": 33, "value": "7"})
