"""Small hand-built inputs with every awkward case the rules name."""

from __future__ import annotations

from datetime import datetime, timedelta

from vitrina import schemas
from vitrina.sources.tables import Catalog


def edge_catalog(spark) -> Catalog:
    """A catalog made up for the test: a childless category, an empty
    subcategory, an entity without objects,
    one without taxonomy, a declared but unused characteristic, and values
    '0', '' and a name with '%'."""
    c = spark.createDataFrame([(1, "Attic"), (2, "Tools")], schemas.CATEGORIES)
    s = spark.createDataFrame([(1, 2, "Drills"), (2, 2, "Saws")], schemas.SUBCATEGORIES)
    e = spark.createDataFrame([(1, "Drill", None, None, None, 1), (2, "Auger", None, None, None, 1),
                               (3, "Loose", None, None, None, None)], schemas.ENTITIES)
    ec = spark.createDataFrame([(1, 1, "power", None, "W"), (2, 1, "color", None, None),
                                (3, 1, "note", None, None), (4, 1, "unused", None, None)],
                               schemas.ENTITY_CHARACTERISTICS)
    o = spark.createDataFrame([(1, 1, "D 2"), (2, 1, "D 10"), (3, 1, "D 3"), (4, 3, "50% off"),
                               (1, 1, "D 2")], schemas.OBJECTS)
    v = spark.createDataFrame([(1, 1, 1, "500"), (2, 1, 2, "red"), (3, 2, 1, "0"), (4, 2, 2, "red"),
                               (5, 2, 3, "")], schemas.OBJECT_VALUES)
    return Catalog(c, s, e, ec, o, v)


def golden_cart_events(spark):
    """One session's requests (made up for the test) with the cart after each."""
    ops = [("set", '{"object_id": "1", "quantity": 9}', 0), ("add", '{"object_id": "1"}', 1),
           ("add", '{"object_id": 1, "quantity": 2}', 3), ("add", '{"object_id": "2", "quantity": 4}', 7),
           ("set", '{"object_id": "1", "quantity": 5}', 9), ("remove", '{"object_id": "2"}', 5),
           ("set", '{"object_id": "2", "quantity": 8}', 5), ("clear", None, 0),
           ("add", '{"object_id": "1", "quantity": 2}', 2), ("set", '{"object_id": "1", "quantity": 0}', 0),
           ("add", '{"object_id": "99", "quantity": 3}', 3), ("add", '{"object_id": "2", "quantity": -1}', 2),
           ("add", '{"object_id": "x-1", "quantity": 5}', None), ("set", '{"object_id": "1", "quantity": "a"}', None)]
    t0 = datetime(2026, 3, 1)
    rows, counts = [], {}
    for i, (op, body, count) in enumerate(ops, start=1):
        rows.append((100 + i, 7, i * 10, t0 + timedelta(hours=i), op, body))
        if count is not None:
            counts[100 + i] = count
    rows.append(rows[2])  # a redelivered request
    return spark.createDataFrame(rows, schemas.CART_EVENTS), counts
