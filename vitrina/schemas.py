"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so a scan
reads only the needed columns and a drifted file fails loudly.
"""

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
NTZ = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORIES = _struct(("id", L), ("name", S))
SUBCATEGORIES = _struct(("id", L), ("category_id", L), ("name", S))
ENTITIES = _struct(
    ("id", L), ("name", S), ("description", S), ("category", S),
    ("subcategory", S), ("subcategory_id", L),
)
ENTITY_CHARACTERISTICS = _struct(
    ("id", L), ("entity_id", L), ("name", S), ("data_type", S), ("unit", S),
)
OBJECTS = _struct(("id", L), ("entity_id", L), ("name", S))
OBJECT_VALUES = _struct(
    ("id", L), ("object_id", L), ("characteristic_id", L), ("value", S),
)

CATALOG_TABLES = {
    "categories": CATEGORIES,
    "subcategories": SUBCATEGORIES,
    "entities": ENTITIES,
    "entity_characteristics": ENTITY_CHARACTERISTICS,
    "objects": OBJECTS,
    "object_values": OBJECT_VALUES,
}

# Workbook cells by zero-based column position, as decoded to text.
SHEET_CELLS = [f"c{i}" for i in range(15)]
SHEET_ROWS = _struct(
    ("source", S), ("row_no", L), ("received_at", NTZ),
    *[(c, S) for c in SHEET_CELLS],
)

CART_EVENTS = _struct(
    ("event_id", L), ("session_id", L), ("seq", L), ("ts", NTZ),
    ("op", S), ("body", S),
)
SEARCH_REQUESTS = _struct(("request_id", L), ("ts", NTZ), ("q", S))
FILTER_PAIR = _struct(("name", S), ("value", S))
FILTER_REQUESTS = _struct(
    ("request_id", L), ("ts", NTZ), ("entity", S),
    ("filters", T.ArrayType(FILTER_PAIR, True)),
)

INPUT_TABLES = {
    "sheet_rows": SHEET_ROWS,
    "cart_events": CART_EVENTS,
    "search_requests": SEARCH_REQUESTS,
    "filter_requests": FILTER_REQUESTS,
    **CATALOG_TABLES,
}

# Nested result shapes.
CHARACTERISTIC_ITEM = _struct(("id", L), ("name", S), ("data_type", S), ("unit", S))
ATTRIBUTE_INFO = _struct(("name", S), ("value", S), ("unit", S))
ATTRIBUTE_MAP = T.MapType(L, ATTRIBUTE_INFO, True)
OBJECT_ITEM = _struct(("id", L), ("name", S), ("characteristics_info", ATTRIBUTE_MAP))

# Length limits of the catalog's text columns.
ENTITY_NAME_MAX = 255
LABEL_MAX = 50
