"""Repair of a stored catalog that breaks its own schema.

Tables are repaired parents first. In each, copies of a row become one row,
references follow their parents to the rows that now stand for them, rows whose
parent is gone are dropped, and of the rows with one natural key that with the
largest id stands for all. What became of each id is written as a table, which
the child tables join to; no id is looked up one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators.quality import NATURAL_KEYS, NOT_NULL, REFERENCES
from vitrina.session import materialize
from vitrina.sources.tables import Catalog

NO_PARENT, NO_VALUE = "parent missing", "required value missing"


@dataclass(frozen=True)
class CatalogRepair:
    catalog: Catalog
    #: table_name, id, standing_id (NULL if dropped): one row per table and stored id.
    standing: DataFrame
    #: table_name, id, reason, stored_row (JSON, as it was stored).
    dropped: DataFrame


def _repair_table(name: str, rows: DataFrame, standing: dict[str, DataFrame]) -> DataFrame:
    """Rows by stored id with forwarded references, ``standing_id``, and for a
    dropped row why it went and what it was."""
    columns = rows.columns
    whole = F.max(F.struct("id", *[c for c in columns if c != "id"])).alias("r")
    # Null ids name no row; rows that share an id are copies.
    one = rows.where(F.col("id").isNotNull()).groupBy("id").agg(whole).select("r.*")
    one = one.withColumn("stored_row", F.to_json(F.struct(*columns)))
    orphan = F.lit(False)
    for table, _, column, parent in REFERENCES:
        if table != name:
            continue
        to = standing[parent].select(F.col("id").alias(column), F.col("standing_id").alias(f"_{column}"))
        one = one.join(to, column, "left")
        if column in NOT_NULL[name]:
            orphan = orphan | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
    linked = {c: F.col(f"_{c}") for c in columns if f"_{c}" in one.columns}
    one = one.withColumn("_orphan", orphan).withColumns(linked)
    broken = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL[name]])
    one = one.withColumn("reason", F.when(F.col("_orphan"), NO_PARENT).when(broken, NO_VALUE))
    key = NATURAL_KEYS[name]
    kept = one.where("reason is null").groupBy(*key).agg(F.max("id").alias("_largest"))
    standing_id = F.when(F.col("reason").isNull(), F.col("_largest")).alias("standing_id")
    return (one.join(kept, key, "left")
            .select(*columns, standing_id, "reason", F.when(F.col("reason").isNotNull(), F.col("stored_row")).alias("stored_row")))


def repair_catalog(cat: Catalog, work: str) -> CatalogRepair:
    """The catalog with sound ids, keys, required values and references.

    An entity whose subcategory is gone stays without one. Text is compared
    exactly and over-long text stays. Every table's outcome is written once
    under ``work``. Repairing a repaired catalog changes nothing.
    """
    outcome: dict[str, DataFrame] = {}
    for name, rows in cat.tables().items():
        outcome[name] = materialize(_repair_table(name, rows, outcome), f"{work}/{name}")
    repaired = {name: rows.where(F.col("standing_id") == F.col("id")).select(*schemas.CATALOG_TABLES[name].names)
                for name, rows in outcome.items()}
    named = [rows.withColumn("table_name", F.lit(name)).select("table_name", "id", "standing_id", "reason", "stored_row")
             for name, rows in outcome.items()]
    every = reduce(DataFrame.unionByName, named)
    return CatalogRepair(Catalog(**repaired), every.select("table_name", "id", "standing_id"),
                         every.where(F.col("standing_id").isNull()).select("table_name", "id", "reason", "stored_row"))
