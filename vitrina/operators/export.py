"""The stored catalog as workbook rows, in the layout that loads read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions import text
from vitrina.operators import ordered
from vitrina.operators.ingest import PREAMBLE_ROWS
from vitrina.operators.views import object_rows
from vitrina.sources.tables import Catalog

CELLS = ["c1", "c4", "c5", "c8", "c10", "c11", "c14"]
_TITLES = {"c1": "Наименование", "c4": "Тип данных", "c5": "Характеристика", "c8": "Значение",
           "c10": "Единица", "c11": "Подкатегория", "c14": "Категория"}


def _leads_back() -> F.Column:
    """Whether a load would put the variant into its own family."""
    family = text.entity_name("object_name")
    return F.coalesce((family == F.col("entity_name")) & (family != ""), F.lit(False))


def left_out_variants(cat: Catalog) -> DataFrame:
    """Variants that no workbook can hold, as their name leads to another family."""
    return object_rows(cat).where(~_leads_back()).select("entity_id", "entity_name", "object_id", "object_name").distinct()


def workbook_rows(cat: Catalog) -> DataFrame:
    """(workbook, row_no, cells) of all exportable variants: one workbook per
    category, one row per value, or one for a variant without values.

    The variant's name and taxonomy stand on its first row only. Rows are
    numbered after the header and the preamble.
    """
    rows = object_rows(cat).where(_leads_back())
    shown = F.col("characteristic_name").isNotNull() & F.coalesce(F.col("value") != "", F.lit(False))
    own = Window.partitionBy("object_id").orderBy(F.desc("_shown"), "characteristic_name", "characteristic_id")
    rows = rows.withColumn("_shown", shown).withColumn("_first", F.row_number().over(own) == 1).where("_shown or _first")

    def cell(column: str, when: str) -> F.Column:
        return F.when(F.col(when), F.col(column))

    rows = rows.select(
        F.coalesce("category", F.lit("")).alias("workbook"), "entity_name", "entity_id", "object_name", "object_id",
        cell("characteristic_name", "_shown").alias("c5"), cell("characteristic_id", "_shown").alias("characteristic_id"),
        cell("data_type", "_shown").alias("c4"), cell("value", "_shown").alias("c8"), cell("unit", "_shown").alias("c10"),
        cell("object_name", "_first").alias("c1"), cell("subcategory", "_first").alias("c11"), cell("category", "_first").alias("c14"))
    order = ["entity_name", "entity_id", "object_name", "object_id", "c5", "characteristic_id"]
    return (ordered.positions(rows, ["workbook"], order, "_position")
            .select("workbook", (F.col("_position") + 1 + PREAMBLE_ROWS).cast("long").alias("row_no"), *CELLS))


def as_sheet_rows(rows: DataFrame) -> DataFrame:
    """Workbook rows with header and preamble, as a table that loads can read."""
    top = rows.select("workbook").distinct().select("workbook", F.explode(F.sequence(F.lit(1), F.lit(1 + PREAMBLE_ROWS))).alias("row_no"))
    titles = [F.when(F.col("row_no") == 1, F.lit(_TITLES[c])).alias(c) for c in CELLS if c != "c1"]
    note = F.when(F.col("row_no") == 1, F.lit(_TITLES["c1"])).otherwise(F.lit("Данные начинаются со строки 6"))
    whole = top.select("workbook", F.col("row_no").cast("long").alias("row_no"), note.alias("c1"), *titles).unionByName(rows)
    known = {"source": F.col("workbook"), "received_at": F.current_timestamp(), **{c: F.col(c) for c in ["row_no", *CELLS]}}
    return whole.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.SHEET_ROWS])
