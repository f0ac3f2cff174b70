"""From raw workbook rows to staged catalog rows.

A workbook is a sheet whose row order carries meaning: continuation rows
belong to the object named above them, the first rows are a header and a
preamble, and inside one load the first appearance of a product family or
characteristic fixes its metadata while the last value of a cell wins.
Rows carry their order as (source, row_no), so every rule below is a
window or an order-aware aggregate, never a driver-side loop.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions import text
from vitrina.operators import ordered
from vitrina.schemas import SHEET_CELLS

# Non-blank rows below the header that open every workbook and are not data.
PREAMBLE_ROWS = 4
HEADER_ROW = 1

CLEAN_COLUMNS = ["source", "row_no", "entity", "object", "characteristic", "value",
                 "unit", "data_type", "category", "subcategory"]


def drop_header_and_blanks(sheet: DataFrame) -> DataFrame:
    return sheet.where(
        (F.col("row_no") != F.lit(HEADER_ROW)) & F.coalesce(*[F.col(c) for c in SHEET_CELLS]).isNotNull()
    )


def clean_rows(sheet: DataFrame, slice_width: int = ordered.DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Ordered, filled rows of every workbook, with the raw name cell kept.

    Per source: drop repeated deliveries, the header and blank rows, then
    the first ``PREAMBLE_ROWS`` remaining rows. The object name is carried
    down from the nearest named row above, never from the preamble. The
    entity is the object name without its variant suffix, the value and
    unit are composed from their cells.

    Rows are cut into ordered slices of each source, so one huge workbook
    still spreads over many tasks. Whole rows are shuffled once, by (source,
    slice), for de-duplication, the carry-down and the join with what each slice
    needs to know of its workbook. That comes from row numbers and names alone.
    """
    rows = drop_header_and_blanks(sheet).withColumn("_slice", ordered.slice_of("row_no", slice_width))
    cutoff = ordered.kth_smallest(rows, ["source"], "row_no", PREAMBLE_ROWS, "_cutoff")
    known = ordered.latest_before_slice(rows, ["source"], "row_no", "c1", "_carry").join(cutoff, "source", "inner")
    once = rows.repartition("source", "_slice").dropDuplicates(["source", "_slice", "row_no"])
    within = ordered.latest_in_slice(once, ["source"], "row_no", "c1", "_local")
    body = within.join(known, ["source", "_slice"], "inner").where(F.col("row_no") > F.col("_cutoff"))
    named = F.coalesce("_local", "_carry")
    obj = F.when(named["o"] > F.col("_cutoff"), named["v"])
    return body.select(
        "source", "row_no", "received_at",
        text.entity_name(obj).alias("entity"),
        obj.alias("object"),
        F.col("c5").alias("characteristic"),
        text.compose_value("c6", "c7", "c8", "c9").alias("value"),
        text.normalize_unit("c10").alias("unit"),
        F.col("c4").alias("data_type"),
        F.col("c14").alias("category"),
        F.col("c11").alias("subcategory"),
        F.col("c1").alias("name_cell"),
    )


def sheet_clean_rows(sheet: DataFrame, slice_width: int = ordered.DEFAULT_SLICE_WIDTH) -> DataFrame:
    return clean_rows(sheet, slice_width).select(*CLEAN_COLUMNS)


def name_rows(clean: DataFrame) -> DataFrame:
    """Rows that name an object in their own name cell and yield a family."""
    return clean.where(F.col("name_cell").isNotNull() & (F.col("entity") != F.lit("")))


def value_rows(clean: DataFrame) -> DataFrame:
    """Rows that carry a value for a known family, object and characteristic."""
    return clean.where(
        F.col("entity").isNotNull() & (F.col("entity") != F.lit(""))
        & F.col("object").isNotNull() & F.col("characteristic").isNotNull()
        & F.col("value").isNotNull()
    )


def stage_entities(clean: DataFrame) -> DataFrame:
    """One row per family; taxonomy from its first name row, NULL kept.

    ``min(struct(source, row_no, ...))`` is an ordinary aggregate, so Spark
    combines it map-side and a huge family costs no more than a small one.
    """
    first = F.min(F.struct("source", "row_no", "category", "subcategory")).alias("f")
    return (name_rows(clean).groupBy("entity").agg(first)
            .select("entity", F.col("f.category").alias("category"),
                    F.col("f.subcategory").alias("subcategory")))


def stage_objects(clean: DataFrame) -> DataFrame:
    """Distinct (family, object) pairs named anywhere, valueless ones included."""
    return name_rows(clean).select("entity", "object").distinct()


def stage_characteristics(clean: DataFrame) -> DataFrame:
    """Per (family, characteristic), data type and unit of its first value row."""
    first = F.min(F.struct("source", "row_no", "data_type", "unit")).alias("f")
    return (value_rows(clean).groupBy("entity", "characteristic").agg(first)
            .select("entity", "characteristic", F.col("f.data_type").alias("data_type"),
                    F.col("f.unit").alias("unit")))


def stage_values(clean: DataFrame) -> DataFrame:
    """Per (family, object, characteristic), the value of its last value row."""
    last = F.max(F.struct("source", "row_no", "value")).alias("l")
    return (value_rows(clean).groupBy("entity", "object", "characteristic").agg(last)
            .select("entity", "object", "characteristic", F.col("l.value").alias("value")))


def stage_taxonomy(entities: DataFrame) -> DataFrame:
    """Distinct categories and (category, subcategory) pairs that staged families name."""
    cats = (entities.where(F.col("category").isNotNull())
            .select(F.lit("category").alias("level"), "category",
                    F.lit(None).cast("string").alias("subcategory")))
    pairs = (entities.where(F.col("subcategory").isNotNull())
             .select(F.lit("subcategory").alias("level"), "category", "subcategory"))
    return cats.unionByName(pairs).distinct()


def object_entity_names(sheet: DataFrame) -> DataFrame:
    """Family name derived from every distinct name cell."""
    names = sheet.where(F.col("c1").isNotNull()).select(F.col("c1").alias("name")).distinct()
    return names.select("name", text.entity_name("name").alias("entity"))


def import_profile_entities(entities: DataFrame, characteristics: DataFrame,
                            objects: DataFrame) -> DataFrame:
    """Per staged family: taxonomy, characteristic count and variant count."""
    n_char = characteristics.groupBy("entity").agg(F.count("*").alias("characteristic_count"))
    n_obj = objects.groupBy("entity").agg(F.count("*").alias("object_count"))
    return (entities.join(n_char, "entity", "left").join(n_obj, "entity", "left")
            .select("entity", "category", "subcategory",
                    F.coalesce("characteristic_count", F.lit(0)).cast("long").alias("characteristic_count"),
                    F.coalesce("object_count", F.lit(0)).cast("long").alias("object_count")))


def import_profile_objects(objects: DataFrame, values: DataFrame) -> DataFrame:
    """Per staged variant: number of staged values, 0 included."""
    n = values.groupBy("entity", "object").agg(F.count("*").alias("value_count"))
    return (objects.join(n, ["entity", "object"], "left")
            .select("entity", "object",
                    F.coalesce("value_count", F.lit(0)).cast("long").alias("value_count")))


def _workbook_order(last: bool):
    """Order of rows when every workbook is its own load: workbooks by
    (received_at, source); inside the latest workbook, rows by row_no
    (first row wins) or by -row_no reversed (last row wins)."""
    return [F.col("received_at"), F.col("source"),
            (F.col("row_no") if last else -F.col("row_no")).alias("_r")]


class Staged:
    """The staging outputs of a set of workbooks, from one clean-rows plan.

    By default all workbooks form one load: metadata of a family or
    characteristic comes from its first row in (source, row_no) order and
    the last value wins. With ``per_workbook=True`` every workbook is its
    own load, applied in (received_at, source) order: a later workbook
    overwrites taxonomy, data type, unit and values, while inside each
    workbook the same first/last rules hold. Both are single aggregates
    over struct orderings, so either mode is one pass over the rows.
    """

    def __init__(self, sheet: DataFrame | None, slice_width: int = ordered.DEFAULT_SLICE_WIDTH,
                 clean: DataFrame | None = None, per_workbook: bool = False):
        self.clean = clean if clean is not None else clean_rows(sheet, slice_width)
        # Cleaned rows handed in ready-made (e.g. read from a written table)
        # are not written again.
        self._clean_given = clean is not None
        self.per_workbook = per_workbook
        if not per_workbook:
            self.entities = stage_entities(self.clean)
            self.characteristics = stage_characteristics(self.clean)
            self.values = stage_values(self.clean)
            self._taxonomy_source = self.entities
        else:
            names = name_rows(self.clean)
            vals = value_rows(self.clean)
            self.entities = (names.groupBy("entity")
                             .agg(F.max(F.struct(*_workbook_order(False), "category",
                                                 "subcategory")).alias("f"))
                             .select("entity", "f.category", "f.subcategory"))
            self.characteristics = (
                vals.groupBy("entity", "characteristic")
                .agg(F.max(F.struct(*_workbook_order(False), "data_type", "unit")).alias("f"))
                .select("entity", "characteristic", "f.data_type", "f.unit"))
            self.values = (vals.groupBy("entity", "object", "characteristic")
                           .agg(F.max(F.struct(*_workbook_order(True), "value")).alias("l"))
                           .select("entity", "object", "characteristic", "l.value"))
            # Every workbook inserts the taxonomy of its own first rows.
            self._taxonomy_source = (
                names.groupBy("received_at", "source", "entity")
                .agg(F.min(F.struct("row_no", "category", "subcategory")).alias("f"))
                .select("entity", "f.category", "f.subcategory"))
        self.objects = stage_objects(self.clean)

    @property
    def taxonomy(self) -> DataFrame:
        return stage_taxonomy(self._taxonomy_source)

    def _derived(self, wrap) -> "Staged":
        out = Staged.__new__(Staged)
        out.per_workbook = self.per_workbook
        out._clean_given = True
        for n in ("clean", "entities", "objects", "characteristics", "values", "_taxonomy_source"):
            setattr(out, n, wrap(n, getattr(self, n)))
        return out

    def persisted(self) -> "Staged":
        """The same staging kept in executor memory (spilling to disk) for a
        small input, such as a few workbooks, that several steps reuse."""
        return self._derived(lambda n, df: df.persist(StorageLevel.MEMORY_AND_DISK))

    def unpersist(self) -> None:
        for df in (self.clean, self.entities, self.objects, self.characteristics, self.values,
                   self._taxonomy_source):
            df.unpersist()

    def materialized(self, root: str) -> "Staged":
        """The same staging, written once as tables under ``root``."""
        from vitrina.session import materialize

        return self._derived(lambda n, df: df if n == "clean" and self._clean_given
                             else materialize(df, f"{root}/{n.strip('_')}"))
