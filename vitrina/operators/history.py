"""What workbooks gave and changed: value history and rows that were not loaded.

Both read cleaned workbook rows (``ingest.clean_rows``) and follow the rules of
the loads: inside a workbook the last value row of a variant's characteristic
wins, and a later workbook overwrites an earlier one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.ingest import value_rows

KEY = ["entity", "object", "characteristic"]


def value_history(clean: DataFrame) -> DataFrame:
    """Every value with the workbook that gave it and the time for which it stood.

    Workbooks are loads in (received_at, source) order. A load that repeats the
    standing value, or leaves the key out, changes nothing. ``valid_to`` is NULL
    for the value that stands now. Rows are first reduced to one per workbook
    and key, so a key meets itself as often as workbooks name it.
    """
    given = (value_rows(clean).groupBy("received_at", "source", *KEY)
             .agg(F.max(F.struct("row_no", "value")).getField("value").alias("value")))
    loads = Window.partitionBy(*KEY).orderBy("received_at", "source")
    changes = given.withColumn("_before", F.lag("value").over(loads)).where(
        F.col("_before").isNull() | (F.col("value") != F.col("_before")))
    return changes.select(*KEY, "source", "value", F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(loads).alias("valid_to"))


def values_at(history: DataFrame, moment: datetime) -> DataFrame:
    """(entity, object, characteristic, value) as they stood at a moment."""
    at = F.lit(str(moment)).cast("timestamp_ntz")
    return (history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*KEY, "value"))


def unloaded_rows(clean: DataFrame) -> DataFrame:
    """Rows with a characteristic or a value that the catalog does not take over.

    ``reason`` is the first that holds of 'no object', 'no entity', 'no
    characteristic', 'no value' and 'overridden'; for the last,
    standing_source and standing_row_no name the later row whose value stands.
    These rows and the staged values add up to all rows with a characteristic or a value.
    """
    considered = clean.where(F.col("characteristic").isNotNull() | F.col("value").isNotNull())
    standing = (value_rows(clean).groupBy(*KEY).agg(F.max(F.struct("source", "row_no")).alias("_s"))
                .select(*KEY, F.col("_s.source").alias("standing_source"), F.col("_s.row_no").alias("standing_row_no")))
    missing = (F.when(F.col("object").isNull(), "no object")
               .when(F.col("entity") == "", "no entity")
               .when(F.col("characteristic").isNull(), "no characteristic")
               .when(F.col("value").isNull(), "no value"))
    columns = ["source", "row_no", "reason", *KEY, "value", "standing_source", "standing_row_no"]
    place = [F.lit(None).cast(t).alias(c) for c, t in (("standing_source", "string"), ("standing_row_no", "long"))]
    judged = considered.withColumn("reason", missing)
    incomplete = judged.where("reason is not null").select(*columns[:-2], *place)
    overridden = (judged.where("reason is null").withColumn("reason", F.lit("overridden")).join(standing, KEY)
                  .where((F.col("source") != F.col("standing_source")) | (F.col("row_no") != F.col("standing_row_no"))))
    return incomplete.unionByName(overridden.select(*columns))
