"""Order-dependent computations that stay parallel inside one huge group.

A plain window partitioned by a group key sends the whole group to one
task. Workbook rows (one master workbook may hold a large share of all
rows) and display positions (one product family may hold a large share of
all variants) need order within a group, so these helpers split each group
into ordered slices, work inside the slices in parallel, and carry a small
per-slice summary across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize, work_dir

# Rows of one group per ordered slice. Slices are cut by value of the order
# key, so a slice never holds more rows than this when the key is dense.
DEFAULT_SLICE_WIDTH = 1 << 18


def slice_of(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def latest_non_null(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    slice_width: int = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add ``out_col`` = struct(o, v): the latest non-NULL ``value_col`` at or
    before each row within its group, ordered by ``order_col`` (unique per
    group), with the order value it came from. NULL when there is none.

    Within each (group, slice) a running max over struct(order, value) finds
    the local latest; the latest of all earlier slices comes from a summary
    with one row per slice, joined back on (group, slice).
    """
    g = list(group_cols)
    cand = F.when(F.col(value_col).isNotNull(),
                  F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))
    sliced = df.withColumn("_slice", slice_of(order_col, slice_width))
    w_local = (Window.partitionBy(*g, "_slice").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumn("_local", F.max(cand).over(w_local))
    summary = sliced.groupBy(*g, "_slice").agg(F.max(cand).alias("_last"))
    w_carry = (Window.partitionBy(*g).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*g, "_slice", F.max("_last").over(w_carry).alias("_carry"))
    return (local.join(carry, [*g, "_slice"], "left")
            .withColumn(out_col, F.coalesce("_local", "_carry"))
            .drop("_slice", "_local", "_carry"))


def max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    slice_width: int = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add ``out_col`` = the largest ``value_col`` of the group's rows before
    each row by ``order_col``; NULL for the first one.

    The maximum runs inside (group, slice) windows and takes in that of all
    earlier slices from a one-row-per-slice summary.
    """
    g = list(group_cols)
    sliced = df.withColumn("_slice", slice_of(order_col, slice_width))
    w_local = (Window.partitionBy(*g, "_slice").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = sliced.groupBy(*g, "_slice").agg(F.max(value_col).alias("_max"))
    w_carry = (Window.partitionBy(*g).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*g, "_slice", F.max("_max").over(w_carry).alias("_carry"))
    return (sliced.withColumn("_local", F.max(value_col).over(w_local))
            .join(carry, [*g, "_slice"], "left")
            .withColumn(out_col, F.greatest("_local", "_carry"))
            .drop("_slice", "_local", "_carry"))


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """1-based position of each row within its group by ``order_cols``
    (which must order the group's rows totally).

    Rows are range-partitioned on (group, order), so a big group spreads
    over many contiguous slices. The sliced rows are written once, because
    each range partitioning samples boundaries of its own. Each slice numbers
    its rows locally; a per-(group, slice) count summary gives every slice
    its offset.
    """
    g = list(group_cols)
    o = list(order_cols)
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *g, *o).withColumn("_slice", F.spark_partition_id()),
                         work_dir(spark, "slices"))
    w = Window.partitionBy(*g, "_slice").orderBy(*o)
    local = ranged.withColumn("_lr", F.row_number().over(w))
    counts = ranged.groupBy(*g, "_slice").agg(F.count("*").alias("_n"))
    w_off = (Window.partitionBy(*g).orderBy("_slice")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*g, "_slice",
                            F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*g, "_slice"], "inner")
            .withColumn(out_col, (F.col("_off") + F.col("_lr")).cast("int"))
            .drop("_slice", "_lr", "_off"))


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    slice_width: int = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over the group's rows at or
    before each row by ``order_col`` (unique per group).

    Sums run inside (group, slice) windows; each slice adds the total of all
    earlier slices from a one-row-per-slice summary.
    """
    g = list(group_cols)
    sliced = df.withColumn("_slice", slice_of(order_col, slice_width))
    w_local = (Window.partitionBy(*g, "_slice").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumn("_local", F.sum(value_col).over(w_local))
    summary = sliced.groupBy(*g, "_slice").agg(F.sum(value_col).alias("_sum"))
    w_carry = (Window.partitionBy(*g).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*g, "_slice", F.sum("_sum").over(w_carry).alias("_carry"))
    return (local.join(carry, [*g, "_slice"], "left")
            .withColumn(out_col, F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
            .drop("_slice", "_local", "_carry"))


def _named(order_col: str, value_col: str) -> Column:
    """struct(o, v) of a row with a value, else NULL."""
    return F.when(F.col(value_col).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))


def latest_in_slice(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = struct(o, v), the latest non-NULL ``value_col`` so far in
    the row's (group, ``_slice``). ``df`` must carry ``_slice``."""
    w = (Window.partitionBy(*group_cols, "_slice").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out_col, F.max(_named(order_col, value_col)).over(w))


def latest_before_slice(df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """One row per (group, ``_slice``) with the latest value of all earlier slices."""
    g = list(group_cols)
    summary = df.groupBy(*g, "_slice").agg(F.max(_named(order_col, value_col)).alias("_last"))
    w = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(*g, "_slice", F.max("_last").over(w).alias(out_col))


def kth_smallest(df: DataFrame, group_cols: Sequence[str], order_col: str, k: int, out_col: str) -> DataFrame:
    """Per group the k-th smallest distinct ``order_col``, NULL if there are fewer:
    each ``_slice`` offers only its first k."""
    g = list(group_cols)
    w = Window.partitionBy(*g, "_slice").orderBy(order_col)
    head = df.select(*g, "_slice", order_col).distinct().withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return head.groupBy(*g).agg(
        F.when(F.count("*") >= k,
               F.element_at(F.sort_array(F.collect_list(order_col)), k)).alias(out_col))
