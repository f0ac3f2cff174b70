"""Shards of near-equal bytes, by best-fit-decreasing packing of text groups.

Rows with equal text form a group that stays in one shard. Groups enter by
falling size, each into the shard whose free room fits it most tightly.
Groups of one size are interchangeable, so the packing runs over *sizes and
their counts*: n different sizes add up to n*n/2 bytes at least, which bounds
what reaches the Spark driver by the square root of the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize, work_dir

_ROWS_PER_BUCKET = 50_000


def pack(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit-decreasing packing of ``counts[i]`` items of ``sizes[i]``.

    Returns runs (size, first, end, shard): items ``first`` to ``end`` - 1 of
    that size go into ``shard``. Opens as few shards as the method needs. An
    item above the capacity is an error.
    """
    if len(sizes) and sizes.max() > capacity:
        raise ValueError("a group is larger than a shard's capacity")
    runs, room, shards = [], [], 0
    for i in np.argsort(-sizes, kind="stable"):
        size, left, first = int(sizes[i]), int(counts[i]), 0
        while left:
            at = bisect_left(room, (size, -1))
            if at == len(room):
                free, shard = capacity, shards
                shards += 1
            else:
                free, shard = room.pop(at)
            taken = min(left, free // size)
            runs.append((size, first, first + taken, shard))
            insort(room, (free - taken * size, shard))
            first, left = first + taken, left - taken
    return runs


def pack_into(sizes: np.ndarray, counts: np.ndarray, shards: int) -> list[tuple[int, int, int, int]]:
    """The packing with the smallest capacity found that needs ``shards`` shards at most."""
    if not len(sizes):
        return []
    total = int((sizes * counts).sum())
    low = max(int(sizes.max()), -(-total // shards))
    high = low + int(sizes.max())
    best = pack(sizes, counts, high)
    while low < high:
        middle = (low + high) // 2
        runs = pack(sizes, counts, middle)
        if max(r[3] for r in runs) < shards:
            best, high = runs, middle
        else:
            low = middle + 1
    return best


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str, buckets: int) -> DataFrame:
    """Adds each row's 0-based number within its group, without one task per group.

    Rows fall into hashed buckets of their group; a bucket's rows are numbered
    in one task and start where the buckets before it end.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*group, "_bucket"]
    ends = Window.partitionBy(*group).orderBy("_bucket")
    starts = rows.groupBy(*keys).agg(F.count("*").alias("_n")).select(*keys, (F.sum("_n").over(ends) - F.col("_n")).alias("_start"))
    own = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("_own", own).join(starts, keys).withColumn(name, F.col("_start") + F.col("_own")).drop("_bucket", "_own", "_start")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Puts every row of ``docs`` (doc_id, text) into a shard of near-equal bytes.

    A row weighs its text's UTF-8 bytes plus 8. Returns ``doc_id``, ``size``,
    ``text_crc32`` (of the UTF-8 bytes), ``law`` ('bytes'), ``shard`` (0 to
    ``shards`` - 1), ``slot`` (the row's place in its shard, from 0 without
    gaps) and ``grown_shard`` (null: this law has no stable growth).

    Equal texts share a shard, unless together they outweigh one: such a group
    is dealt by doc_id into as few equal parts as fit. A null text counts as
    an empty one. Repeated rows and null ids are placed like any other. An
    empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), work_dir(spark, "sizes"))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    fair = max(1, total // shards)
    groups = rows.groupBy("key", "size").agg(F.sum("size").alias("weight"))
    # At most ``shards`` groups can outweigh a fair share.
    heavy = groups.where((F.col("weight") > fair) & (F.col("weight") > F.col("size"))).select("key", "size", F.ceil(F.col("weight") * 1.05 / fair).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    rows = materialize(rows.join(F.broadcast(heavy), ["key", "size"], "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts)).drop("parts"), work_dir(spark, "parts"))

    unit = ["key", "size", "part"]
    buckets = 1 + count // _ROWS_PER_BUCKET
    units = rows.groupBy(*unit).agg(F.sum("size").alias("weight"))
    sizes = units.groupBy("weight").agg(F.count("*").alias("n")).toPandas()
    runs = pd.DataFrame(pack_into(sizes["weight"].to_numpy("int64"), sizes["n"].to_numpy("int64"), shards), columns=["weight", "first", "end", "shard"])
    plan = materialize(spark.createDataFrame(runs, "weight long, first long, end long, shard int"), work_dir(spark, "packing"))
    placed = numbered(units, ["weight"], unit, "n", buckets).join(plan, "weight").where("n >= first and n < end").select(*unit, "shard")
    return numbered(rows.join(placed, unit), ["shard"], ["doc_id", "key"], "slot", buckets).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
