"""Temperature mixing of sources.

A source's weight is its share of all words raised to an exponent below one,
so small sources gain. The exponent is found by bisection from a limit on
repetition or a target entropy. The weights are then realised as blocks: each
block holds every document of the source once, in an order of its own, and
the last block ends where the source's word budget does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize, work_dir

_BUCKETS = 1024


def weights(words: np.ndarray, max_repeats: float | None = 2.0, entropy: float | None = None) -> np.ndarray:
    """Mixing weights that sum to one for sources with these word counts.

    The exponent lies between 0 (equal weights) and 1 (natural shares). With
    ``entropy`` (in nats) it is the largest one that reaches it. Otherwise it
    is the smallest one under which no source repeats more than
    ``max_repeats`` times as often as the least repeated one.
    """
    shares = words / words.sum()

    def at(exponent: float) -> np.ndarray:
        raised = shares**exponent
        return raised / raised.sum()

    def flat_enough(exponent: float) -> bool:
        w = at(exponent)
        if entropy is not None:
            return -(w * np.log(w)).sum() >= entropy
        repeats = w / shares
        return repeats.max() > max_repeats * repeats.min()

    low, high = 0.0, 1.0
    if not flat_enough(low):
        return at(low)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return at(low if entropy is not None else high)


def _place(draw) -> F.Column:
    """A document's place in a block, from 0 to 1, anew for each draw."""
    return F.shiftrightunsigned(F.xxhash64("_own", draw), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """Draws ``docs`` (doc_id, text, source) so that sources get their weights.

    ``budget`` is the number of words to draw in all. By default it is the
    smallest one that draws every document at least once. Returns the columns
    of ``docs`` plus ``draw`` (the block, from 0) and ``place`` (sorting by it
    gives a stream that holds the weights throughout); input columns of these
    names are replaced. A document comes once for each draw.

    A null source is a source of its own. A null, empty or blank text counts as
    one word, so it is drawn like the others. Repeated rows are drawn
    together. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("draw", "place").withColumn("_own", F.xxhash64("doc_id", "text"))
    count = F.greatest(F.lit(1), F.size(F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[ \t-\r]+")))
    words = materialize(docs.select("source", "_own", count.cast("long").alias("words")), work_dir(spark, "words"))
    totals = words.groupBy("source").agg(F.sum("words").alias("words")).toPandas()
    if not len(totals):
        return docs.drop("_own").withColumns({"draw": F.lit(0).cast("long"), "place": F.lit(0.0)})
    size = totals["words"].to_numpy("float64")
    share = weights(size, max_repeats, entropy)
    repeats = share * ((size / share).max() if budget is None else budget) / size
    # Rounding must not cut the last document of a source drawn whole.
    repeats = np.where(abs(repeats - repeats.round()) < 1e-9, repeats.round(), repeats)
    blocks = repeats.astype("int64")
    kind = docs.schema["source"].dataType.simpleString()
    names = [None if pd.isna(x) else x for x in totals["source"]]
    sources = zip(names, blocks.tolist(), ((repeats - blocks) * size).tolist(), repeats.tolist(), strict=True)
    plan = materialize(spark.createDataFrame(list(sources), f"source {kind}, blocks long, rest double, repeats double"), work_dir(spark, "mixture"))

    # Where the last block ends: first the bucket of places, then the place itself.
    last = words.join(plan, words["source"].eqNullSafe(plan["source"])).select(plan["source"], "words", "rest", _place(F.col("blocks")).alias("place")).withColumn("bucket", F.floor(F.col("place") * _BUCKETS))
    before = last.groupBy("source", "bucket").agg(F.sum("words").alias("n"), F.first("rest").alias("rest")).withColumn("end", F.sum("n").over(Window.partitionBy("source").orderBy("bucket")))
    edge = before.where("end > rest and end - n <= rest").select(F.col("source").alias("_s"), F.col("bucket").alias("_b"), (F.col("end") - F.col("n")).alias("start"))
    inside = last.join(edge, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b")))
    run = F.sum("words").over(Window.partitionBy("_s").orderBy("place"))
    cuts = inside.withColumn("run", F.col("start") + run).where("run > rest").groupBy(F.col("_s")).agg(F.min("place").alias("cut"))
    plan = materialize(plan.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").select(F.col("source").alias("_source"), F.col("blocks").alias("_blocks"), F.col("repeats").alias("_repeats"), F.coalesce("cut", F.lit(1.0)).alias("_cut")), work_dir(spark, "mixture"))

    drawn = docs.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("draw", F.explode(F.expr("sequence(0L, _blocks)"))).withColumn("place", _place(F.col("draw")))
    return drawn.where("draw < _blocks or place < _cut").withColumn("place", (F.col("draw") + F.col("place")) / F.col("_repeats")).drop("_own", "_source", "_blocks", "_repeats", "_cut")
