"""Removes lines that repeat or nearly repeat an earlier line, in SQL expressions.

An exact set-similarity join: a line's tokens are its word shingles, ordered
by rarity. Two lines that reach the threshold share a token among the first
few of each (the prefix) and have similar lengths. A line that repeats the
earliest one with such a token is done; only the others are compared further.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.fingerprints import SPACE, shingle_hashes
from vitrina.session import materialize, work_dir

_RARITY_SLOTS = 1 << 14


def _rarity(lines: DataFrame) -> Column:
    """An array with a rank per slot: how common the tokens of that slot are.

    Its size is the same for any corpus; it only sets the order of tokens.
    """
    counts = lines.select(F.explode("tokens").alias("t")).groupBy(F.expr(f"pmod(t, {_RARITY_SLOTS})").alias("slot")).count().toPandas()
    usual = max(1.0, float(counts["count"].median())) if len(counts) else 1.0
    ranks = np.zeros(_RARITY_SLOTS, np.int64)
    ranks[counts["slot"].astype(int)] = np.clip(4 * (counts["count"] / usual - 1), 0, 15)
    return F.lit(ranks)


def _alike(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Keys of ``pairs`` (key, other) whose lines reach the threshold."""
    tokens = lines.select("key", "tokens")
    both = pairs.join(tokens, "key").join(tokens.select(F.col("key").alias("other"), F.col("tokens").alias("earlier")), "other")
    return both.where(f"(100 + {percent}) * size(array_intersect(tokens, earlier)) >= {percent} * (size(tokens) + size(earlier))").select("key").distinct()


def repeated_lines(lines: DataFrame, percent: int = 75) -> DataFrame:
    """Keys of ``lines`` (key, first, tokens) that nearly repeat a line with a lower ``first``.

    Lines that share a prefix token are first compared with the earliest line
    that holds it. That finds most repeated lines, also in very large groups.
    Only the others go on to all earlier lines that pass the filters.
    """
    spark = lines.sparkSession
    rarity = _rarity(lines)
    ranked = F.sort_array(F.transform("tokens", lambda t: F.get(rarity, F.pmod(t, F.lit(_RARITY_SLOTS)).cast("int")) * F.lit(1 << 58) + F.shiftrightunsigned(t, 6)))
    length = F.size("tokens")
    prefix = F.slice(ranked, F.lit(1), length - F.expr(f"int((size(tokens) * {percent} + 99) div 100)") + 1)
    entries = lines.select("key", length.alias("size"), F.posexplode(prefix).alias("at", "token")).repartition("token")
    # The same columns on both sides, so that they share one shuffle.
    place = F.struct("key", "size", "at")
    common = entries.groupBy("token").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low.key <> high.key").select("token")
    hits = entries.join(common.hint("shuffle_hash"), "token").join(lines.select("key", "first"), "key")
    hits = materialize(hits, work_dir(spark, "line-hits"))

    # The length filter, and the positional filter: the places of a shared token bound the overlap.
    fits = f"""first > other_first and 100 * least(size, other_size) >= {percent} * greatest(size, other_size)
        and (100 + {percent}) * (least(at, other_at) + least(size - at, other_size - other_at)) >= {percent} * (size + other_size)"""
    earliest = hits.groupBy("token").agg(F.min(F.struct("first", "key", "size", "at")).alias("e")).select(
        "token", F.col("e.first").alias("other_first"), F.col("e.key").alias("other"), F.col("e.size").alias("other_size"), F.col("e.at").alias("other_at"))
    found = materialize(_alike(hits.join(earliest, "token").where(fits).select("key", "other").distinct(), lines, percent), work_dir(spark, "near-lines"))

    others = hits.select("token", F.col("first").alias("other_first"), F.col("key").alias("other"), F.col("size").alias("other_size"), F.col("at").alias("other_at"))
    left = hits.join(found, "key", "left_anti").join(earliest.select("token", F.col("other").alias("compared")), "token")
    rest = left.join(others, "token").where(fits).where("other <> compared").select("key", "other").distinct()
    return found.unionByName(_alike(rest, lines, percent))


def dedup_lines(docs: DataFrame, shingle: int = 5, percent: int = 75) -> DataFrame:
    """Removes from ``docs`` (doc_id, text) each line that repeats an earlier one.

    Lines are compared by their distinct lower-cased word shingles; a line with
    fewer words than ``shingle`` has its whole sequence as its only one. A line
    goes if its similarity to any earlier line reaches ``percent``; earlier
    means a lower doc_id, or a place further up in the same document. Returns
    ``doc_id``, ``text`` (the lines left, in order), ``n_lines`` and
    ``n_removed``.

    Blank lines stay. A null text returns null with no lines. Of rows with one
    doc_id, that with the lower text hash comes first; identical rows count as
    one document and keep the same lines. Rows with a null doc_id come first.
    An empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("own"))
    line = F.btrim(F.col("line"), F.lit(SPACE))
    lines = rows.select("doc_id", "own", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.length(line) > 0)
    lines = lines.withColumn("key", F.xxhash64(F.lower(line)))
    place = F.struct("doc_id", "own", "at")
    kept = lines.groupBy("key").agg(F.min(place).alias("first"), F.min_by("line", place).alias("line"))
    kept = materialize(kept.select("key", "first", shingle_hashes(F.col("line"), shingle).alias("tokens")), work_dir(spark, "lines"))
    near = materialize(repeated_lines(kept, percent), work_dir(spark, "near-lines"))
    left = kept.select("key", "first").join(near, "key", "left_anti").select("first.*").groupBy("doc_id", "own").agg(F.collect_list("at").alias("keep"))
    joined = rows.alias("r").join(left.alias("l"), F.col("r.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("r.own") == F.col("l.own")), "left").select("r.doc_id", "r.text", "l.keep")
    parts = F.split("text", "\n")
    stays = F.filter(parts, lambda x, i: (F.length(F.btrim(x, F.lit(SPACE))) == 0) | F.coalesce(F.array_contains("keep", i), F.lit(False)))
    return joined.select("doc_id", F.array_join(stays, "\n").alias("text"), F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"), F.coalesce(F.size(parts) - F.size(stays), F.lit(0)).alias("n_removed"))
