"""Bottom-k fingerprints of texts, as column expressions.

A fingerprint holds the k smallest distinct hashes of a text's word shingles.
Fingerprints of parts merge into that of the whole. Two of them estimate how
alike their texts are, how far one holds the other, and how many distinct
shingles there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from vitrina.session import materialize, work_dir

SPACE = " \t\n\x0b\f\r"
_ROWS_PER_STRETCH = 1000


def evaluated_once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once although lambdas inside use it for each element."""
    return F.element_at(F.transform(F.array(value), then), 1)


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Hashes of the distinct lower-cased word shingles; all words if there are fewer than ``size``."""
    bare = F.lower(F.btrim(text, F.lit(SPACE)))

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - size + 1))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size))))

    found = evaluated_once(F.split(bare, r"[ \t-\r]+"), hashes)
    return F.when(F.length(bare) > 0, found).otherwise(F.array().cast("array<bigint>"))


def fingerprint(text: Column, k: int = 128, size: int = 5) -> Column:
    """The fingerprint of a text; empty for a null, empty or blank one."""
    return F.slice(F.sort_array(shingle_hashes(text, size)), 1, k)


def merged(a: Column, b: Column, k: int = 128) -> Column:
    """The fingerprint of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty fingerprints are alike."""
    both = merged(a, b, k)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = 128) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(a, k) / F.lit(2.0**64)) + F.lit(0.5)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = 128) -> Column:
    """Estimated share of the first text's shingles that the second holds, 0 to 1."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def in_stretches(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Deals rows out so that each can see the next one by falling doc_id.

    Returns the rows in stretches of the id range and the window that orders a
    stretch. Each stretch also gets the first row of the one after it, marked
    as ``guest``; the first row of all follows the last. Ties go by the text's
    hash; null ids come last.
    """
    spark = docs.sparkSession
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    stretches = 1 + count // _ROWS_PER_STRETCH
    width = 1 if low is None else (high - low) // stretches + 1
    order = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    # Doubles keep the order of ids, and the distance of any two of them fits.
    below = F.lit(None if high is None else float(high)).cast("double") - F.col("doc_id").cast("double")
    stretch = F.coalesce(F.floor(below / F.lit(float(width))), F.lit(stretches + 1)).cast("long")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text")).withColumn("stretch", stretch)
    first = rows.groupBy("stretch").agg(F.max(F.struct("doc_id", F.bitwise_not("key").alias("key"))).alias("top"))
    before = F.lag("stretch").over(Window.orderBy("stretch"))
    heads = first.select(F.col("top.doc_id").alias("head_id"), F.bitwise_not("top.key").alias("head_key"), F.coalesce(before, F.max("stretch").over(Window.partitionBy())).alias("also"))
    heads = materialize(heads, work_dir(spark, "stretches"))
    placed = rows.join(heads, F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("key") == F.col("head_key")), "left")
    targets = F.expr("if(also is null, array(struct(stretch, false as guest)), array(struct(stretch, false as guest), struct(also as stretch, true as guest)))")
    dealt = placed.select("doc_id", "text", "key", F.explode(targets).alias("t")).select("doc_id", "text", "key", "t.*").repartition("stretch")
    return dealt, Window.partitionBy("stretch").orderBy("guest", *order)


def fingerprint_report(docs: DataFrame, k: int = 128) -> DataFrame:
    """Fingerprints every row of ``docs`` (doc_id, text) and an edited version of it.

    The edited text has its last third of code points replaced by as many from
    the start of the next document by falling doc_id. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (estimated resemblance to the edited
    text and to the next document) and ``n_shingles`` (estimated).

    A null text counts as an empty one, whose fingerprint is empty. A table of
    one row follows itself. Repeated rows follow each other. An empty table
    gives an empty result. Other columns are ignored.
    """
    dealt, order = in_stretches(docs)
    own = dealt.withColumn("own", fingerprint(F.col("text"), k))
    rows = own.withColumn("next_text", F.lead("text").over(order)).withColumn("next", F.lead("own").over(order)).where("not guest")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "own", "next").withColumn("changed", fingerprint(F.col("edited"), k))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed"), k).alias("near_edited"), resemblance(F.col("own"), F.col("next"), k).alias("near_next"), distinct_shingles(F.col("own"), k).alias("n_shingles"))
