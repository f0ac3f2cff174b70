"""Exact n-gram Jaccard join through a token-group matrix.

Documents are sets of word shingles. Equal sets form one *class*. Two sets
that reach the threshold must share a shingle among the rarest few of each
(their *prefix*), so only classes with a shared prefix shingle go on. They
are partitioned into groups of similar classes; the matrix says which groups
hold which prefix shingle. Group pairs without a common entry stay closed.
For the rest, a class is compared with the other group's members only if its
overlap with the union of the group's shingles could reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.components import connected_components
from vitrina.llm.words import U64, TextHashes, lists, mix, shingle_set, signed, small_batches, texts, window_hashes
from vitrina.session import materialize, work_dir

_COUNTER_BITS = 20
_BLOCKS = 64
_GROUP = 512
_GROUP_SHINGLES = 1 << 18
_COLUMNS = 4096
_BROADCAST_ROWS = 500_000


def _needed(sizes, percent: int):
    """The overlap that a set of this size needs to reach the threshold."""
    return (sizes * percent + 99) // 100


def shingle_counts(docs: DataFrame, shingle: int) -> np.ndarray:
    """How often shingles occur in all texts, in a fixed number of counters.

    Shingles share counters by their hash, so the result has the same size
    for any corpus. It only sets the order in which shingles are tried.
    """
    width = (1 << _COUNTER_BITS) // _BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = TextHashes(), np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in small_batches(batches):
            found = [window_hashes(known.of(t), shingle) for t in texts(batch.column("text")) if t]
            if found:
                slots = (np.concatenate(found) >> U64(64 - _COUNTER_BITS)).astype(np.int64)
                total += np.bincount(slots, minlength=1 << _COUNTER_BITS)
        yield packed(dict(enumerate(total.reshape(_BLOCKS, width))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(part, np.int64)
        yield packed(sums)

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    counts = np.zeros((_BLOCKS, width), np.int64)
    for row in rows:
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return counts.reshape(-1)


def _set_id(found: np.ndarray) -> int:
    """One signed long for a set of shingles."""
    parts = mix(np.bitwise_xor.reduce(found, keepdims=True) + U64(len(found)))
    return int(signed(mix(found.sum(keepdims=True) ^ parts))[0])


def _profiles(docs: DataFrame, counts: np.ndarray, shingle: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, prefix): a task lists the prefix of a set once."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, listed, counts = TextHashes(), set(), shared.value
        for batch in small_batches(batches):
            sizes, ids, prefixes = [], [], []
            for text, named in zip(texts(batch.column("text")), batch.column("doc_id").is_valid().to_pylist(), strict=True):
                found = shingle_set(known.of(text or b""), shingle)
                sizes.append(size := len(found))
                if not size:
                    ids.append(None)
                    prefixes.append(None)
                    continue
                ids.append(own := _set_id(found))
                if own in listed or not named:
                    prefixes.append(None)
                    continue
                listed.add(own)
                rank = counts[(found >> U64(64 - _COUNTER_BITS)).astype(np.int64)].clip(0, (1 << 22) - 1).astype(U64) << U64(42) | (found & U64((1 << 42) - 1))
                keep = size - int(_needed(size, percent)) + 1
                prefixes.append(found[np.argpartition(rank, keep - 1)[:keep]] if keep < size else found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists(prefixes)], ["doc_id", "n_shingles", "set_id", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(profile, f"doc_id {kind}, n_shingles long, set_id long, prefix array<long>")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Which sets of two groups (or of one) link, as a matrix of booleans.

    Sets whose overlap with the other group's union is too small are never
    compared with its members.
    """
    both = left + (right or [])
    sizes = np.array([len(x) for x in both])
    owner = np.repeat(np.arange(len(both)), sizes)
    _, token, times = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    m = len(left)
    if right is None:
        common = times > 1
    else:
        in_left = np.bincount(token[owner < m], minlength=len(times)) > 0
        common = in_left & (np.bincount(token[owner >= m], minlength=len(times)) > 0)
    use = common[token]
    open_ = np.bincount(owner[use], minlength=len(both)) >= _needed(sizes, percent)
    use &= open_[owner]
    links = np.zeros((m, len(both) - m if right is not None else m), bool)
    if not use.any():
        return links
    owner, (kept, column) = owner[use], np.unique(token[use], return_inverse=True)
    rows, row = np.unique(owner, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    a = np.flatnonzero(rows < m)
    b = np.flatnonzero(rows >= m) if right is not None else a
    if not len(a) or not len(b):
        return links
    inter = np.zeros((len(a), len(b)), np.float64)
    cuts = np.searchsorted(column, np.arange(0, len(kept) + _COLUMNS, _COLUMNS))
    for k, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        part = np.zeros((len(rows), min(_COLUMNS, len(kept) - k * _COLUMNS)), np.float32)
        part[row[lo:hi], column[lo:hi] - k * _COLUMNS] = 1
        inter += part[a] @ part[b].T
    x, y = sizes[rows[a]], sizes[rows[b]]
    found = 100 * inter >= percent * (x[:, None] + y[None, :] - inter)
    links[np.ix_(rows[a], rows[b] - (m if right is not None else 0))] = found
    if right is None:
        np.fill_diagonal(links, False)
    return links


def _linked(ids: list[int], sides: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int, int]]:
    """(set, smallest set reached, number of links) of each linked set of a group pair."""
    left = [i for i, side in enumerate(sides) if side == 0]
    right = [i for i, side in enumerate(sides) if side == 1]
    links = _overlaps([sets[i] for i in left], [sets[i] for i in right] if right else None, percent)
    if not links.any():
        return []
    whole = np.zeros((len(ids), len(ids)), bool)
    if right:
        whole[np.ix_(left, right)] = links
        whole |= whole.T
    else:
        whole = links
    label = np.argsort(np.argsort(ids))
    while True:
        lower = np.minimum(label, np.where(whole, label[None, :], len(ids)).min(1))
        if (lower == label).all():
            break
        label = lower
    ranked, degree = sorted(ids), whole.sum(1)
    return [(ids[i], ranked[label[i]], int(degree[i])) for i in np.flatnonzero(degree)]


def _packed(docs: DataFrame) -> DataFrame:
    """(set_id, group, text) with compressed texts, as they are moved several times."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in small_batches(batches):
            found = [packer.compress(t) if t else None for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("group"), pa.array(found, pa.binary())], ["set_id", "group", "text"])

    return docs.select("set_id", "group", "text").mapInArrow(pack, "set_id long, group long, text binary")


def _open_groups(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links of all group pairs; rows (pair, side, set_id, text) come sorted by pair."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, now, held, out = TextHashes(), None, {}, []
        unpacker = zstandard.ZstdDecompressor()

        def close() -> None:
            if len(held) > 1:
                ids = list(held)
                out.extend(_linked(ids, [held[i][0] for i in ids], [held[i][1] for i in ids], percent))

        for batch in small_batches(batches):
            for pair, side, own, text in zip(*(batch.column(c).to_pylist() for c in ("pair", "side", "set_id", "text")), strict=True):
                if pair != now:
                    close()
                    now, held = pair, {}
                found = shingle_set(known.of(unpacker.decompress(text) if text else b""), shingle)
                if own not in held and len(found) and _set_id(found) == own:
                    held[own] = (side, found)
            if len(out) > 10_000:
                yield rows(out)
                out.clear()
        close()
        yield rows(out)

    def rows(out: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["a", "b", "links"])

    return members.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long, links long")


def _grouped(hits: DataFrame, sizes: DataFrame) -> DataFrame:
    """(set_id, group): similar sets together, in groups of bounded size.

    A set follows its most common prefix shingle, and that one the most common
    shingle met in the same sets, so variants of one text come together.
    """
    parts = F.ceil(F.greatest(F.sum("n") / _GROUP, F.sum("size") / _GROUP_SHINGLES))
    tops = hits.groupBy("set_id").agg(F.max(F.struct("times", "token")).alias("top")).withColumn("leader", F.col("top.token"))
    tops = materialize(tops.join(sizes, "set_id"), work_dir(hits.sparkSession, "leaders"))
    leaders = tops.groupBy("leader").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    above = hits.join(tops, "set_id").groupBy(F.col("token").alias("leader")).agg(F.max("top")["token"].alias("family"))
    step = materialize(above.join(leaders, "leader"), work_dir(hits.sparkSession, "leaders"))
    for _ in range(2):
        higher = step.select(F.col("leader").alias("family"), F.col("family").alias("next"))
        step = step.join(higher, "family").select("leader", "n", "size", F.col("next").alias("family"))
    step = materialize(step, work_dir(hits.sparkSession, "leaders"))
    own = step.groupBy("leader").agg(parts.alias("own"))
    shared = step.join(own.where("own = 1"), "leader").groupBy("family").agg(parts.alias("shared"))
    plan = step.join(own, "leader").join(shared, "family", "left").select("leader", "own", F.xxhash64("family", F.expr("pmod(xxhash64(leader), shared)")).alias("bin"))
    return tops.join(plan, "leader").select("set_id", F.when(F.col("own") > 1, F.xxhash64("leader", F.expr("pmod(set_id, own)"), F.lit(1))).otherwise(F.col("bin")).alias("group"))


def _holders(entries: DataFrame) -> DataFrame:
    """One row per prefix shingle: the groups that hold it, with the range of sizes and roots of their sets."""
    groups = entries.groupBy("token", "group").agg(
        F.min("size").alias("low"), F.max("size").alias("high"), F.min("root").alias("first"), F.max("root").alias("last"))
    return groups.groupBy("token").agg(F.collect_list(F.struct("group", "low", "high", "first", "last")).alias("holders"))


def _across(entries: DataFrame, percent: int) -> DataFrame:
    """(set_id, pair, side) that compares sets with the other groups they could link to.

    A set meets a group only if that holds one of its prefix shingles and has
    sets of a fitting size and of another ``root``.
    """
    fits = F.expr(f"""filter(holders, h -> h.group <> group and (h.first <> root or h.last <> root)
        and 100 * size >= {percent} * h.low and 100 * h.high >= {percent} * size)""")
    met = entries.join(_holders(entries), "token").select("set_id", "group", F.explode(fits["group"]).alias("other"))
    return met.select("set_id", "group", "other").distinct().select(
        "set_id", F.xxhash64(F.least("group", "other"), F.greatest("group", "other")).alias("pair"), F.expr("int(group > other)").alias("side"))


def _spokes(entries: DataFrame) -> DataFrame:
    """(set_id, pair, side) that compares one set of each prefix shingle with the shingle's sets of other roots."""
    hubs = entries.groupBy("token").agg(F.min(F.struct("set_id", "root", "group")).alias("hub"))
    met = entries.join(hubs, "token").where("root <> hub.root and group <> hub.group").select("set_id", F.col("hub.set_id").alias("hub")).distinct()
    parts = met.groupBy("hub").agg(F.ceil(F.count("*") / _GROUP).alias("parts"))
    met = met.join(parts, "hub").select("set_id", "hub", F.xxhash64("hub", F.expr("pmod(set_id, parts)")).alias("pair"))
    return met.select("set_id", "pair", F.lit(0).alias("side")).unionByName(met.select(F.col("hub").alias("set_id"), "pair", F.lit(1).alias("side")).distinct())


def _unjoined(entries: DataFrame, links: DataFrame) -> DataFrame:
    """The entries of shingles whose sets lie in several components, with each set's ``root``."""
    spark = entries.sparkSession
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    rooted = entries.drop("root").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")).repartition("token")
    # The same columns on both sides, so that they share one shuffle.
    ends = rooted.groupBy("token").agg(F.min(F.struct("root", "set_id", "group", "size")).alias("low"), F.max(F.struct("root", "set_id", "group", "size")).alias("high"))
    return materialize(rooted.join(ends.where("low.root <> high.root").select("token"), "token"), work_dir(spark, "unjoined"))


def _with_texts(wanted: DataFrame, sets: DataFrame) -> DataFrame:
    """``wanted`` (set_id, pair, side) with texts. Few rows are broadcast, so that ``sets`` need not be shuffled."""
    wanted = materialize(wanted, work_dir(wanted.sparkSession, "wanted"))
    few = wanted.count() <= _BROADCAST_ROWS
    return sets.drop("group").join(F.broadcast(wanted) if few else wanted, "set_id")


def jaccard_components(docs: DataFrame, shingle: int = 5, percent: int = 75, count_links: bool = True) -> DataFrame:
    """Near-duplicate components of ``docs`` (doc_id, text).

    Two documents link when 100 * intersection >= percent * union of their
    distinct word shingles; one with fewer words than ``shingle`` has its
    whole sequence as its only shingle. Returns, for each row:

    - ``doc_id``, ``n_shingles`` (size of the set);
    - ``component_id``: the smallest doc_id reachable by links, itself included;
    - ``set_id``: equal for equal shingle sets, null for empty ones;
    - ``n_links``: how many different shingle sets its set links with.

    Counting links takes a comparison of every two similar sets. Without
    ``count_links`` there is no ``n_links``, and sets are compared only while
    that can still join two components: first within groups, then with one set
    of each shared shingle, then all that are left. Components are the same.

    Null, empty and blank texts have an empty set and link with nothing.
    Rows with a null doc_id return a null component and link with nothing.
    Repeated rows return repeated results; rows with one doc_id and different
    texts are separate documents. An empty table gives an empty result. Other
    columns are ignored. Set identities are 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    profiles = materialize(_profiles(docs, shingle_counts(docs, shingle), shingle, percent), work_dir(spark, "profiles"))
    named = profiles.where("doc_id is not null and set_id is not null")

    prefixes = profiles.select(F.explode("prefix").alias("token"), "set_id").repartition("token")
    common = prefixes.groupBy("token").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("times")).where("low <> high")
    hits = materialize(prefixes.join(common.select("token", "times").hint("shuffle_hash"), "token"), work_dir(spark, "hits"))

    first = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
    groups = materialize(_grouped(hits, first.select("set_id", "size")).join(first, "set_id"), work_dir(spark, "groups"))
    sets = materialize(_packed(docs.join(groups.select("set_id", "doc_id", "group"), "doc_id")), work_dir(spark, "sets"))
    entries = hits.join(groups, "set_id").select("token", "set_id", "group", "size")

    def compared(members: DataFrame) -> DataFrame:
        return materialize(_open_groups(members, shingle, percent), work_dir(spark, "links"))

    links = compared(sets.select("set_id", F.col("group").alias("pair"), F.lit(0).alias("side"), "text"))
    if count_links:
        links = links.unionByName(compared(_with_texts(_across(entries.withColumn("root", F.col("group")), percent), sets)))
    else:
        entries = _unjoined(entries, links)
        links = links.unionByName(compared(_with_texts(_spokes(entries), sets)))
        links = links.unionByName(compared(_with_texts(_across(_unjoined(entries, links), percent), sets)))

    roots = connected_components(links.select("a", "b"))
    classes = first.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(lowest, "root").select("set_id", "component_id")
    found = profiles.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"), "set_id")
    if not count_links:
        return found
    degrees = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
    return found.join(degrees, "set_id", "left").select(
        *found.columns, F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).alias("n_links"))
