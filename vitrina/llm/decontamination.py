"""Finds benchmark items in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed slots, other
words stay. Windows of the documents' templates are hash-joined with those of
the benchmark. Windows that line up count if their slots are consistent: one
value of the item always becomes the same value in the document. Where one does
not, the windows without any changed value still count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import U64, lists, signed, small_batches, texts, window_hashes
from vitrina.session import materialize, work_dir

# Units of measure and currency, as written after or instead of a number's own sign.
UNITS = frozenset(
    "mm cm m km mg g kg t ml l ms s sec min h hr hrs mph kmh w kw kwh v mv a ma hz khz mhz ghz pa kpa j kj cal kcal "
    "inch inches ft feet yd mi mile miles oz lb lbs gal metre metres meter meters kilometre kilometres kilometer "
    "kilometers gram grams kilogram kilograms litre litres liter liters second seconds minute minutes hour hours day "
    "days week weeks month months year years degree degrees percent dollar dollars euro euros cent cents pound pounds "
    "usd eur gbp".split())
_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(st|nd|rd|th|%|[a-z]{1,3})?$")
_SLOT, _CAPITAL, _STOP, _EMPTY = 1, 2, 4, 8
_NAME = xxhash.xxh3_64_intdigest("<name>")
_FILTER_BITS = 22


class _Templates(dict):
    """word -> (hash with its four low bits as flags): what it is and how it reads."""

    def __missing__(self, raw: bytes) -> int:
        word = raw.decode("utf-8", "replace")
        core = word.strip(".,;:!?\"'()[]{}<>«»“”‘’…*#&|-_/\\$%" if not any(c.isdigit() for c in word) else ".,;:!?\"'()[]{}<>«»“”…*#&|")
        low, flags = core.lower(), 0
        if _NUMBER.match(low):
            low, flags = "<number>", _SLOT
        elif low in UNITS and len(low) > 1:
            low, flags = "<unit>", _SLOT
        elif core[:1].isupper() and core[1:].islower():
            flags = _CAPITAL
        if not core:
            flags |= _EMPTY
        if word.rstrip("\"')]»”*#&$%")[-1:] in (".", "!", "?", ":", "␞"):
            flags |= _STOP
        value = self[raw] = xxhash.xxh3_64_intdigest(low) & ~15 | flags
        return value


class _Values(dict):
    """word -> hash of its value: the word in lower case without punctuation around it."""

    def __missing__(self, raw: bytes) -> int:
        value = self[raw] = xxhash.xxh3_64_intdigest(raw.lower().strip(b".,;:!?\"'()"))
        return value


def _common_words(benchmark: DataFrame) -> np.ndarray:
    """A filter of the words that the benchmark writes in lower case; those are no names."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Templates()
        for batch in small_batches(batches):
            found = {known[w] >> 64 - _FILTER_BITS for t in texts(batch.column("text")) for w in (t or b"").split() if not known[w] & (_SLOT | _CAPITAL | _EMPTY)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.int64())], ["slot"])

    return _filter(benchmark.select("text").mapInArrow(words, "slot long"))


def _filter(slots: DataFrame) -> np.ndarray:
    """Which places of a filter are taken: at most one row for each reaches the driver."""
    taken = np.zeros(1 << _FILTER_BITS, bool)
    taken[slots.distinct().toPandas()["slot"].to_numpy("int64")] = True
    return taken


def _template(known: _Templates, common: np.ndarray, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """(template hashes, which are slots, raw words) of a text; a line break ends a sentence.

    A capitalised word is a name, but at the start of a sentence only if it is not ``common``.
    """
    if len(known) > 300_000:
        known.clear()
    raw = text.replace(b"\n", " ␞ ".encode()).split()
    found = np.fromiter(map(known.__getitem__, raw), U64, len(raw))
    flags = (found & U64(15)).astype(np.uint8)
    starts = np.ones(len(raw), bool)
    starts[1:] = flags[:-1] & _STOP > 0
    name = flags & _CAPITAL > 0
    name[starts & name] = ~common[(found[starts & name] >> U64(64 - _FILTER_BITS)).astype(np.int64)]
    found = np.where(name, U64(_NAME), found >> U64(4))
    keep = np.flatnonzero(flags & _EMPTY == 0)
    return found[keep], (name | (flags & _SLOT > 0))[keep], [raw[i] for i in keep] if len(keep) < len(raw) else raw


def _windows(rows: DataFrame, key: str, sizes: list[int] | None, window: int, common: np.ndarray, present: np.ndarray | None) -> DataFrame:
    """(key, at, of, size, hash, slots) of each window.

    A window with more slots than other words says little as a template; its
    hash is that of its values, so that only the same values match.

    ``sizes``: window lengths; None takes ``window``, or the text's own length
    if it is shorter. ``present``: hashes outside this filter are left out.
    """
    context = rows.sparkSession.sparkContext
    usual, shared = context.broadcast(common), None if present is None else context.broadcast(present)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = _Templates(), _Values()
        for batch in small_batches(batches):
            owner, at, of, length, hashes, slots = [], [], [], [], [], []
            for row, text in enumerate(texts(batch.column("text"))):
                template, slot, raw = _template(known, usual.value, text or b"")
                exact = None
                if len(values) > 300_000:
                    values.clear()
                for size in sizes or [min(window, len(template))]:
                    if not 0 < size <= len(template):
                        continue
                    found = window_hashes(template, size)
                    literal = size - np.convolve(slot, np.ones(size, np.int64), "valid")
                    heavy = 2 * literal < size
                    if heavy.any():
                        if exact is None:
                            exact = np.fromiter(map(values.__getitem__, raw), U64, len(raw))
                        found = np.where(heavy, window_hashes(exact, size), found)
                    keep = np.ones(len(found), bool)
                    if shared is not None:
                        keep = shared.value[(found >> U64(64 - _FILTER_BITS)).astype(np.int64)]
                    for i in np.flatnonzero(keep).tolist():
                        owner.append(row)
                        at.append(i)
                        of.append(len(found))
                        length.append(size)
                        hashes.append(int(found[i]))
                        slots.append(np.array([values[raw[i + j]] for j in np.flatnonzero(slot[i : i + size])], U64))
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(owner, pa.int64())), pa.array(at, pa.int32()), pa.array(of, pa.int32()), pa.array(length, pa.int32()), pa.array(signed(np.array(hashes, U64))), lists(slots)], [key, "at", "of", "size", "hash", "slots"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(cut, f"{key} {kind}, at int, of int, size int, hash long, slots array<long>")


def document_key() -> F.Column:
    """Tells rows with one doc_id and different texts apart."""
    return F.xxhash64("doc_id", "text")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.4) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A pair counts
    when windows of ``window`` template words, consistent in their slots, cover
    ``min_share`` of the item's. An item with fewer words is one window.
    Windows with more slots than words match only with the same values.
    Returns ``doc_id``, ``item_id``, ``share`` (0 to 1), ``new_values`` (slots
    whose value differs from the item's: 0 for a plain copy) and ``doc_key``
    (see ``document_key``).

    Null and empty texts match nothing. Rows with a null id are reported with
    it. Repeated rows and items are reported once. Other columns are ignored.
    """
    spark = docs.sparkSession
    common = _common_words(benchmark)
    items = materialize(_windows(benchmark, "item_id", None, window, common, None).distinct(), work_dir(spark, "items"))
    slot = F.expr(f"shiftrightunsigned(hash, {64 - _FILTER_BITS})")
    present = _filter(items.select(slot.alias("slot")))
    lengths = sorted(r["size"] for r in items.select("size").distinct().collect())
    keyed = docs.select(F.struct("doc_id", document_key().alias("doc_key")).alias("doc"), "text")
    seen = _windows(keyed, "doc", lengths, window, common, present).select("doc", F.col("at").alias("doc_at"), "hash", "size", F.col("slots").alias("doc_slots"))

    lined = seen.join(items, ["hash", "size"]).where(F.size("slots") == F.size("doc_slots")).withColumn("shift", F.col("doc_at") - F.col("at"))
    pairs = F.flatten(F.collect_set(F.arrays_zip(F.col("slots").alias("a"), F.col("doc_slots").alias("b"))))
    runs = lined.groupBy("doc", "item_id", "shift").agg(F.collect_set("at").alias("windows"), F.collect_set(F.when(F.col("slots") == F.col("doc_slots"), F.col("at"))).alias("same"), F.max("of").alias("of"), F.array_distinct(pairs).alias("p"))
    steady = runs.withColumn("windows", F.expr("if(size(array_distinct(transform(p, x -> x.a))) = size(p), windows, same)")).where("size(windows) > 0")
    # A window of the item counts once, however often the document holds it.
    share = F.size(F.array_distinct(F.flatten(F.collect_set("windows")))) / F.max("of")
    matches = steady.groupBy("doc", "item_id").agg(share.alias("share"), F.max(F.expr("size(filter(p, x -> x.a <> x.b))")).alias("new_values")).where(F.col("share") >= min_share)
    return materialize(matches, work_dir(spark, "matches")).select("doc.doc_id", "item_id", "share", "new_values", "doc.doc_key")
