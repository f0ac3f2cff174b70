"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of its letter n-grams. Each language has
a few centroids, found by clustering a sample of its texts, because texts of
one language differ in kind. The nearest centroid by cosine gives the
language; a text too far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import small_batches
from vitrina.session import materialize, work_dir

UNKNOWN = "und"
_SIZE = 1 << 13
_LETTERS = 0x110000
_PART = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Centroids, the language of each, n-gram weights and the least accepted cosine."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray


def _letter_table() -> np.ndarray:
    """Code point -> itself for letters, 0 for all else."""
    table = np.arange(_LETTERS, dtype=np.uint32)
    table[[not chr(i).isalpha() for i in range(_LETTERS)]] = 0
    return table


def ngrams(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """Counts of hashed 1- to 3-grams of letters and word ends; None without a letter."""
    if not text:
        return None
    counts = np.zeros(_SIZE, np.float32)
    for start in range(0, len(text), _PART):
        codes = np.frombuffer(text[start : start + _PART].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = letters[codes]
        solid = codes > 0
        if not solid.any():
            continue
        keep = solid.copy()
        keep[1:] |= solid[:-1]
        codes = np.concatenate([[0], codes[keep], [0]]).astype(np.uint32)
        two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
        three = two[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
        for grams in (codes[codes > 0] * np.uint32(0x165667B1), two, three):
            counts += np.bincount((grams ^ grams >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(19), minlength=_SIZE)
    return counts if counts.any() else None


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors."""
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _band(counts: np.ndarray) -> np.ndarray:
    """Length class of a text: short texts lie farther from any centroid."""
    return np.log2(1 + counts.sum(1)).astype(np.int64).clip(0, 31)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each n-gram occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total = _letter_table(), np.zeros(_SIZE + 1, np.int64)
        for batch in small_batches(batches):
            for text in batch.column("text").to_pylist():
                found = ngrams(text, letters)
                if found is not None:
                    total[:-1] += found > 0
                    total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_SIZE + 1), pa.int32()), pa.array(total)], ["gram", "n"])

    rows = texts.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(_SIZE + 1, np.int64)
    total[rows["gram"]] = rows["n"]
    return total[:-1], int(total[-1])


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from spread-out starting points; k centroids at most."""
    centres = [vectors.mean(0)]
    near = vectors @ centres[0]
    for _ in range(min(k, len(vectors)) - 1):
        centres.append(vectors[near.argmin()])
        near = np.maximum(near, vectors @ centres[-1])
    centres = np.array(centres)
    for _ in range(12):
        own = (vectors @ centres.T).argmax(1)
        centres = np.array([vectors[own == i].mean(0) for i in range(len(centres)) if (own == i).any()])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def train(labelled: DataFrame, centroids: int = 4, sample: int = 800) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang); rows without text or lang are skipped.

    N-gram weights come from all rows. The centroids come from about
    ``sample`` rows of each language, picked by a hash of the row.
    """
    spark = labelled.sparkSession
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)).alias("pick"))
    frequency, texts = _document_frequencies(rows)
    idf = np.log((1 + texts) / (1 + frequency)).astype(np.float32) + 0.1
    share = rows.groupBy(F.col("lang").alias("l")).agg((F.lit(float(sample << 30)) / F.count("*")).alias("below"))
    share = materialize(share, work_dir(spark, "languages"))
    picked = rows.join(F.broadcast(share), F.col("lang") == F.col("l")).where("pick < below").select("lang", "text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, found = _letter_table(), {}
        for batch in small_batches(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                counts = ngrams(text, letters) if len(found.setdefault(lang, [])) < 2 * sample else None
                if counts is not None:
                    found[lang].append(counts)
        bands = np.full((2, 32), np.inf)
        for lang, counts in found.items():
            if not counts:
                continue
            counts = np.array(counts)
            vectors = _vectors(counts, idf)
            centres = _cluster(vectors, centroids)
            np.minimum.at(bands[0], _band(counts), (vectors @ centres.T).max(1))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(centres), pa.string()), pa.array([c.astype(np.float32).tobytes() for c in centres], pa.binary())], ["lang", "vector"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.string()), pa.array([bands[0].tobytes()], pa.binary())], ["lang", "vector"])

    found = picked.repartition(1).mapInArrow(fit, "lang string, vector binary").collect()
    least = np.frombuffer(next((r["vector"] for r in found if r["lang"] is None), np.full(32, np.inf).tobytes()))
    model = sorted((r["lang"], bytes(r["vector"])) for r in found if r["lang"] is not None)
    # Half the cosine of the farthest text of that length or a longer one; unseen lengths take the nearest.
    least = np.minimum.accumulate(least[::-1])[::-1]
    least = np.where(np.isfinite(least), least, least[np.isfinite(least)].max(initial=0)) * 0.5
    vectors = np.array([np.frombuffer(v, np.float32) for _, v in model]).reshape(-1, _SIZE)
    return LanguageModel([lang for lang, _ in model], vectors, idf, least)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``accepted`` to each row of ``docs`` (text, ...).

    ``score`` is the cosine to the nearest centroid (0 to 1). ``accepted`` is
    false where that is too far for a text of this length. A text that is null
    or has no letter, or any text under a model without languages, gets
    'und', 0 and false. Only the text is looked at, all of it. Repeated rows
    and other columns are kept; input columns of the three names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, model = _letter_table(), shared.value
        for batch in small_batches(batches, 500):
            counts = [ngrams(t, letters) for t in batch.column("text").to_pylist()]
            rows = [i for i, c in enumerate(counts) if c is not None and model.languages]
            lang, score, accepted = np.full(len(counts), UNKNOWN, object), np.zeros(len(counts)), np.zeros(len(counts), bool)
            if rows:
                found = np.array([counts[i] for i in rows])
                near = _vectors(found, model.idf) @ model.centroids.T
                best = near.max(1)
                lang[rows] = [model.languages[i] for i in near.argmax(1)]
                score[rows] = best.clip(0, 1)
                accepted[rows] = best >= model.least[_band(found)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)], [*batch.schema.names, "lang_pred", "score", "accepted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, lang_pred string, score double, accepted boolean")
