"""Quality grades by ordinal regression on rated texts.

One weight per hashed text feature gives a text its level; ordered thresholds
cut the levels into grades (a cumulative-link model). The model yields the
expected grade and the probability of reaching the best one, by which texts
are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import small_batches, texts

_BITS = 20
_MARKS = b".,;:!?\"'()[]{}<>*#&$%|-_/\\~^+=@"


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the thresholds between grades 0, 1, ..., rising."""

    weights: np.ndarray
    thresholds: np.ndarray


class _Features(dict):
    """word -> the places of its letters and of its marks and case, in one number."""

    def __missing__(self, word: bytes) -> int:
        core = word.strip(_MARKS)
        shape = bytes(c for c in word if c in _MARKS) + (b"A" if core.isupper() and len(core) > 1 else b"a")
        places = [xxhash.xxh3_64_intdigest(part, seed) >> (64 - _BITS) for seed, part in enumerate((core.lower(), shape))]
        value = self[word] = places[0] << _BITS | places[1]
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """The distinct places of a whole text; place 0 is always there."""
        if len(self) > 400_000:
            self.clear()
        words = (text or b"").split()
        both = np.unique(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        return np.unique(np.concatenate([[0], both >> _BITS, both & (1 << _BITS) - 1]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, size: int, steps: int = 250, penalty: float = 2e-4, least: int = 5) -> QualityModel:
    """Maximum-likelihood weights and thresholds by Adam over all rows at once.

    Features that occur in fewer than ``least`` rows get no weight.
    """
    top = int(grades.max(initial=1))
    column = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    often = np.bincount(column, minlength=size) >= least
    row, column = row[often[column]], column[often[column]]
    kept, column = np.unique(column, return_inverse=True)
    # The first threshold and the logarithms of the gaps are free, which keeps the order.
    share = np.cumsum(np.bincount(grades, minlength=top + 1))[:-1] / len(grades)
    start = np.log((share + 1e-3) / (1 - share + 1e-3))
    value = np.concatenate([np.zeros(len(kept)), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    first, second = np.zeros_like(value), np.zeros_like(value)

    def thresholds() -> np.ndarray:
        return value[len(kept)] + np.concatenate([[0], np.cumsum(np.exp(value[len(kept) + 1 :]))])

    for step in range(1, steps + 1):
        level = np.bincount(row, value[column], len(rows))
        edges = np.concatenate([[-np.inf], thresholds(), [np.inf]])
        below, upto = _sigmoid(edges[grades] - level), _sigmoid(edges[grades + 1] - level)
        chance = np.maximum(upto - below, 1e-9)
        slope = (1 - upto - below) / len(rows)
        gradient = np.zeros_like(value)
        gradient[: len(kept)] = np.bincount(column, slope[row], len(kept)) + penalty * value[: len(kept)]
        moves = np.bincount(grades, -upto * (1 - upto) / chance, top + 1)[:top] + np.bincount(grades, below * (1 - below) / chance, top + 1)[1:]
        moves /= len(rows)
        gradient[len(kept)] = moves.sum()
        gradient[len(kept) + 1 :] = np.cumsum(moves[::-1])[::-1][1:] * np.exp(value[len(kept) + 1 :])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        value -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(size, np.float32)
    weights[kept] = value[: len(kept)]
    return QualityModel(weights, thresholds())


def train(docs: DataFrame, ratings: DataFrame, sample: int = 20_000) -> QualityModel | None:
    """Learns from ``docs`` (doc_id, text) rated in ``ratings`` (doc_id, grade: 0 is worst).

    At most about ``sample`` rated rows are used, picked by a hash of the
    doc_id. Ratings without a grade or a document are skipped. None if there
    are no two different grades.
    """
    rated = ratings.where("grade is not null and doc_id is not null").select("doc_id", "grade")
    total, low, high = rated.agg(F.count("*"), F.min("grade"), F.max("grade")).first()
    if not total or low == high:
        return None
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30))
    picked = docs.where(share).select("doc_id", "text").join(rated.where(share), "doc_id").select("text", F.col("grade").cast("long").alias("grade"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rows, grades = _Features(), [], []
        for batch in small_batches(batches):
            rows.extend(known.of(t).astype(np.int32) for t in texts(batch.column("text")))
            grades.extend(batch.column("grade").to_pylist())
        if len(rows):
            model = fit_ordinal(rows, np.array(grades), 1 << _BITS)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.thresholds.tolist()], pa.list_(pa.float64()))], ["weights", "thresholds"])

    found = picked.repartition(1).mapInArrow(fit, "weights binary, thresholds array<double>").collect()
    return QualityModel(np.frombuffer(found[0]["weights"], np.float32), np.array(found[0]["thresholds"])) if found else None


def grade(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Grades each row of ``docs`` (text, ...) by its whole text.

    Returns the columns of ``docs`` plus ``expected_grade`` (0 to the highest
    grade) and ``best_probability`` (of the highest grade); input columns of
    these names are replaced. A null or empty text is graded by the model's
    constant term. Without a model both are null. Repeated rows are kept.
    """
    docs = docs.drop("expected_grade", "best_probability")
    if model is None:
        return docs.withColumns({c: F.lit(None).cast("double") for c in ("expected_grade", "best_probability")})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = _Features(), shared.value
        for batch in small_batches(batches):
            level = np.array([model.weights[known.of(t)].sum(dtype=np.float64) for t in texts(batch.column("text"))])
            reach = _sigmoid(level[:, None] - model.thresholds[None, :])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach.sum(1)), pa.array(reach[:, -1])], [*batch.schema.names, "expected_grade", "best_probability"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(apply, f"{fields}, expected_grade double, best_probability double")
