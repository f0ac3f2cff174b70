"""Finds passwords, keys and tokens left in texts.

Rules find the plain cases. A small convolutional network over characters judges
every other candidate, a long run of letters, digits and signs, by its looks and
by the text around it. It learns from all labelled findings: these are dealt into
parts of bounded size, every part learns on from the same weights, and the means
of their weights open the next round. Its outputs are calibrated on findings held
back from training, and its threshold finds the wanted share of the secrets among
those.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.session import materialize, work_dir

#: The rules by kind: pattern, the group whose length counts, its least length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    # Shorter runs, as in most words, can't be findings and are not looked at.
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
#: What the network finds beyond the rules.
LEARNED = "learned"
KINDS = [*RULES, LEARNED]
CANDIDATE = re.compile("[A-Za-z0-9+/_=.-]{16,}")

#: Characters of a window: before the candidate, of the candidate, after it.
BEFORE, INSIDE, AFTER = 24, 64, 8
LENGTH = BEFORE + INSIDE + AFTER
OUTSIDE_ASCII, NOTHING = 127, 0
#: Codes of characters inside the candidate follow those outside.
CODES = 256

#: Findings that one task learns from at a time, and of each label in a batch.
PART, BATCH = 20_000, 64
#: Outputs of the network are counted in steps of this size.
STEP = 1 / 256

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the rules find, each kind without overlaps."""
    found = []
    for kind, (pattern, group, least) in RULES.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """The codes of a candidate and its surroundings, in several windows if it is long."""
    found = []
    for at in range(start, end, INSIDE):
        codes = np.zeros(LENGTH, np.uint8)
        stop = min(end, at + INSIDE)
        for part, offset in ((text[max(0, at - BEFORE) : at], BEFORE - min(at, BEFORE)), (text[at:stop], BEFORE), (text[stop : stop + AFTER], BEFORE + stop - at)):
            own = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
            codes[offset : offset + len(own)] = np.minimum(own, OUTSIDE_ASCII)
        codes[BEFORE : BEFORE + stop - at] |= 128
        found.append(codes)
    return found


def without_surroundings(codes: np.ndarray) -> np.ndarray:
    """Windows that show the candidates alone."""
    return np.where(codes >= 128, codes, NOTHING).astype(np.uint8)


class Network(NamedTuple):
    """Embedded characters, one convolution, the maximum of each filter, one sum."""

    letters: np.ndarray
    filters: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    WIDTH = 5

    def patches(self, codes: np.ndarray) -> np.ndarray:
        seen = np.lib.stride_tricks.sliding_window_view(codes, self.WIDTH, axis=1)
        return self.letters[seen].reshape(*seen.shape[:2], -1)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        if not len(codes):
            return np.zeros(0)
        peaks = np.concatenate([np.maximum(self.patches(part) @ self.filters + self.shifts, 0).max(axis=1)
                                for part in np.array_split(codes, len(codes) // 512 + 1)])
        return peaks @ self.weights + self.bias[0]

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        patches = self.patches(codes)
        answers = patches @ self.filters + self.shifts
        at = answers.argmax(axis=1)
        peaks = np.take_along_axis(answers, at[:, None], axis=1)[:, 0]
        held = np.maximum(peaks, 0)
        error = (sigmoid(held @ self.weights + self.bias[0]) - labels) / len(labels)
        back = error[:, None] * self.weights * (peaks > 0)
        seen = np.take_along_axis(patches, at[:, :, None], axis=1)
        letters = np.zeros_like(self.letters)
        own = codes[np.arange(len(codes))[:, None, None], at[:, :, None] + np.arange(self.WIDTH)]
        np.add.at(letters, own, np.einsum("nf,df->nfd", back, self.filters).reshape(*own.shape, -1))
        return [letters, np.einsum("nfd,nf->df", seen, back), back.sum(0), error @ held, error.sum(keepdims=True)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model(NamedTuple):
    network: Network
    #: Slope and shift that turn the network's outputs into probabilities.
    slope: float
    shift: float
    threshold: float

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(codes) + self.shift)


def fit_network(codes: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0, size: int = 8, filters: int = 32,
                start: Network | None = None, turn: tuple[int, int] = (0, 1)) -> Network:
    """Trains with Adam on batches with as many secrets as other candidates.

    Over all steps every row is used; there are more steps if that takes more.
    ``turn`` (number, of how many) does only one stretch of the steps, from ``start``.
    """
    chance = np.random.default_rng(seed)
    width = Network.WIDTH * size
    parts = [p.copy() for p in start] if start else [
        chance.normal(0, 0.3, (CODES, size)), chance.normal(0, width ** -0.5, (width, filters)), np.zeros(filters),
        chance.normal(0, filters ** -0.5, filters), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    sides = [np.flatnonzero(labels == side) for side in (0, 1)]
    steps = max(steps, *[-(-len(side) // BATCH) for side in sides])
    order = np.random.default_rng(seed + 1)
    drawn = [np.concatenate([order.permutation(side) for _ in range(-(-steps * BATCH // len(side)))])[: steps * BATCH].reshape(steps, BATCH)
             for side in sides]
    first, last = (steps * n // turn[1] for n in (turn[0], turn[0] + 1))
    for step, rows in enumerate(np.concatenate(drawn, 1)[first:last], 1):
        batch = codes[rows]
        alone = chance.random(len(rows)) < 0.5
        batch[alone] = without_surroundings(batch[alone])
        for i, g in enumerate(Network(*parts).gradients(batch, labels[rows])):
            mean[i] += 0.1 * (g - mean[i])
            square[i] += 0.01 * (g * g - square[i])
            parts[i] = parts[i] - 0.01 * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-8)
    return Network(*parts)


def calibrated(logits: np.ndarray, labels: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic fit to outputs that occur so many ``times``, with
    the labels drawn in a little so that it stays finite."""
    secrets, others = times[labels == 1].sum(), times[labels == 0].sum()
    target = np.where(labels == 1, 1 - 1 / (secrets + 2), 1 / (others + 2))
    x, found = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ found)
        curve = (x * (times * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, x.T @ (times * (p - target))), -1, 1)
    return float(found[0]), float(found[1])


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def labelled_candidates(texts: DataFrame) -> DataFrame:
    """(codes, secret): every candidate of all texts; those that overlap a rule's finding count as secrets."""

    @F.pandas_udf("array<struct<codes:binary,secret:boolean>>")
    def label(column: pd.Series) -> pd.Series:
        def of(text):
            known = rule_spans(text or "")
            return [{"codes": codes.tobytes(), "secret": any(start < e and s < end for _, s, e in known)}
                    for start, end in candidates(text or "") for codes in windows(text, start, end)]

        return column.map(of)

    return texts.select(F.explode(label("text")).alias("c")).select("c.codes", "c.secret")


def dealt(findings: DataFrame, counts: dict[bool, int]) -> DataFrame:
    """``findings`` with a ``part``: each row in one, or in every one if its label has few rows."""
    parts = -(-sum(counts.values()) // PART)
    few = [side for side, n in counts.items() if n < BATCH * parts]
    own = F.array(F.pmod(F.xxhash64("codes", "secret"), F.lit(parts)).cast("int"))
    return findings.withColumn("part", F.explode(F.when(F.col("secret").isin(few), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(own)))


def learnt(rows: DataFrame, start: Network | None, steps: int, turn: tuple[int, int]) -> Network:
    """The mean of the networks that learn on from ``start``, each with one part of ``rows`` (codes, secret, part)."""

    def learn(table: pa.Table) -> pa.Table:
        own = fit_network(*_arrays(sorted(zip(table["codes"].to_pylist(), table["secret"].to_pylist(), strict=True))), steps, start=start, turn=turn)
        return pa.table({"weights": pa.array([np.concatenate([p.reshape(-1) for p in own])])})

    # Rounded, so that the order in which parts are added does not show.
    means = (rows.groupBy("part").applyInArrow(learn, "weights array<double>").select(F.posexplode("weights").alias("at", "weight"))
             .groupBy("at").agg(F.round(F.avg("weight"), 12).alias("weight")).collect())
    shapes = [p.shape for p in start or fit_network(*_arrays([(bytes(LENGTH), True), (bytes(LENGTH), False)]), 1)]
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return Network(*[p.reshape(s) for p, s in zip(np.split(np.array([r.weight for r in sorted(means)]), ends[:-1]), shapes, strict=True)])


def _arrays(rows: list[tuple[bytes, bool]]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(bytes(c) for c, _ in rows), np.uint8).reshape(-1, LENGTH), np.array([s for _, s in rows], float)


def judged(rows: DataFrame, network: Network) -> pd.DataFrame:
    """How often the network gives which output (low to high, in small steps) to ``rows`` of either label."""

    @F.pandas_udf("double")
    def logit(column: pd.Series) -> pd.Series:
        return pd.Series(network.logits(np.frombuffer(b"".join(column), np.uint8).reshape(-1, LENGTH)).clip(-100, 100))

    found = rows.select("secret", logit("codes").alias("x"))
    return (found.groupBy("secret", F.floor(F.col("x") / STEP).alias("bin"))
            .agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).toPandas().sort_values(["secret", "bin"]))


def train(findings: DataFrame, recall: float = 0.98, steps: int = 600, rounds: int = 6) -> Model | None:
    """Learns from all labelled findings (codes, secret); equal ones count once.

    A fifth of them, picked by a hash, is held back to calibrate and to set the
    threshold, which finds at least the share ``recall`` of the secrets held back.
    None if either label has under ten rows, or none on either side of that split.
    """
    distinct = materialize(findings.where("codes is not null and secret is not null").distinct(),
                           work_dir(findings.sparkSession, "labelled-secrets"))
    fifth = F.pmod(F.xxhash64("codes"), F.lit(5))
    counts = {(r.secret, r.fifth): r["n"] for r in distinct.groupBy("secret", fifth.alias("fifth")).agg(F.count("*").alias("n")).collect()}
    total = {side: sum(n for (s, _), n in counts.items() if s == side) for side in (True, False)}
    held = [k for k in range(5) if all(0 < counts.get((side, k), 0) < total[side] for side in total)]
    if min(total.values()) < 10 or not held:
        return None
    rows, network = dealt(distinct.where(fifth != held[0]), {side: n - counts[side, held[0]] for side, n in total.items()}), None
    for number in range(rounds):
        network = learnt(rows, network, steps, (number, rounds))
    seen = judged(distinct.where(fifth == held[0]), network)
    slope, shift = calibrated(((seen.low + seen.high) / 2).to_numpy(), seen.secret.to_numpy(float), seen.n.to_numpy(float))
    secrets = seen[seen.secret]
    least = np.minimum(*[sigmoid(slope * secrets[end].to_numpy() + shift) for end in ("low", "high")])
    order = np.argsort(least, kind="stable")
    missed = np.cumsum(secrets.n.to_numpy()[order])
    return Model(network, slope, shift, float(least[order][np.searchsorted(missed, int((1 - recall) * missed[-1]), side="right")]))


def find_secrets(texts: DataFrame, model: Model | None) -> DataFrame:
    """``texts`` with ``secrets``: an array of (kind, start, end, score), by start, then kind.

    Places count code points, the end is exclusive. Rule findings score 1. The
    network judges all candidates that no rule's finding overlaps and adds those
    that reach its threshold; a long candidate counts by its likeliest part.
    Without a model the rules alone apply. Null and empty texts have no secrets,
    repeated rows are scanned each, and an old column ``secrets`` is replaced.
    """

    @F.pandas_udf(T.ArrayType(SPAN))
    def scan(column: pd.Series) -> pd.Series:
        found = [[(kind, start, end, 1.0) for kind, start, end in rule_spans(text or "")] for text in column]
        places, codes = [], []
        for i, text in enumerate(column if model else []):
            for start, end in candidates(text or ""):
                if not any(start < e and s < end for _, s, e, _ in found[i]):
                    own = windows(text, start, end)
                    places += [(i, start, end)] * len(own)
                    codes += own
        best: dict[tuple[int, int, int], float] = {}
        for place, score in zip(places, model.probabilities(np.array(codes)) if codes else [], strict=True):
            best[place] = max(best.get(place, 0.0), float(score))
        for (i, start, end), score in best.items():
            if score >= model.threshold:
                found[i].append((LEARNED, start, end, score))
        order = {kind: i for i, kind in enumerate(KINDS)}
        return pd.Series([[dict(zip(SPAN.names, s, strict=True)) for s in sorted(spans, key=lambda s: (s[1], order[s[0]]))] for spans in found])

    return texts.withColumn("secrets", scan("text"))


def secrets_report(texts: DataFrame, model: Model | None) -> DataFrame:
    """Per document: findings by rule, a hash of their places, and all places as text."""
    found = find_secrets(texts.select("doc_id", "text"), model)

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    by_rule = F.filter("secrets", lambda s: s.kind != LEARNED)
    counts = [number(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(places(by_rule), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"), counts[3])
