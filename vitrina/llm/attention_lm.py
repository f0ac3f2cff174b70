"""Text scores of a small causal self-attention model, and of word counts.

The model predicts subword ids from the ones before them. It starts from a
sample, so that all tasks begin alike, and then goes once through the whole
training part: in each round every task learns from its own texts, and the
weights are averaged. Texts are scored in overlapping windows: each
window's second half is predicted, its first half is only context, so every
token is scored once. Word counts come from the whole training part. Words
that make up a fixed share of all tokens are few and go to every task; the
others are looked up by a join.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import U64, WordHashes, lists, signed, small_batches, texts
from vitrina.session import materialize, work_dir

_IDS = 4096
_END = _IDS - 1
_CLASS = 64
_WIDTH = 32
_REACH = 32
_FREQUENT = 1 << 18
_BATCH = 64
_RATE = 0.005
_SLICE = 4096
_SLICES = "at int, seen long, value binary"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-pair ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Subwords:
    """Ids of words by the first merges of a public byte-pair vocabulary."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        ranks = {a: b for a, b in ranks.items() if b < _END}
        self._encoding = tiktoken.Encoding("subwords", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._places: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 16, np.int16)
        self._used = 0

    def _place(self, word: bytes) -> int:
        """Where the word's ids lie: start * 2**20 + count."""
        ids = self._encoding.encode_ordinary(" " + word.decode("utf-8", "replace"))
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used : self._used + len(ids)] = ids
        place = self._places[word] = self._used << 32 | len(ids)
        self._used += len(ids)
        return place

    def of(self, words: list[bytes]) -> np.ndarray:
        """The ids of a word sequence, joined by single spaces."""
        if len(self._places) > 300_000:
            self._places, self._used = {}, 0
        known = self._places
        places = np.fromiter((known.get(w) or self._place(w) for w in words), np.int64, len(words))
        counts = places & 0xFFFFFFFF
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat((places >> 32) - ends + counts, counts)
        return self._ids[at]


@dataclass
class AttentionModel:
    """One causal attention layer, one hidden layer, and a two-level softmax."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(seed: int = 0) -> AttentionModel:
        draw = np.random.default_rng(seed)
        shapes = {"embed": (_IDS, _WIDTH), "q": (_WIDTH, _WIDTH), "k": (_WIDTH, _WIDTH), "v": (_WIDTH, _WIDTH), "hide": (_WIDTH, 2 * _WIDTH), "show": (2 * _WIDTH, _WIDTH), "classes": (_WIDTH, _CLASS), "members": (_IDS // _CLASS, _WIDTH, _CLASS)}
        made = {n: draw.normal(0, 0.5 if n == "embed" else s[-2] ** -0.5, s).astype(np.float32) for n, s in shapes.items()}
        return AttentionModel(made | {"near": np.zeros(_REACH, np.float32), "class_bias": np.zeros(_CLASS, np.float32), "member_bias": np.zeros((_IDS // _CLASS, _CLASS), np.float32)})

    def run(self, context: np.ndarray, targets: np.ndarray, use: np.ndarray, learn: bool = False) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Natural-log probabilities of ``targets`` [n, reach] after ``context`` [n, 2 * reach].

        Only targets marked in ``use`` count; the others get 0. With ``learn``
        also the gradient of the mean negative log probability.
        """
        w, n = self.weights, len(context)
        x = w["embed"].take(context, 0)
        own = x[:, _REACH:]
        q, k, v = own @ w["q"] / np.float32(_WIDTH**0.5), x @ w["k"], x @ w["v"]
        scores = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
        scores += self._bias()
        total = _exponentials(scores)[..., None]
        mixed = (own + scores @ v / total).reshape(-1, _WIDTH)
        hidden = np.maximum(mixed @ w["hide"], 0)
        out = (mixed + hidden @ w["show"])[use.reshape(-1)]

        # First the class of each target, then the member of the class, with targets sorted by class.
        wanted = targets[use].astype(np.int64)
        order = np.argsort(wanted // _CLASS, kind="stable")
        out, (group, member) = out[order], np.divmod(wanted[order], _CLASS)
        cuts = np.searchsorted(group, np.arange(_IDS // _CLASS + 1))
        inner = w["member_bias"][group]
        for c in range(_IDS // _CLASS):
            part = slice(cuts[c], cuts[c + 1])
            inner[part] += out[part] @ w["members"][c]
        outer = out @ w["classes"] + w["class_bias"]
        logp = np.empty(len(wanted), np.float32)
        logp[order] = _log_softmax(outer, group, learn) + _log_softmax(inner, member, learn)
        result = np.zeros(targets.shape, np.float32)
        result[use] = logp
        if not learn:
            return result, {}

        # From here on ``outer`` and ``inner`` hold the loss's slope in the scores.
        grad = {name: np.zeros_like(a) for name, a in w.items()}
        back = np.empty_like(out)
        sorted_back = outer @ w["classes"].T
        for c in range(_IDS // _CLASS):
            part = slice(cuts[c], cuts[c + 1])
            grad["members"][c] = out[part].T @ inner[part]
            grad["member_bias"][c] = inner[part].sum(0)
            sorted_back[part] += inner[part] @ w["members"][c].T
        back[order] = sorted_back
        scores /= total
        grad["classes"], grad["class_bias"] = out.T @ outer, outer.sum(0)
        above = np.zeros_like(mixed)
        above[use.reshape(-1)] = back
        grad["show"] = hidden.T @ above
        inside = (above @ w["show"].T) * (hidden > 0)
        grad["hide"] = mixed.T @ inside
        above = (above + inside @ w["hide"].T).reshape(n, _REACH, _WIDTH)
        dv = scores.transpose(0, 2, 1) @ above
        ds = above @ v.transpose(0, 2, 1)
        ds = scores * (ds - (ds * scores).sum(2, keepdims=True))
        summed = ds.sum(0)
        grad["near"] = np.array([np.trace(summed, offset=_REACH - d) for d in range(_REACH)], np.float32)
        dq, dk = ds @ k / np.float32(_WIDTH**0.5), ds.transpose(0, 2, 1) @ q
        flat = x.reshape(-1, _WIDTH)
        grad["q"] = own.reshape(-1, _WIDTH).T @ dq.reshape(-1, _WIDTH)
        grad["k"], grad["v"] = flat.T @ dk.reshape(-1, _WIDTH), flat.T @ dv.reshape(-1, _WIDTH)
        dx = dk @ w["k"].T + dv @ w["v"].T
        dx[:, _REACH:] += above + dq @ w["q"].T
        np.add.at(grad["embed"], context.reshape(-1), dx.reshape(-1, _WIDTH))
        return result, {name: g / max(1, len(wanted)) for name, g in grad.items()}

    def _bias(self) -> np.ndarray:
        """Attention only to the last ``reach`` tokens, weighted by distance."""
        distance = np.arange(_REACH)[:, None] + _REACH - np.arange(2 * _REACH)[None, :]
        seen = (distance >= 0) & (distance < _REACH)
        return np.where(seen, self.weights["near"][distance.clip(0, _REACH - 1)], np.float32(-1e9))


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """Replaces scores by their exponentials; returns the sums over the last axis."""
    np.exp(np.minimum(scores, np.float32(60), out=scores), out=scores)
    return scores @ np.ones(scores.shape[-1], scores.dtype)


def _log_softmax(scores: np.ndarray, wanted: np.ndarray, learn: bool) -> np.ndarray:
    """Log probability of the wanted column; ``learn`` turns scores into the loss's slope."""
    rows = np.arange(len(scores))
    picked = np.minimum(scores[rows, wanted], np.float32(60))
    total = _exponentials(scores)
    if learn:
        scores /= total[:, None]
        scores[rows, wanted] -= 1
    return picked - np.log(total)


def windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, targets, which targets are real) of a text's ids and its end."""
    count = -(-(len(ids) + 1) // _REACH)
    line = np.full((count + 1) * _REACH + 1, _END, np.int16)
    line[_REACH + 1 : _REACH + 1 + len(ids)] = ids
    steps = np.arange(count)[:, None] * _REACH
    context = line[steps + np.arange(2 * _REACH)]
    targets = line[steps + np.arange(_REACH + 1, 2 * _REACH + 1)]
    use = np.arange(count * _REACH).reshape(count, _REACH) <= len(ids)
    return context, targets, use


class Adam:
    """Changes a model's weights by gradients scaled with their running mean and square."""

    def __init__(self, model: AttentionModel) -> None:
        self._model, self._count = model, 0
        self._first = {n: np.zeros_like(a) for n, a in model.weights.items()}
        self._second = {n: np.zeros_like(a) for n, a in model.weights.items()}

    def step(self, context: np.ndarray, targets: np.ndarray, use: np.ndarray, rate: float) -> None:
        """Learns from one batch of windows; the first 50 steps are shorter."""
        self._count += 1
        rate *= min(1, self._count / 50)
        _, grad = self._model.run(context, targets, use, learn=True)
        for name, g in grad.items():
            first, second = self._first[name], self._second[name]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            self._model.weights[name] -= np.float32(rate) * (first / (1 - 0.9**self._count)) / (np.sqrt(second / (1 - 0.99**self._count)) + 1e-8)


def fit(context: np.ndarray, targets: np.ndarray, use: np.ndarray, steps: int = 3000, seed: int = 0) -> AttentionModel:
    """Trains by Adam on random batches of windows."""
    model, draw = AttentionModel.fresh(seed), np.random.default_rng(seed)
    adam = Adam(model)
    for step in range(1, steps + 1 if len(context) else 1):
        rows = draw.integers(0, len(context), _BATCH)
        adam.step(context[rows], targets[rows], use[rows], 0.01 * (1 - 0.95 * step / steps))
    return model


def train(docs: DataFrame, vocabulary: str, sample: int = 3000, steps: int = 3000) -> AttentionModel:
    """Learns from all texts of ``docs`` (doc_id, text), after a start on about ``sample`` of them, picked by a hash."""
    count = docs.count()
    below = int(min(1.0, sample / max(1, count)) * (1 << 30))
    picked = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < below).select("text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, parts = Subwords(vocabulary), []
        for batch in small_batches(batches):
            parts.extend(windows(subwords.of((t or b"").lower().split())) for t in texts(batch.column("text")))
            parts = parts[: 2 * sample]
        if parts:
            yield from _slices(fit(*(np.concatenate([p[i] for p in parts]) for i in range(3)), steps=steps), 1)

    start = _joined(AttentionModel.fresh(), picked.repartition(1).mapInArrow(learn, _SLICES))
    return learn_all(docs, vocabulary, start)


def learn_all(docs: DataFrame, vocabulary: str, model: AttentionModel, rounds: int = 4) -> AttentionModel:
    """Goes once through every text of ``docs``, a part of them in each round.

    In a round each task goes on from the same weights with its own texts.
    The next round starts from the mean of the tasks' weights, in which a task
    counts by its windows.
    """
    part = F.pmod(F.xxhash64("text", "doc_id"), F.lit(rounds))
    for number in range(rounds):
        shared, rate = docs.sparkSession.sparkContext.broadcast(model.weights), _RATE * (1 - number / rounds)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            own, subwords, draw, seen = AttentionModel({n: a.copy() for n, a in shared.value.items()}), Subwords(vocabulary), np.random.default_rng(0), 0
            adam = Adam(own)
            for batch in small_batches(batches, 200):
                parts = [windows(subwords.of((t or b"").lower().split())) for t in texts(batch.column("text"))]
                context, targets, use = (np.concatenate([p[i] for p in parts]) for i in range(3))
                for rows in np.array_split(draw.permutation(len(context)), -(-len(context) // _BATCH)):
                    adam.step(context[rows], targets[rows], use[rows], rate)
                seen += len(context)
            if seen:
                yield from _slices(own, seen)

        learnt = docs.where(part == number).select("text").mapInArrow(learn, _SLICES)
        model = _joined(model, learnt.groupBy("at").applyInArrow(_mean, _SLICES))
    return model


def _slices(model: AttentionModel, seen: int) -> Iterator[pa.RecordBatch]:
    """The model's weights in a row, cut into slices, with the number of windows behind them."""
    flat = np.concatenate([a.reshape(-1) for a in model.weights.values()])
    starts = range(0, len(flat), _SLICE)
    yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array([seen] * len(starts), pa.int64()), pa.array([flat[i : i + _SLICE].tobytes() for i in starts], pa.binary())], ["at", "seen", "value"])


def _mean(slices: pa.Table) -> pa.Table:
    """The mean of one slice over all tasks."""
    seen = slices["seen"].to_numpy()
    total = sum(n * np.frombuffer(v.as_py(), np.float32).astype(np.float64) for n, v in zip(seen, slices["value"], strict=True))
    return pa.table({"at": slices["at"][:1], "seen": pa.array([seen.sum()], pa.int64()), "value": pa.array([(total / seen.sum()).astype(np.float32).tobytes()], pa.binary())})


def _joined(model: AttentionModel, slices: DataFrame) -> AttentionModel:
    """The model made of ``slices``; ``model`` gives the shapes, and is the result if there are none."""
    rows = sorted(slices.select("at", "value").collect())
    if not rows:
        return model
    flat, made, at = np.frombuffer(b"".join(r["value"] for r in rows), np.float32), {}, 0
    for name, a in model.weights.items():
        made[name] = flat[at : at + a.size].reshape(a.shape)
        at += a.size
    return AttentionModel(made)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word: hash, n) over all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = WordHashes(), [], 0
        for batch in small_batches(batches):
            found = [known.of(t.lower().split()) for t in texts(batch.column("text")) if t]
            held.extend(found)
            size += sum(map(len, found))
            if size > 8_000_000:
                yield summed(held)
                held, size = [], 0
        if held:
            yield summed(held)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(signed(word)), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Scores each whole text of ``docs`` (doc_id, text) after learning from ``training``.

    Texts are taken as words (runs without ASCII white space, A-Z lower-cased)
    followed by one end. Returns ``doc_id``, ``n_tokens`` (words and end),
    ``n_known`` (those that occur in the training texts), ``train_tokens``,
    ``base_score`` (add-one smoothed word counts) and ``score`` (the attention
    model), both as log10 probabilities of the text.

    A null or blank text is an end alone. Repeated rows get equal results. With
    no training texts nothing is known and the model is an untrained one.
    Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    path = vocabulary or vocabulary_path()
    counts = materialize(word_counts(training), work_dir(spark, "word-counts"))
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = words + ends
    # No more than _FREQUENT words can reach this count.
    often = max(1, total // _FREQUENT)
    top = counts.where(F.col("n") > often).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((train(training, path), top["word"].to_numpy("int64"), np.log10(1.0 + top["n"].to_numpy("float64"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, frequent, logs), known, subwords = shared.value, WordHashes(), Subwords(path)
        for batch in small_batches(batches, 200):
            split = [(t or b"").lower().split() for t in texts(batch.column("text"))]
            sums, hits, rare = [], [], []
            for line in split:
                found = signed(known.of(line))
                at = np.searchsorted(frequent, found).clip(0, max(0, len(frequent) - 1))
                inside = frequent[at] == found if len(frequent) else np.zeros(len(found), bool)
                sums.append(float(logs[at[inside]].sum()) if len(frequent) else 0.0)
                hits.append(int(inside.sum()))
                rare.append(found[~inside].view(U64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), pa.array([len(x) + 1 for x in split], pa.int64()), pa.array(hits, pa.int64()), pa.array(sums), lists(rare), pa.array(scores(model, [subwords.of(x) for x in split]))], ["doc_id", "row", "n_tokens", "hits", "logs", "rare", "score"])

    def scores(model: AttentionModel, ids: list[np.ndarray]) -> np.ndarray:
        result, parts = np.zeros(len(ids)), [windows(x) for x in ids]
        owner = np.repeat(np.arange(len(ids)), [len(p[0]) for p in parts])
        context, targets, use = (np.concatenate([p[i] for p in parts]) for i in range(3))
        for start in range(0, len(context), _BATCH):
            part = slice(start, start + _BATCH)
            logp, _ = model.run(context[part], targets[part], use[part])
            result += np.bincount(owner[part], logp.sum(1, dtype=np.float64), len(ids))
        return result / np.log(10)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    scored = materialize(rows.mapInArrow(score, f"doc_id {kind}, row long, n_tokens long, hits long, logs double, rare array<long>, score double"), work_dir(spark, "scores"))
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra"))
    end = float(np.log10(1 + ends))
    space = float(np.log10(total + distinct + (ends > 0) + 1.0)) if total else 0.0
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("hits") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("extra", F.lit(0.0)) + F.lit(end) - F.col("n_tokens") * F.lit(space)).alias("base_score"), "score")
