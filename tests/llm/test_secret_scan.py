"""Secrets against the rules written out plainly; the network on held-out findings. All secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrina.llm import secret_scan as secrets

SCHEMA = "doc_id long, text string, secrets int, kind string"
ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""")
PIECES = ["token", "=", ": ", "Password", "'", '"', "API_KEY", "apikey", "ſecret", "toKen", " ", "AKIA", "ABCD1234", "deadbeef", "0123456789abcdef", "é", "𝄞", "x1", "\n", "secret=", "word"]


def plain(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m["value"]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(["assign", "access", "hex"][k], start, end) for start, k, end in sorted(found)]


@pytest.fixture(scope="module")
def texts(spark):
    chance = random.Random(8)
    rows = [(i, "".join(chance.choices(PIECES, k=chance.randrange(60)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, " "), (503, "deadbeef" * 40_000), (0, rows[0][1]), (None, "token=abcdef")]
    return spark.createDataFrame([(*r, 3, "x") for r in rows], SCHEMA).repartition(4)


def test_rule_findings_equal_the_plain_rules(texts):
    report = secrets.secrets_report(texts, None).join(texts, "doc_id").collect()
    assert len(report) >= 400
    for row in report:
        found = plain(row.text or "")
        spans = ",".join(f"{k}:{s}:{e}" for k, s, e in found)
        assert (row.spans, row.base_sha256) == (spans, hashlib.sha256(spans.encode()).hexdigest())
        assert [row.n_assign, row.n_access, row.n_hex] == [[k for k, *_ in found].count(k) for k in secrets.RULES]


def test_odd_and_empty_tables(texts):
    assert secrets.find_secrets(texts, None).count() == texts.count()
    assert secrets.find_secrets(texts.where("false"), None).count() == 0
    assert secrets.train(secrets.labelled_candidates(texts.where("false"))) is None


def test_network_finds_held_out_secrets(spark):
    chance = random.Random(1)
    key = lambda: "".join(chance.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=chance.randrange(20, 90)))
    path = lambda: "/".join("".join(chance.choices(["re", "ta", "mi", "no", "sel"], k=4)) for _ in range(3))

    def rows(n):
        for i in range(n):
            text = f"see {key() if i % 2 else path()} there"
            start, end = secrets.candidates(text)[0]
            for codes in secrets.windows(text, start, end):
                yield codes.tobytes(), bool(i % 2)

    model = secrets.train(spark.createDataFrame(list(rows(600)), "codes binary, secret boolean"), steps=300)
    codes, labels = zip(*rows(400))
    judged = model.probabilities(np.frombuffer(b"".join(codes), np.uint8).reshape(-1, secrets.LENGTH)) >= model.threshold
    assert judged[np.array(labels)].mean() > 0.95 and judged[~np.array(labels)].mean() < 0.05
    kept = spark.createDataFrame([(1, f"open {key()} and token=abcdef")], "doc_id long, text string")
    assert [s.kind for s in secrets.find_secrets(kept, model).first().secrets] == ["learned", "assign"]


def test_all_findings_are_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(secrets, "PART", 1000)
    rows = spark.range(7000).select(F.rpad(F.col("id").cast("string"), secrets.LENGTH, "x").cast("binary").alias("codes"), (F.col("id") < 200).alias("secret"))
    found = secrets.dealt(rows, {True: 200, False: 6800}).groupBy("secret").agg(F.count("*").alias("n"), F.count_distinct("codes").alias("codes"))
    assert {tuple(r) for r in found.collect()} == {(True, 1400, 200), (False, 6800, 6800)}
    codes, labels = np.zeros((7000, secrets.LENGTH), np.uint8), (np.arange(7000) < 10).astype(float)
    codes[:, secrets.BEFORE] = 128
    codes[6999] = 200
    fresh, taught = (secrets.fit_network(codes, labels, steps, turn=turn) for steps, turn in ((1, (0, 1000)), (1, (0, 1))))
    assert (fresh.letters[200] != taught.letters[200]).any()


def test_parts_learn_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(secrets, "PART", 300)
    test_network_finds_held_out_secrets(spark)


def test_gradients_equal_differences():
    chance = np.random.default_rng(2)
    codes, labels = chance.integers(0, 256, (6, 20)).astype(np.uint8), np.array([0, 1, 0, 1, 1, 0.0])
    network = secrets.fit_network(np.repeat(codes, 3, 0), np.repeat(labels, 3), 2)

    def loss(parts):
        p = secrets.sigmoid(secrets.Network(*parts).logits(codes))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for i, gradient in enumerate(network.gradients(codes, labels)):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        parts = [p.copy() for p in network]
        parts[i][place] += 1e-5
        higher = loss(parts)
        parts[i][place] -= 2e-5
        assert (higher - loss(parts)) / 2e-5 == pytest.approx(gradient[place], rel=1e-3)
