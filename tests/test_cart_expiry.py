"""Carts that expire, in batch and as a stream, against a fold of one request after another."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.conftest import rows_of
from vitrina import schemas
from vitrina.operators import cart
from vitrina.session import work_dir
from vitrina.sources.tables import read_cart_events
from vitrina.streaming import carts as cart_stream

PERIOD = timedelta(days=3)


def requests(seed: int, sessions: int = 12, each: int = 25) -> list[tuple]:
    """Cart requests made up for the test, with silences around the period and some rejected ones."""
    chance, rows = random.Random(seed), []
    for session in range(sessions):
        ts = datetime(2026, 3, 1) + timedelta(hours=chance.randrange(200))
        for seq in range(1, chance.randrange(2, each)):
            ts += timedelta(hours=chance.choice([0, 1, -5, 30, 71, 72, 73, 90]))
            op = chance.choice(["add", "add", "add", "set", "set", "remove", "clear"])
            body = chance.choice([f'{{"object_id": {chance.randrange(3)}, "quantity": {chance.randrange(-1, 5)}}}'] * 6 + ["broken"])
            rows.append((len(rows), session, seq * 3, ts, op, body))
    return rows


def folded(rows, period):
    """The carts that are left, one request after another."""
    sessions = defaultdict(dict)
    for row in rows:
        sessions[row[1]][row[2]] = row
    end, lines = max(r[3] for r in rows), []
    for session, own in sessions.items():
        held, latest = {}, None
        for _, _, _, ts, op, body in (own[s] for s in sorted(own)):
            if latest is not None and ts > latest + period:
                held = {}
            latest = max(latest or ts, ts)
            if op == "clear":
                held = {}
            elif body != "broken":
                item, quantity = (int(part.split(":")[1]) for part in body.strip("{}").split(","))
                if op == "add":
                    held[item] = held.get(item, 0) + quantity
                elif op == "set" and item in held:
                    held[item] = quantity
                elif op == "remove":
                    held.pop(item, None)
        if latest + period >= end:
            lines += [(session, item, quantity) for item, quantity in held.items()]
    return sorted(lines, key=repr)


@pytest.mark.parametrize("width", [4, 1 << 18])
def test_expiring_carts_equal_a_sequential_fold(spark, width):
    rows = requests(1, sessions=80)
    parsed = cart.parse_cart_events(spark.createDataFrame(rows + rows[:9], schemas.CART_EVENTS))
    assert rows_of(cart.expiring_cart_state(parsed, PERIOD, width)) == folded(rows, PERIOD)
    assert rows_of(cart.expiring_cart_state(parsed, timedelta(days=9999), width)) == rows_of(cart.cart_state(parsed))


@pytest.mark.parametrize("generation_size, order", [(1, "late"), (2, "shuffled"), (16, "late")])
def test_stream_equals_fold_for_any_batches(spark, generation_size, order):
    rows = requests(2)
    chance = random.Random(generation_size)
    arriving = sorted(rows, key=lambda r: r[3] + timedelta(hours=chance.choice([0, 0, 0, 200]))) if order == "late" else chance.sample(rows, len(rows))
    arriving += chance.sample(rows, 10)  # delivered again
    root = work_dir(spark, "expiry-test")
    parts = 5
    for part in range(parts):
        batch = arriving[part * len(arriving) // parts : (part + 1) * len(arriving) // parts]
        spark.createDataFrame(batch, schemas.CART_EVENTS).coalesce(1).write.mode("append").parquet(f"{root}/in")
        if part in (2, 4):
            cart_stream.start_cart_state_stream(spark, f"{root}/in", f"{root}/out", f"{root}/c", expiry=PERIOD,
                                                generation_size=generation_size).awaitTermination()
    assert rows_of(cart_stream.current_carts(spark, f"{root}/out")) == folded(rows, PERIOD)


def test_silent_sessions_lose_their_badge_count(spark):
    root = work_dir(spark, "silent-test")
    t0 = datetime(2026, 3, 1)
    for part, (session, days) in enumerate([(1, 0), (2, 2), (3, 4)]):
        row = (part, session, 1, t0 + timedelta(days=days), "add", '{"object_id": 5, "quantity": 2}')
        spark.createDataFrame([row], schemas.CART_EVENTS).write.mode("append").parquet(f"{root}/in")
        cart_stream.start_cart_count_stream(spark, f"{root}/in", f"{root}/out", f"{root}/c", expiry=PERIOD).awaitTermination()
    assert rows_of(cart_stream.current_counts(spark, f"{root}/out")) == [(1, 0), (2, 2), (3, 2)]


def test_generations_change_nothing_without_expiry(spark, sf001):
    events = read_cart_events(spark, sf001)
    root = work_dir(spark, "generations-test")
    for part in events.randomSplit([1.0] * 4, seed=3):
        part.coalesce(1).write.mode("append").parquet(f"{root}/in")
    cart_stream.start_cart_state_stream(spark, f"{root}/in", f"{root}/out", f"{root}/c", generation_size=1).awaitTermination()
    assert rows_of(cart_stream.current_carts(spark, f"{root}/out")) == rows_of(cart.cart_state(cart.parse_cart_events(events)))
