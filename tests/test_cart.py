"""Cart folds: a golden session, a sequential model, and the batch operators."""

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tests.fixtures import edge_catalog, golden_cart_events
from vitrina.operators import cart
from vitrina.plans import carts


def sequential(parsed_pdf):
    """Reference model: apply every session's valid requests one by one."""
    lines, after = {}, {}
    v = parsed_pdf[parsed_pdf.valid].sort_values(["session_id", "seq"])
    for sid, g in v.groupby("session_id"):
        c = {}
        for e in g.itertuples():
            oid = None if e.op == "clear" else int(e.object_id)
            if e.op == "clear":
                c.clear()
            elif e.op == "remove":
                c.pop(oid, None)
            elif e.op == "add":
                c[oid] = c.get(oid, 0) + int(e.quantity)
            elif e.op == "set" and oid in c:
                c[oid] = int(e.quantity)
            after[int(e.event_id)] = sum(c.values())
        for oid, q in c.items():
            lines[(int(sid), oid)] = q
    return lines, after


def test_golden_session(spark):
    events, counts = golden_cart_events(spark)
    parsed = cart.parse_cart_events(events)
    assert parsed.count() == 14
    assert rows_of(cart.cart_state(parsed)) == [(7, 1, 0), (7, 2, -1), (7, 99, 3)]
    running = {r.event_id: r.cart_count for r in cart.cart_running_count(parsed).collect()}
    assert running == counts
    assert rows_of(cart.cart_counts(events, cart.cart_state(parsed))) == [(7, 2)]
    view = cart.cart_view(edge_catalog(spark), cart.cart_state(parsed))
    assert sorted(r.object_id for r in view.collect()) == [1, 2]


def test_fold_equals_sequential_model(spark, sf01):
    parsed = carts.parse_cart_events(spark, sf01)
    lines, after = sequential(parsed.toPandas())
    got = {(r.session_id, r.object_id): r.quantity for r in cart.cart_state(parsed).collect()}
    assert got == lines
    running = {r.event_id: r.cart_count
               for r in cart.cart_running_count(parsed, slice_width=9).collect()}
    assert running == after


def test_batch_operators(spark, sf01):
    parsed = carts.parse_cart_events(spark, sf01)
    t = F.lit(carts.BATCH_START).cast("timestamp_ntz")
    pdf = parsed.toPandas()
    base_lines, _ = sequential(pdf[pdf.ts < carts.BATCH_START])
    base, batch = carts._split(parsed)
    b = batch.where(F.col("valid")).toPandas()
    adds, sets = dict(base_lines), dict(base_lines)
    for e in b.sort_values("seq").itertuples():
        key = (int(e.session_id), None if e.object_id != e.object_id else int(e.object_id))
        if e.op == "add":
            adds[key] = adds.get(key, 0) + int(e.quantity)
    last_set = {}
    for e in b[b.op == "set"].sort_values("seq").itertuples():
        last_set[(int(e.session_id), int(e.object_id))] = int(e.quantity)
    for k, q in last_set.items():
        if k in sets:
            sets[k] = q
    removed = {(int(e.session_id), int(e.object_id)) for e in b[b.op == "remove"].itertuples()}
    cleared = {int(e.session_id) for e in b[b.op == "clear"].itertuples()}
    as_dict = lambda df: {(r.session_id, r.object_id): r.quantity for r in df.collect()}
    assert as_dict(cart.cart_add(base, batch)) == adds
    assert as_dict(cart.cart_set(base, batch)) == sets
    assert as_dict(cart.cart_remove(base, batch)) == {k: v for k, v in base_lines.items() if k not in removed}
    assert as_dict(cart.cart_clear(base, batch)) == {k: v for k, v in base_lines.items() if k[0] not in cleared}
    assert t is not None
