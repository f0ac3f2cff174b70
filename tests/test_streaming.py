"""Streams equal their batch jobs, across a stop and restart."""

from pyspark.sql import functions as F

from tests.conftest import rows_of
from vitrina.operators import cart
from vitrina.session import work_dir
from vitrina.sources.tables import read_cart_events
from vitrina.streaming import carts as cart_stream


def _deliver(df, landing, parts, which):
    for p in which:
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def test_cart_stream_equals_batch_across_restart(spark, sf001):
    events = read_cart_events(spark, sf001)
    parts = events.withColumn("_part", F.pmod(F.col("event_id"), F.lit(4)))
    root = work_dir(spark, "cart-stream-test")
    landing, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    _deliver(parts, landing, 4, [3, 1])
    cart_stream.start_cart_state_stream(spark, landing, out, ckpt).awaitTermination()
    _deliver(parts, landing, 4, [0, 2, 1])  # part 1 again: redelivered events
    cart_stream.start_cart_state_stream(spark, landing, out, ckpt).awaitTermination()
    expected = rows_of(cart.cart_state(cart.parse_cart_events(events)))
    assert rows_of(cart_stream.current_carts(spark, out)) == expected


def test_cart_streams_keep_large_ids_apart(spark):
    # Cart requests made up for the test: ids above 2^53, a clear, a late and a redelivered event.
    big = 2 ** 60
    first = [(1, 7, 1, "clear", None), (2, 7, 2, "add", big + 5), (3, 7, 3, "add", big + 7), (4, 8, 1, "add", big)]
    second = [(3, 7, 3, "add", big + 7), (6, 8, 3, "remove", big), (5, 8, 2, "set", big), (7, 9, 1, "add", None)]
    root = work_dir(spark, "large-ids-test")
    for part in (first, second):
        rows = [(e, s, q, None, op, "{}" if o is None else f'{{"object_id": {o}, "quantity": 2}}')
                for e, s, q, op, o in part]
        events = spark.createDataFrame(rows, "event_id long, session_id long, seq long, ts timestamp_ntz, op string, body string")
        events.coalesce(1).write.mode("append").parquet(f"{root}/in")
        cart_stream.start_cart_state_stream(spark, f"{root}/in", f"{root}/out", f"{root}/c1").awaitTermination()
        cart_stream.start_cart_count_stream(spark, f"{root}/in", f"{root}/counts", f"{root}/c2").awaitTermination()
    assert rows_of(cart_stream.current_carts(spark, f"{root}/out")) == [(7, big + 5, 2), (7, big + 7, 2)]
    assert rows_of(cart_stream.current_counts(spark, f"{root}/counts")) == [(7, 4), (8, 0), (9, 0)]
