"""Carts kept current from a stream of cart requests.

Every batch stores its parsed events and writes the whole cart of every
session it touched, so removed lines disappear downstream. Late events take
their place in ``seq`` order and redelivered ones count once.

A batch does not fold a session's whole history again. Batches form
generations. When one begins, the events of the generation before last are
folded into base carts; a batch then folds base carts and the events since.
Only a session that gets an event older than its base cart is folded from all
its stored events. Carts that expired are written as empty, also those of
sessions that sent nothing more.

Layout under the output folder, each written with overwrite, so that a batch
that runs again after a failure repeats nothing::

    events/generation=<g>/batch_id=<n>/bucket=<b>   parsed events
    base/generation=<g>                             carts before generation g - 1
    current/generation=<g>/batch_id=<n>             whole carts, or counts, of the
                                                    sessions that batch n changed
    current/generation=<g>/batch_id=-1              all others, from the last generation
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.operators import cart
from vitrina.streaming.sinks import latest_per_key

CART_SCHEMA = "session_id long, object_id long, quantity long, last_ts timestamp_ntz"
COUNT_SCHEMA = "session_id long, item_count long, last_ts timestamp_ntz"
EVENT_SCHEMA = ("event_id long, session_id long, seq long, ts timestamp_ntz, op string, "
                "object_id long, quantity long, valid boolean, bucket int")

EVENT_COLUMNS = [field.split()[0] for field in EVENT_SCHEMA.split(", ")]

# Folders per batch of the event store. A batch reads only the buckets of the
# sessions it touches.
BUCKETS = 32
# Batches of a generation. More of them make base carts rarer and later events longer.
GENERATION = 16
_BASE = "base"  # the op of the row that stands for a session's events in its base cart


def whole_carts(sessions: DataFrame, lines: DataFrame) -> DataFrame:
    """Cart lines of every session; an empty cart is one row without an object."""
    return sessions.join(lines, "session_id", "left").select(
        "session_id", "object_id", "quantity", "last_ts")


def badge_counts(sessions: DataFrame, lines: DataFrame) -> DataFrame:
    """Total quantity in the cart of every session."""
    return (cart.cart_counts(sessions, lines).join(sessions, "session_id")
            .select("session_id", "item_count", "last_ts"))


@dataclass(frozen=True)
class CartStore:
    """The tables of one cart stream and the work of one batch on them."""

    spark: SparkSession
    root: str
    expiry: timedelta | None = None
    generation_size: int = GENERATION

    def _events(self, first: int, last: int, batch_id: int) -> DataFrame:
        """Stored events of some generations, up to a batch."""
        folders = [f"{self.root}/events/generation={g}" for g in range(max(0, first), last + 1)]
        return (self.spark.read.schema(f"{EVENT_SCHEMA}, generation int, batch_id long")
                .option("basePath", f"{self.root}/events").parquet(*folders)
                .where(F.col("batch_id") <= batch_id))

    def _base(self, generation: int) -> DataFrame | None:
        """Base carts as events: one row for each session, then its lines as ``add``."""
        if generation < 2:
            return None
        return self.spark.read.schema(EVENT_SCHEMA).parquet(f"{self.root}/base/generation={generation}")

    def _since_base(self, base: DataFrame | None, events: DataFrame, generation: int,
                    batch_id: int) -> DataFrame:
        """Events that give the carts of all sessions in ``events``: their base
        carts and ``events``, or for sessions with older events all stored ones."""
        events = events.select(EVENT_COLUMNS).dropDuplicates(["event_id"])
        if base is None:
            return events
        buckets = [r.bucket for r in events.select("bucket").distinct().collect()]
        base = (base.where(F.col("bucket").isin(buckets))
                .join(events.select("session_id").distinct(), "session_id", "left_semi").select(EVENT_COLUMNS))
        heads = base.where(F.col("op") == _BASE).select("session_id", F.col("seq").alias("_until"))
        older = (events.join(heads, "session_id").where(F.col("seq") <= F.col("_until"))
                 .select("session_id", "bucket").distinct())
        reopened = [r.bucket for r in older.select("bucket").distinct().collect()]
        if not reopened:
            return base.unionByName(events)
        older = older.select("session_id")
        whole = (self._events(0, generation, batch_id).where(F.col("bucket").isin(reopened))
                 .join(older, "session_id", "left_semi").select(EVENT_COLUMNS).dropDuplicates(["event_id"]))
        return base.unionByName(events).join(older, "session_id", "left_anti").unionByName(whole)

    def _fold(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(session_id, bucket, last_seq, last_ts) and the cart lines."""
        sessions = events.groupBy("session_id", "bucket").agg(F.max("seq").alias("last_seq"),
                                                              F.max("ts").alias("last_ts"))
        return sessions, cart.cart_state(cart.with_expiry(events, self.expiry) if self.expiry else events)

    def _begin_generation(self, generation: int, schema: str) -> None:
        """Write what a generation starts from: base carts and the current table."""
        before = latest_per_key(self.current(schema, generation - 1), ["session_id"])
        (before.drop("generation", "batch_id").write.mode("overwrite")
         .parquet(f"{self.root}/current/generation={generation}/batch_id=-1"))
        if generation < 2:
            return
        last_batch = (generation - 1) * self.generation_size - 1
        base = self._base(generation - 1)
        folded = self._events(generation - 2, generation - 2, last_batch)
        sessions, lines = self._fold(self._since_base(base, folded, generation - 2, last_batch))
        head = [F.lit(None).cast("long").alias("event_id"), "session_id", F.col("last_seq").alias("seq"),
                F.col("last_ts").alias("ts")]
        empty = F.lit(None).cast("long")
        heads = sessions.select(*head, F.lit(_BASE).alias("op"), empty.alias("object_id"),
                                empty.alias("quantity"), F.lit(False).alias("valid"), "bucket")
        adds = sessions.join(lines, "session_id").select(
            *head, F.lit(cart.ADD).alias("op"), "object_id", "quantity", F.lit(True).alias("valid"), "bucket")
        parts = [heads, adds]
        if base is not None:
            parts.append(base.join(sessions, "session_id", "left_anti").select(EVENT_COLUMNS))
        (reduce(DataFrame.unionByName, parts).repartitionByRange("bucket", "session_id")
         .write.mode("overwrite").parquet(f"{self.root}/base/generation={generation}"))

    def current(self, schema: str, generation: int | None = None) -> DataFrame:
        """Rows written in a generation, by default the newest one."""
        path = f"{self.root}/current"
        if generation is None:
            every = self.spark.read.schema("session_id long, generation int").parquet(path)
            generation = every.agg(F.max("generation")).first()[0] or 0
        return (self.spark.read.schema(f"{schema}, generation int, batch_id long")
                .option("basePath", path).parquet(f"{path}/generation={generation}"))

    def _without_expired(self, rows: DataFrame, schema: str, generation: int, batch_id: int,
                         batch: DataFrame, end: datetime | None) -> DataFrame:
        """``rows`` with expired carts emptied, plus the carts of silent sessions, emptied."""
        earlier = None
        if batch_id:
            earlier = self.current(schema, generation).where(F.col("batch_id") < batch_id)
            end = max(filter(None, [end, earlier.agg(F.max("last_ts")).first()[0]]), default=None)
        if end is None:
            return rows
        expired = F.col("last_ts") + F.lit(self.expiry) < F.lit(str(end)).cast("timestamp_ntz")
        empty = {c: F.lit(0 if c == "item_count" else None).cast("long")
                 for c in rows.columns if c not in ("session_id", "last_ts")}
        if earlier is not None:
            silent = latest_per_key(earlier, ["session_id"]).where(expired).select(rows.columns)
            filled = reduce(Column.__or__, [~F.col(c).eqNullSafe(blank) for c, blank in empty.items()])
            rows = rows.unionByName(silent.where(filled).join(batch.select("session_id"), "session_id", "left_anti"))
        return rows.withColumns({c: F.when(expired, blank).otherwise(F.col(c)) for c, blank in empty.items()}).distinct()

    def apply_batch(self, batch: DataFrame, batch_id: int, answer, schema: str) -> None:
        generation = batch_id // self.generation_size
        if batch_id and batch_id % self.generation_size == 0:
            self._begin_generation(generation, schema)
        parsed = cart.with_validity(batch).withColumn(
            "bucket", F.pmod(F.xxhash64("session_id"), F.lit(BUCKETS)).cast("int"))
        # A busy session spreads over files.
        (parsed.select(EVENT_COLUMNS)
         .repartitionByRange("bucket", "session_id", "seq").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.root}/events/generation={generation}/batch_id={batch_id}"))
        recent = self._events(generation - 1, generation, batch_id)
        own = recent.where(F.col("batch_id") == batch_id)
        facts = own.agg(F.collect_set("bucket").alias("buckets"), F.max("ts").alias("end")).first()
        recent = (recent.where(F.col("bucket").isin(facts.buckets))
                  .join(own.select("session_id").distinct(), "session_id", "left_semi"))
        rows = answer(*self._fold(self._since_base(self._base(generation), recent, generation, batch_id)))
        if self.expiry:
            rows = self._without_expired(rows, schema, generation, batch_id, own, facts.end)
        rows.write.mode("overwrite").parquet(
            f"{self.root}/current/generation={generation}/batch_id={batch_id}")


def _start(spark: SparkSession, source_dir: str, checkpoint: str, store: CartStore, answer, schema: str,
           files_per_batch: int, available_now: bool):
    events = (spark.readStream.schema(schemas.CART_EVENTS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (events.writeStream
              .foreachBatch(lambda batch, batch_id: store.apply_batch(batch, batch_id, answer, schema))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_cart_state_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int = 1, available_now: bool = True,
                            expiry: timedelta | None = None, generation_size: int = GENERATION):
    """Start the cart stream; each batch writes the whole carts it changed.

    With ``expiry`` a cart expires after that time without requests of its
    session. ``expiry`` and ``generation_size`` must stay the same on restart.
    """
    return _start(spark, source_dir, checkpoint, CartStore(spark, out_dir, expiry, generation_size),
                  whole_carts, CART_SCHEMA, files_per_batch, available_now)


def start_cart_count_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int = 1, available_now: bool = True,
                            expiry: timedelta | None = None, generation_size: int = GENERATION):
    """Start the badge-count stream; each batch writes the counts it changed."""
    return _start(spark, source_dir, checkpoint, CartStore(spark, out_dir, expiry, generation_size),
                  badge_counts, COUNT_SCHEMA, files_per_batch, available_now)


def current_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current cart lines: each session's newest rows, empty carts dropped."""
    rows = latest_per_key(CartStore(spark, out_dir).current(CART_SCHEMA), ["session_id"])
    return rows.where(F.col("object_id").isNotNull()).select("session_id", "object_id", "quantity")


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current badge count of every session seen so far."""
    rows = latest_per_key(CartStore(spark, out_dir).current(COUNT_SCHEMA), ["session_id"])
    return rows.select("session_id", "item_count")
