"""Shopping carts rebuilt from the cart request log.

Each session's cart maps object id to quantity; its requests apply in
``seq`` order: ``add`` creates or increases a line, ``set`` replaces the
quantity of an existing line only, ``remove`` deletes a line, ``clear``
empties the cart. The fold is expressed with aggregates and windows keyed
by cart line, so no session is folded in Python:

* a line's state is decided only by its events after its last reset (the
  session's last ``clear`` or the line's last ``remove``);
* the first ``add`` after the reset creates the line; earlier ``set``s are
  no-ops;
* the quantity is the last ``set`` after that (or the creating ``add``)
  plus every later ``add``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions import cart_json, text
from vitrina.operators import ordered
from vitrina.operators.documents import documents_for_objects, stored_objects
from vitrina.operators.views import entity_taxonomy, unique_objects
from vitrina.sources.tables import Catalog

ADD, SET, REMOVE, CLEAR = "add", "set", "remove", "clear"
LINE = ["session_id", "object_id"]
_NO_SEQ = -(2 ** 63)  # below every seq: "no such event"


def with_validity(ev: DataFrame) -> DataFrame:
    """Add object_id, quantity and valid to events carrying a JSON body."""
    op = F.col("op")
    needs_qty = op.isin(ADD, SET)
    read = cart_json.with_body_fields(ev)
    oid, qty = F.col("_object_id"), F.col("_quantity")
    valid = (F.when(op == F.lit(CLEAR), F.lit(True))
             .when(op == F.lit(REMOVE), oid.isNotNull())
             .when(needs_qty, oid.isNotNull() & qty.isNotNull())
             .otherwise(F.lit(False)))
    flagged = read.withColumn("valid", valid)
    return (flagged
            .withColumn("object_id", F.when(F.col("valid") & (op != F.lit(CLEAR)), oid))
            .withColumn("quantity", F.when(F.col("valid") & needs_qty, qty))
            .drop("_object_id", "_quantity"))


def parse_cart_events(events: DataFrame) -> DataFrame:
    """One row per event_id with its object id, integer quantity and
    whether the shop would accept it."""
    ev = events.dropDuplicates(["event_id"])
    return with_validity(ev).select("event_id", "session_id", "seq", "ts", "op", "object_id",
                                    "quantity", "valid")


def _none() -> Column:
    return F.lit(_NO_SEQ).cast("long")


def _max_or_none(c: Column) -> Column:
    return F.coalesce(c, _none())


def fold_lines(valid: DataFrame) -> DataFrame:
    """Final cart lines (session_id, object_id, quantity) from valid events."""
    clears = (valid.where(F.col("op") == F.lit(CLEAR)).groupBy("session_id")
              .agg(F.max("seq").alias("clear_seq")))
    lines = valid.where(F.col("op") != F.lit(CLEAR)).join(clears, "session_id", "left")
    w = Window.partitionBy(*LINE)
    reset = F.greatest(_max_or_none(F.col("clear_seq")),
                       _max_or_none(F.max(F.when(F.col("op") == REMOVE, F.col("seq"))).over(w)))
    live = lines.withColumn("_reset", reset).where(F.col("seq") > F.col("_reset"))
    first_add = F.min(F.when(F.col("op") == ADD, F.col("seq"))).over(w)
    alive = (live.withColumn("_first_add", first_add)
             .where(F.col("_first_add").isNotNull() & (F.col("seq") >= F.col("_first_add"))))
    last_set = F.max(F.when(F.col("op") == SET, F.col("seq"))).over(w)
    start = alive.withColumn("_start", F.coalesce(last_set, F.col("_first_add")))
    counted = F.when((F.col("seq") == F.col("_start"))
                     | ((F.col("op") == ADD) & (F.col("seq") > F.col("_start"))),
                     F.col("quantity"))
    return start.groupBy(*LINE).agg(F.sum(counted).cast("long").alias("quantity"))


def cart_state(parsed: DataFrame) -> DataFrame:
    return fold_lines(parsed.where(F.col("valid")))


def with_expiry(parsed: DataFrame, period: timedelta,
                slice_width: int = ordered.DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Events plus a ``clear`` before every request that comes more than
    ``period`` after all earlier ones of its session.

    Rejected requests keep a cart alive like any other. The clear takes the
    place just before its request, so an event that arrives late and fills the
    gap also takes the clear away when the session is folded again.
    """
    seen = ordered.max_before(parsed, ["session_id"], "seq", "ts", "_before", slice_width)
    gaps = seen.where(F.col("ts") > F.col("_before") + F.lit(period))
    clears = gaps.select("session_id", (F.col("seq") - 1).alias("seq"), "ts",
                         F.lit(CLEAR).alias("op"), F.lit(True).alias("valid"))
    return parsed.unionByName(clears, allowMissingColumns=True)


def expiring_cart_state(parsed: DataFrame, period: timedelta,
                        slice_width: int = ordered.DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Final carts when a cart expires after ``period`` without requests;
    time ends with the latest request of all sessions."""
    latest = parsed.groupBy("session_id").agg(F.max("ts").alias("_ts"))
    end = parsed.agg(F.max("ts").alias("_end"))
    alive = (latest.join(F.broadcast(end), F.col("_ts") + F.lit(period) >= F.col("_end"))
             .select("session_id"))
    return cart_state(with_expiry(parsed, period, slice_width)).join(alive, "session_id", "left_semi")


def cart_counts(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Per session in the log: total quantity of its final cart, 0 if empty."""
    sessions = events.select("session_id").distinct()
    totals = lines.groupBy("session_id").agg(F.sum("quantity").alias("item_count"))
    return (sessions.join(totals, "session_id", "left")
            .select("session_id", F.coalesce("item_count", F.lit(0)).cast("long")
                    .alias("item_count")))


def cart_running_count(parsed: DataFrame, slice_width: int = ordered.DEFAULT_SLICE_WIDTH) -> DataFrame:
    """Cart total of the session right after every valid event.

    The session's clears split its history into epochs (found with a
    slice-parallel 'latest clear so far'). Within an epoch, a line's
    quantity after each of its events comes from nested windows over the
    line; its change against the line's previous event is summed over the
    session's epoch with a slice-parallel running total.
    """
    valid = parsed.where(F.col("valid")).select("event_id", "session_id", "seq", "op",
                                                "object_id", "quantity")
    is_clear = F.col("op") == F.lit(CLEAR)
    marked = valid.withColumn("_clear", F.when(is_clear, F.col("seq")))
    epochs = ordered.latest_non_null(marked, ["session_id"], "seq", "_clear", "_ep", slice_width)
    epochs = epochs.withColumn("epoch", F.coalesce(F.col("_ep.v"), _none())).drop("_ep", "_clear")

    line_ev = epochs.where(~is_clear)
    upto = Window.unboundedPreceding, Window.currentRow
    w_line = Window.partitionBy(*LINE, "epoch").orderBy("seq")
    run = w_line.rowsBetween(*upto)
    x = line_ev.withColumn("_rm", _max_or_none(
        F.max(F.when(F.col("op") == REMOVE, F.col("seq"))).over(run)))
    w_rm = Window.partitionBy(*LINE, "epoch", "_rm").orderBy("seq").rowsBetween(*upto)
    x = x.withColumn("_first_add", F.min(F.when(F.col("op") == ADD, F.col("seq"))).over(w_rm))
    x = x.withColumn("_set", F.max(F.when((F.col("op") == SET) & F.col("_first_add").isNotNull(),
                                          F.col("seq"))).over(w_rm))
    x = x.withColumn("_start", F.coalesce("_set", "_first_add"))
    w_seg = (Window.partitionBy(*LINE, "epoch", "_rm", "_start").orderBy("seq")
             .rowsBetween(*upto))
    contrib = F.when((F.col("seq") == F.col("_start")) | (F.col("op") == ADD), F.col("quantity"))
    x = x.withColumn("_qty", F.when(F.col("_start").isNotNull(),
                                    F.coalesce(F.sum(contrib).over(w_seg), F.lit(0)))
                     .otherwise(F.lit(0)))
    x = x.withColumn("_delta", F.col("_qty") - F.lag("_qty", 1, 0).over(w_line))
    totals = ordered.running_total(x, ["session_id", "epoch"], "seq", "_delta", "cart_count",
                                   slice_width)
    line_counts = totals.select("event_id", "session_id", "seq",
                                F.col("cart_count").cast("long").alias("cart_count"))
    clear_counts = epochs.where(is_clear).select("event_id", "session_id", "seq",
                                                 F.lit(0).cast("long").alias("cart_count"))
    return line_counts.unionByName(clear_counts)


def _valid_of(parsed: DataFrame, op: str) -> DataFrame:
    return parsed.where(F.col("valid") & (F.col("op") == F.lit(op)))


def cart_add(lines: DataFrame, batch: DataFrame) -> DataFrame:
    """Base lines plus the summed quantities of a batch of add events."""
    adds = _valid_of(batch, ADD).groupBy(*LINE).agg(F.sum("quantity").alias("_add"))
    return (lines.join(adds, LINE, "full_outer")
            .select(*LINE, (F.coalesce("quantity", F.lit(0)) + F.coalesce("_add", F.lit(0)))
                    .cast("long").alias("quantity")))


def cart_set(lines: DataFrame, batch: DataFrame) -> DataFrame:
    """Existing lines take the quantity of their last set event in the batch."""
    sets = (_valid_of(batch, SET).groupBy(*LINE)
            .agg(F.max_by("quantity", "seq").alias("_set")))
    return (lines.join(sets, LINE, "left")
            .select(*LINE, F.coalesce("_set", "quantity").alias("quantity")))


def cart_remove(lines: DataFrame, batch: DataFrame) -> DataFrame:
    gone = _valid_of(batch, REMOVE).select(*LINE).distinct()
    return lines.join(gone, LINE, "left_anti")


def cart_clear(lines: DataFrame, batch: DataFrame) -> DataFrame:
    gone = _valid_of(batch, CLEAR).select("session_id").distinct()
    return lines.join(gone, "session_id", "left_anti")


def cart_view(cat: Catalog, lines: DataFrame) -> DataFrame:
    """Cart lines of stored objects with their catalog names; others hidden."""
    objs = stored_objects(cat)
    et = entity_taxonomy(cat).select("entity_id", "entity_name", "category", "subcategory")
    return (lines.join(objs, "object_id", "inner").join(et, "entity_id", "inner")
            .select("session_id", "object_id", "quantity", "object_name", "entity_id",
                    "entity_name", text.blank_if_null("category").alias("category"),
                    text.blank_if_null("subcategory").alias("subcategory")))


def cart_demand_by_category(view: DataFrame) -> DataFrame:
    return view.groupBy("category", "subcategory").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count("*").cast("long").alias("lines"),
        F.countDistinct("session_id").cast("long").alias("sessions"))


def lookup_objects(cat: Catalog, parsed: DataFrame) -> DataFrame:
    """Stored objects named by valid cart requests."""
    ids = (parsed.where(F.col("valid") & F.col("object_id").isNotNull())
           .select(F.col("object_id").alias("id")).distinct())
    return (unique_objects(cat).join(ids, "id", "left_semi")
            .select("id", "entity_id", "name"))


def cart_documents(cat: Catalog, lines: DataFrame, with_quantity: bool = False) -> DataFrame:
    """Per session, documents of the entities in its final cart; with
    ``with_quantity`` each variant also tells how many are in the cart."""
    return documents_for_objects(cat, lines, ["session_id"], ["quantity"] if with_quantity else [])
