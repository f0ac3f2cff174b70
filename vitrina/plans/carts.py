"""Jobs over the cart request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import cart
from vitrina.sources.tables import read_cart_events, read_catalog

# Instant that splits the log into a base period and a batch of requests
# applied to the base carts.
BATCH_START = "2026-03-16 00:00:00"


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return cart.parse_cart_events(read_cart_events(spark, folder))


def _split(parsed: DataFrame, instant: str = BATCH_START) -> tuple[DataFrame, DataFrame]:
    """(base lines from events before ``instant``, events at or after it)."""
    t = F.lit(instant).cast("timestamp_ntz")
    base = cart.cart_state(parsed.where(F.col("ts") < t))
    return base, parsed.where(F.col("ts") >= t)


def parse_cart_events(spark: SparkSession, folder: str) -> DataFrame:
    """Object id, integer quantity and validity of every cart request."""
    return _parsed(spark, folder)


def cart_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every session's final cart."""
    return cart.cart_state(_parsed(spark, folder))


def cart_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Badge count (total quantity) per session."""
    events = read_cart_events(spark, folder)
    return cart.cart_counts(events, cart.cart_state(cart.parse_cart_events(events)))


def cart_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cart total after every accepted request."""
    return cart.cart_running_count(_parsed(spark, folder))


def cart_add(spark: SparkSession, folder: str) -> DataFrame:
    """Base carts with a batch of add requests applied."""
    base, batch = _split(_parsed(spark, folder))
    return cart.cart_add(base, batch)


def cart_set(spark: SparkSession, folder: str) -> DataFrame:
    """Base carts with a batch of quantity updates applied."""
    base, batch = _split(_parsed(spark, folder))
    return cart.cart_set(base, batch)


def cart_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Base carts with a batch of removals applied."""
    base, batch = _split(_parsed(spark, folder))
    return cart.cart_remove(base, batch)


def cart_clear(spark: SparkSession, folder: str) -> DataFrame:
    """Base carts with a batch of clears applied."""
    base, batch = _split(_parsed(spark, folder))
    return cart.cart_clear(base, batch)


def cart_view(spark: SparkSession, folder: str) -> DataFrame:
    """Cart page rows: final lines of stored variants with catalog names."""
    return cart.cart_view(read_catalog(spark, folder), cart.cart_state(_parsed(spark, folder)))


def cart_demand_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity waiting in final carts per category and subcategory."""
    return cart.cart_demand_by_category(cart_view(spark, folder))


def lookup_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored variants named by cart requests."""
    return cart.lookup_objects(read_catalog(spark, folder), _parsed(spark, folder))


def documents_for_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, documents restricted to the variants in its final cart."""
    return cart.cart_documents(read_catalog(spark, folder), cart.cart_state(_parsed(spark, folder)))


def cart_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The cart page of every session: chosen variants with their quantities."""
    return cart.cart_documents(read_catalog(spark, folder), cart.cart_state(_parsed(spark, folder)),
                               with_quantity=True)
