"""vitrina: product-catalog data work on Spark.

The library turns ragged specification workbooks into a normalized
entity-attribute-value catalog (categories > subcategories > product
families > variants > values), keeps it current with incremental merges
and integrity checks, answers the shop's catalog questions (category
counts, browsing, search, facets, attribute filters, nested product
documents) as DataFrames, and rebuilds shopping carts from request logs,
in batch or with Structured Streaming.

Every operator is a DataFrame-in, DataFrame-out function built from the
public PySpark API, so Catalyst plans it and Spark distributes it.
"""

__all__ = ["schemas", "session"]
