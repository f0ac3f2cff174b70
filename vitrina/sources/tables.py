"""Scans of the stored catalog and the incoming logs, with declared schemas.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of
files). Reading with a declared schema keeps Parquet column pruning and
filter pushdown intact and never triggers schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitrina import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table by name with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Catalog:
    """The six catalog tables as DataFrames."""

    categories: DataFrame
    subcategories: DataFrame
    entities: DataFrame
    entity_characteristics: DataFrame
    objects: DataFrame
    object_values: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in schemas.CATALOG_TABLES}


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Scan the six stored catalog tables of a folder."""
    return Catalog(**{n: read_table(spark, folder, n) for n in schemas.CATALOG_TABLES})


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def read_cart_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cart_events")


def read_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def read_filter_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "filter_requests")
