"""Jobs over the stored catalog: sidebar, browsing, documents, facets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import documents, facets, requests_api, taxonomy, views
from vitrina.session import work_dir
from vitrina.sources.tables import read_catalog


def taxonomy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Category > subcategory > family > variant paths, empty branches kept."""
    return taxonomy.taxonomy_rows(read_catalog(spark, folder))


def subcategory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct variants per category and subcategory for the sidebar."""
    return taxonomy.subcategory_counts(read_catalog(spark, folder))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct variants per category, summed over its subcategories."""
    return taxonomy.category_totals(read_catalog(spark, folder))


def category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The sidebar tree with positions, totals and ordered subcategories."""
    return taxonomy.category_tree(read_catalog(spark, folder))


def default_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The landing page's default category and subcategory."""
    return taxonomy.default_selection(read_catalog(spark, folder))


def landing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the default category and subcategory (all if incomplete)."""
    cat = read_catalog(spark, folder)
    return documents.landing_documents(cat, taxonomy.default_selection(cat))


def browse_category(spark: SparkSession, folder: str) -> DataFrame:
    """Families of every category page, in display order."""
    return taxonomy.browse_category(read_catalog(spark, folder))


def lead_entity(spark: SparkSession, folder: str) -> DataFrame:
    """First family of every category page, whose facets the panel shows."""
    return taxonomy.lead_entity(read_catalog(spark, folder))


def approx_subcategory_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based variant counts per category and subcategory."""
    return taxonomy.approx_subcategory_counts(read_catalog(spark, folder))


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Breadcrumb label and browse link of every family."""
    return taxonomy.category_paths(read_catalog(spark, folder))


def entity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The flat catalog view rooted at families."""
    return views.entity_rows(read_catalog(spark, folder))


def object_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The flat catalog view rooted at variants."""
    return views.object_rows(read_catalog(spark, folder))


def object_attribute_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant, characteristic id -> (name, value, unit)."""
    return documents.object_attribute_maps(read_catalog(spark, folder))


def entity_valued_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """Per family, the characteristics its variants carry value rows for."""
    return documents.entity_valued_characteristics(read_catalog(spark, folder))


def entity_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested document per family."""
    return documents.entity_documents(read_catalog(spark, folder))


def entity_documents_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every family document as JSON Lines and read the export back."""
    cat = read_catalog(spark, folder)
    path = work_dir(spark, "documents-jsonl")
    documents.write_documents_jsonl(documents.entity_documents(cat), path)
    return documents.read_documents_jsonl(spark, path)


def ordered_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Display positions of families and of variants within families."""
    return documents.ordered_listing(read_catalog(spark, folder))


def value_display(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered values with units and link flags."""
    return documents.value_display(read_catalog(spark, folder))


def entity_characteristic_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared characteristic of every family."""
    return facets.entity_characteristic_names(read_catalog(spark, folder))


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values of every characteristic of every family."""
    return facets.facet_values(read_catalog(spark, folder))


def facet_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared characteristic with its sorted distinct values."""
    return facets.facet_panel(read_catalog(spark, folder))


def page_facets(spark: SparkSession, folder: str) -> DataFrame:
    """The filter panel of every category page."""
    return facets.page_facets(read_catalog(spark, folder))


def category_documents(spark: SparkSession, folder: str, category: str = "Гидравлика",
                       subcategory: str = "Комплектующие") -> DataFrame:
    """Documents of one category page."""
    return requests_api.category_documents(read_catalog(spark, folder), category, subcategory)


def range_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Slider stops of every characteristic, with the variants that suit each."""
    return facets.range_facets(read_catalog(spark, folder))


def approx_facet_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct values per characteristic."""
    return facets.approx_facet_cardinality(read_catalog(spark, folder))


def catalog_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How completely each family's variants fill its characteristics."""
    return facets.catalog_completeness(read_catalog(spark, folder))
