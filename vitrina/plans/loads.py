"""Jobs that stage incoming workbooks and load them into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import compare, export, history, ingest, merge, quality, repair
from vitrina.operators.views import subcategory_names
from vitrina.session import materialize, work_dir
from vitrina.sources.catalog_store import CatalogStore, IntegrityGate, gate_against
from vitrina.sources.tables import read_catalog, read_sheet_rows
from vitrina.streaming import withdrawal
from vitrina.streaming.loads import WorkbookLoader

# The workbook that the withdrawal job takes back unless told otherwise.
MASTER_PRICE_LIST = "inbox/master/сводный_прайс_общий.xlsx"


def _staged(spark: SparkSession, folder: str) -> ingest.Staged:
    return ingest.Staged(read_sheet_rows(spark, folder))


def _staged_once(spark: SparkSession, folder: str, name: str) -> ingest.Staged:
    """Staging over cleaned rows written once to the work folder.

    For jobs with several branches over the staging: each branch prunes
    different columns, so Spark cannot share one computation of the
    workbook windows between them; a written table is computed once and
    each branch scans only its columns.
    """
    clean = ingest.clean_rows(read_sheet_rows(spark, folder))
    return ingest.Staged(None, clean=materialize(clean, f"{work_dir(spark, name)}/clean"))


def _families_once(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Staged families, written once: the small part that taxonomy jobs read twice."""
    return materialize(_staged(spark, folder).entities, work_dir(spark, name))


def sheet_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered, filled workbook rows without header, blanks and preamble."""
    return ingest.sheet_clean_rows(read_sheet_rows(spark, folder))


def sheet_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Staged families with the taxonomy of their first appearance."""
    return _staged(spark, folder).entities


def sheet_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Staged variants, valueless ones included."""
    return _staged(spark, folder).objects


def sheet_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """Staged characteristics with data type and unit of their first value."""
    return _staged(spark, folder).characteristics


def sheet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values, the last in workbook order winning."""
    return _staged(spark, folder).values


def sheet_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct categories and category-subcategory pairs of staged families."""
    return ingest.stage_taxonomy(_families_once(spark, folder, "sheet-taxonomy"))


def object_entity_names(spark: SparkSession, folder: str) -> DataFrame:
    """Family name of every distinct variant name cell."""
    return ingest.object_entity_names(read_sheet_rows(spark, folder))


def import_profile_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged family: taxonomy, characteristic and variant counts."""
    s = _staged_once(spark, folder, "profile-entities")
    return ingest.import_profile_entities(s.entities, s.characteristics, s.objects)


def import_profile_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged variant: number of staged values."""
    s = _staged_once(spark, folder, "profile-objects")
    return ingest.import_profile_objects(s.objects, s.values)


def stable_catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Natural-key ids of every staged catalog row."""
    return merge.stable_catalog_ids(_staged_once(spark, folder, "catalog-ids"))


def resolve_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Stored subcategory id of each staged family."""
    subs = subcategory_names(read_catalog(spark, folder)).select(
        "category", F.col("subcategory").alias("name"), F.col("subcategory_id").alias("id"))
    return merge.resolve_subcategory(_staged(spark, folder).entities, subs)


def resolve_value_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored object and characteristic ids of staged values."""
    return merge.resolve_value_keys(read_catalog(spark, folder), _staged(spark, folder).values)


def _merged(spark: SparkSession, folder: str) -> merge.MergeResult:
    """A load for jobs that read its staging once."""
    return merge.merge_load(read_catalog(spark, folder), _staged(spark, folder))


def _merged_taxonomy(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Merged categories and subcategories."""
    stored = read_catalog(spark, folder)
    taxonomy = ingest.stage_taxonomy(_families_once(spark, folder, "merge-taxonomy"))
    return merge.merge_taxonomy(stored, taxonomy)


def merge_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored categories plus new staged names."""
    return _merged_taxonomy(spark, folder)[0]


def merge_subcategories(spark: SparkSession, folder: str) -> DataFrame:
    """Stored subcategories plus new pairs under known parents."""
    return _merged_taxonomy(spark, folder)[1]


def upsert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Families after the load's taxonomy upsert."""
    families = _families_once(spark, folder, "upsert-entities")
    stored = read_catalog(spark, folder)
    _, subcategories = merge.merge_taxonomy(stored, ingest.stage_taxonomy(families))
    return merge.upsert_entities(stored.entities, families, subcategories)


def upsert_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """Characteristics after the load's data type and unit upsert."""
    return _merged(spark, folder).characteristics


def merge_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Variants after get-or-create."""
    return _merged(spark, folder).objects


def upsert_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values after the load, with inserted / updated / kept status."""
    return _merged(spark, folder).values.drop("changed", "id", "characteristic_id")


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Characteristic and value row totals after the load."""
    return merge.load_counts(_merged(spark, folder))


def load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted, updated and unchanged per table by the load."""
    cat = read_catalog(spark, folder)
    staged = _staged_once(spark, folder, "load-changes")
    return merge.load_change_summary(cat, merge.merge_load(cat, staged))


def catalog_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per integrity rule of the stored catalog, written as a table
    to the work folder and read from there."""
    report = quality.catalog_integrity_report(read_catalog(spark, folder))
    return materialize(report.coalesce(1), work_dir(spark, "integrity-report"))


def import_catalog_incremental(spark: SparkSession, folder: str,
                               store_root: str | None = None) -> DataFrame:
    """Merge all workbooks into the stored catalog and publish the result
    as a new catalog version, gated on integrity. Returns the value rows.

    Staging and every merged table are written once to the shared work
    folder, so the many later joins read them instead of recomputing the
    workbook windows."""
    work = work_dir(spark, "incremental-load")
    stored = read_catalog(spark, folder)
    staged = _staged_once(spark, folder, "incremental-clean").materialized(f"{work}/staged")
    result = merge.merge_load(stored, staged).materialized(f"{work}/merged")
    store = CatalogStore(spark, store_root or f"{work}/catalog")
    store.publish(result.catalog(stored), gate_against(quality.catalog_integrity_report(stored)))
    return result.result_rows(stored)


def import_catalog_full(spark: SparkSession, folder: str,
                        store_root: str | None = None) -> DataFrame:
    """Build a new catalog from all workbooks, publish it, and return one row
    per staged value with its characteristic's and family's metadata."""
    work = work_dir(spark, "full-load")
    staged = _staged_once(spark, folder, "full-clean").materialized(f"{work}/staged")
    store = CatalogStore(spark, store_root or f"{work}/catalog")
    store.publish(merge.full_catalog(staged), gate_against(None))
    cat = store.read()
    ents = cat.entities.select(F.col("id").alias("entity_id"), F.col("name").alias("entity"),
                               "category", "subcategory",
                               F.col("subcategory_id").isNotNull().alias("has_subcategory"))
    objs = cat.objects.select(F.col("id").alias("object_id"), "entity_id",
                              F.col("name").alias("object"))
    chars = cat.entity_characteristics.select(F.col("id").alias("characteristic_id"),
                                              F.col("name").alias("characteristic"),
                                              "data_type", "unit")
    return (cat.object_values.join(objs, "object_id").join(ents, "entity_id")
            .join(chars, "characteristic_id")
            .select("entity", "object", "characteristic", "value", "data_type", "unit",
                    "category", "subcategory", "has_subcategory"))


def entity_taxonomy_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Families whose stored taxonomy text disagrees with their subcategory link."""
    return quality.entity_taxonomy_drift(read_catalog(spark, folder))


def conflicting_values(spark: SparkSession, folder: str) -> DataFrame:
    """Value pairs stored with more than one row, and which value stands."""
    return quality.conflicting_values(read_catalog(spark, folder))


def repair_catalog(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Repair the stored catalog and publish it as a new version, once it keeps
    all rules but those of length. Returns which row now stands for each stored
    id; dropped rows are also written to a table of their own."""
    work = work_dir(spark, "catalog-repair")
    found = repair.repair_catalog(read_catalog(spark, folder), f"{work}/outcome")
    found.dropped.write.parquet(f"{work}/dropped")
    CatalogStore(spark, store_root or f"{work}/catalog").publish(
        found.catalog, IntegrityGate(None, tolerated=("length",)))
    return found.standing


def value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which workbook gave each value, and from when to when it stood."""
    return history.value_history(ingest.clean_rows(read_sheet_rows(spark, folder)))


def unloaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook rows whose characteristic or value is not loaded, with the reason."""
    return history.unloaded_rows(_staged_once(spark, folder, "unloaded-rows").clean)


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a full reload from all workbooks would add to, remove from and
    change in the repaired stored catalog."""
    work = work_dir(spark, "catalog-changes")
    old = repair.repair_catalog(read_catalog(spark, folder), f"{work}/repair").catalog
    new = merge.full_catalog(_staged_once(spark, folder, "reload-clean").materialized(f"{work}/staged"))
    return compare.catalog_changes(old, new)


def duplicate_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Variants that are stored twice, or will be after the next load, because
    their names differ only in case or white space."""
    variants = merge_objects(spark, folder).groupBy("entity", "name").agg(F.bool_or(~F.col("inserted")).alias("stored"))
    return quality.duplicate_variants(materialize(variants, work_dir(spark, "variant-names")))


def withdraw_workbook(spark: SparkSession, folder: str, source: str = MASTER_PRICE_LIST) -> DataFrame:
    """Load all workbooks one after another, then take ``source`` back: publish
    the catalog as if it had never arrived, and return the values this changes."""
    work = work_dir(spark, "withdrawal")
    store = CatalogStore(spark, f"{work}/catalog")
    store.publish(read_catalog(spark, folder))
    sheet = read_sheet_rows(spark, folder)
    WorkbookLoader(spark, store, f"{work}/loads").apply_batch(sheet, 0)
    return withdrawal.withdraw_workbook(store, sheet, source, work)


def export_workbooks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the stored catalog as workbooks that a load can read back, and the
    variants that none can hold to a table of their own. Returns the data rows."""
    cat = read_catalog(spark, folder)
    target = target or work_dir(spark, "workbook-export")
    rows = materialize(export.workbook_rows(cat), f"{target}/rows")
    export.as_sheet_rows(rows).write.parquet(f"{target}/sheet_rows.parquet")
    export.left_out_variants(cat).write.parquet(f"{target}/left_out")
    return rows
