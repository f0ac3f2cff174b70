"""The operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import attention_lm, decontamination, fingerprints, html_extraction, jaccard_join, language_id, line_dedup, mixing, quality, secret_scan, sharding
from vitrina.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(parts: int) -> F.Column:
    """A document's part of a split by the CRC-32 of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language_id.train(docs.where(_fold(5) != 0))
    found = language_id.identify(docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "text"), model)
    return found.drop("text")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other values in it."""
    return decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of every document: 0 toxic, 1 poor, 2 good; ``selected`` if good is likelier than not."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ratings = _table(spark, folder, "labels").select("doc_id", F.expr("if(toxic = 1, 0, 1 + quality)").alias("grade"))
    found = quality.grade(docs, quality.train(docs, ratings)).drop("text")
    return found.withColumn("selected", F.col("best_probability") >= 0.5)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, learnt from six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    found = attention_lm.score_texts(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_text(_table(spark, folder, "pages"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return fingerprints.fingerprint_report(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier line (nearly) holds."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every draw of a document in a mixture that repeats small sources up to twice."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select("doc_id", "source", "draw", "place")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: by rule, and those that look like the ones found by rule."""
    docs = _table(spark, folder, "documents")
    return secret_scan.secrets_report(docs, secret_scan.train(secret_scan.labelled_candidates(docs)))
