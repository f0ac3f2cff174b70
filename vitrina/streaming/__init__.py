"""Structured Streaming jobs: carts, search and filter answers, workbook loads.

Every job reads a folder of arriving Parquet files with a declared schema,
keeps its progress (and state) in a checkpoint folder, and writes each
micro-batch under ``<out>/batch_id=<n>`` with overwrite, so a batch that is
replayed after a failure rewrites the same files instead of adding copies.
"""
