"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the stored catalog tables and the incoming logs as
``<folder>/<table>.parquet``. Jobs that write (catalog versions, exports,
stream sinks) write under the session's shared checkpoint folder.
"""
