"""Column expressions built from ``pyspark.sql.functions`` only.

Everything here stays inside the JVM and whole-stage code generation; no
Python runs per row.
"""
