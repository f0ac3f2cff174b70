"""SHA-256 of ordered texts, read row by row."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def joined_sha256(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """(key, sha256): the hash of a key's texts, joined by ``separator`` in the given order.

    A key's rows are sorted by Spark, which spills, and pass through the hash
    one after another, so a key of any size needs the memory of one batch.
    Keys and texts must not be null; a table without rows gives none.
    """
    separator_bytes = separator.encode()

    def digest(batches):
        current = state = None
        for batch in batches:
            done = []
            for k, t in zip(batch[key], batch[text], strict=True):
                if state is None or k != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = k, hashlib.sha256(t.encode())
                else:
                    state.update(separator_bytes + t.encode())
            yield pd.DataFrame(done, columns=[key, "sha256"])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=[key, "sha256"])

    kind = rows.schema[key].dataType.simpleString()
    ordered = rows.select(key, order, text).repartition(F.col(key)).sortWithinPartitions(key, order)
    return ordered.mapInPandas(digest, f"`{key}` {kind}, sha256 string")
