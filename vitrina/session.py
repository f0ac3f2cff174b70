"""Session helpers: where jobs keep their working files.

Jobs that cut lineage, keep streaming checkpoints or publish catalog
versions write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a
test run) does the library create a private temporary folder and register
it as the checkpoint folder; on a cluster it asks for the setting instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


_PRIVATE_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of this session, created when unset."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {_CONF} to a folder that all executors share")
        key = id(spark.sparkContext)
        if key not in _PRIVATE_ROOTS:
            _PRIVATE_ROOTS[key] = tempfile.mkdtemp(prefix="vitrina-")
            spark.sparkContext.setCheckpointDir(_PRIVATE_ROOTS[key])
        return _PRIVATE_ROOTS[key]
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one job run, under the shared root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, path: str):
    """Write ``df`` as a Parquet table at ``path`` and read it back.

    Cuts the lineage of a plan that several later steps reuse, so it is
    computed once, survives lost executors, and feeds the next steps with
    column pruning and statistics of its own.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df, *columns: str):
    """Deal ``df`` by ``columns`` over all shuffle partitions, however small it is.

    For steps that make many rows of each: adaptive execution would join
    small partitions by their bytes and leave such a step to a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
