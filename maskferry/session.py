"""Where jobs keep the files they write: the cluster's shared folder.

Jobs that write a lake (targets, stream checkpoints, lineage cuts) need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``. When the session names none (a laptop, a test),
a folder under the SQL warehouse is used instead and registered as the
checkpoint folder, so ``DataFrame.checkpoint()`` works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, set up as checkpoint folder if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    base = _join(warehouse, "_maskferry")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_join(base, "checkpoints"))
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    return _join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts with single slashes (``hdfs://h/a/`` + ``b`` -> ``hdfs://h/a/b``)."""
    return _join(base, *parts)
