"""Session settings and the shared work folder.

Jobs that write intermediate tables, quarantines, models or streaming
checkpoints put them under one work folder. On a cluster that folder is the
shared location named by ``spark.checkpoint.dir``; the library only reads the
setting. A local session without it (a laptop or a test) uses the warehouse
folder instead; on a cluster its absence is an error, because executors could
not see each other's files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins at runtime,
# splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "panelval", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's tables, models and checkpoints.

    ``spark.checkpoint.dir`` wins; otherwise the checkpoint folder already set
    on the context; otherwise ``<warehouse>/panelval_work``. The chosen folder
    is also made the context's checkpoint folder when none is set, so
    ``DataFrame.checkpoint()`` works.
    """
    root = _setting(spark, "spark.checkpoint.dir")
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/panelval_work"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or delete folders."""
    return os.path.join(work_root(spark), job, uuid.uuid4().hex)
