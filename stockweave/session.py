"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "stockweave", master: str | None = None,
                conf: dict | None = None) -> SparkSession:
    """Build or reuse a session with UTC time and adaptive execution on.

    On a cluster, pass no master and let the launcher decide; locally pass
    e.g. ``"local[8]"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can
    read and write. Checkpoints and tables that jobs keep for themselves go
    there. A session on one machine that has none gets a temporary folder; on
    a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        root = tempfile.mkdtemp(prefix="stockweave-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")
