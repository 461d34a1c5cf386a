"""Where jobs keep checkpoints, landed tables and streaming progress.

Everything a job writes goes below the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private temporary folder, which is then recorded in the session so that all
later jobs of the session share it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get(_CONF_KEY, None)
    if value:
        return value
    try:
        value = spark.conf.get(_CONF_KEY, None)
    except Exception:
        value = None
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir adds a per-application folder; keep its parent.
        return current.rsplit("/", 1)[0]
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's checkpoints and outputs."""
    root = _configured_dir(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach before running gavel jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="gavel-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (checkpoint location and outputs)."""
    return _join(checkpoint_root(spark), "gavel", job, uuid.uuid4().hex)


def table_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for a named table that lives as long as the session's root."""
    return _join(checkpoint_root(spark), "gavel", "tables", name)


def _join(*parts: str) -> str:
    head, *rest = parts
    if "://" in head:
        return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
    return os.path.join(head, *rest)
