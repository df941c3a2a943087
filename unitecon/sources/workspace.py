"""Where jobs keep the tables they write.

Jobs that store tables (loads, published reports, quarantine, stream state)
write under a shared folder every executor can reach. By default that is the
cluster's ``spark.checkpoint.dir``; a caller may pass any other root. Nothing
is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class NoSharedFolder(RuntimeError):
    """Neither an explicit root nor ``spark.checkpoint.dir`` is set."""


def shared_root(spark: SparkSession, root: str | None = None) -> str:
    """The explicit ``root``, else the session's checkpoint folder."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise NoSharedFolder(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder, or pass an output root"
        )
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the session's shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def source_key(source: str) -> str:
    """A short stable name for an input location, to keep outputs apart."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Stable output folder of ``job`` over ``source``: reruns replace it."""
    return f"{shared_root(spark, root)}/unitecon/{job}/{source_key(source)}"


def run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job`` (stream state, staging)."""
    return f"{shared_root(spark, root)}/unitecon/{job}/run-{uuid.uuid4().hex[:12]}"
