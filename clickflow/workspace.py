"""Where jobs keep what they write: checkpoints, topic folders, sink tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that it survives the loss of any executor and
any machine.  Each run takes a new sub-folder; nothing is ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CONF = "spark.checkpoint.dir"


def base_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one (a laptop or a test) gets a fresh temporary
    folder; on a cluster the setting is required, since a machine-local
    folder would not survive losing that machine.
    """
    base = spark.conf.get(CONF, None)
    if base:
        return base.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # The setting itself can't change once a session runs.
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-"))
        return spark.sparkContext.getCheckpointDir()
    raise ValueError(f"set {CONF} to a shared folder (for example on HDFS or object storage)")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name``."""
    return f"{base_dir(spark)}/clickflow/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by the Python
    state handler of the streaming exit detector).  Zips the package once
    per application and adds it with ``addPyFile``; Spark distributes it."""
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="clickflow-pkg-"), "clickflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


#: How much of a file a task reads.
SPLIT = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_splits(spark: SparkSession, size: str = "4m"):
    """Tables read within are dealt to tasks in small pieces.  Envelopes repeat
    their schema, so one megabyte of a file may hold fifty of text."""
    before = spark.conf.get(SPLIT)
    spark.conf.set(SPLIT, size)
    try:
        yield
    finally:
        spark.conf.set(SPLIT, before)


#: Makes Spark remove a query's shuffle files once the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df):
    """Compute ``df`` once and cut its lineage, writing it under the shared
    checkpoint folder (reliable, unlike a local checkpoint).  Nothing reads the
    shuffle files behind it again, so they are removed at once."""
    spark = df.sparkSession
    base = base_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
