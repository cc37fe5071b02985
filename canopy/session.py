"""Session helpers: the shared work folder and partition sizing."""

from __future__ import annotations

import math
import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints, models and sink output.

    The folder is the session's checkpoint directory (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``).  On a cluster it must be set by the
    caller, because every executor has to reach it.  Only a local-mode session
    without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
            current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="canopy-"))
        current = sc.getCheckpointDir()
    return current


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path below the work folder."""
    return os.path.join(work_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def partitions_for(rows: int, row_bytes: int, target_bytes: int = 64 << 20) -> int:
    """Partition count that keeps each partition near ``target_bytes``."""
    return max(math.ceil(rows * row_bytes / target_bytes), 1)


_shipped: set[str] = set()
_shipping = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    The package is zipped on the driver and handed to ``addPyFile``, which
    distributes it to every executor, as any Python dependency of a UDF is.
    """
    with _shipping:
        if spark.sparkContext.applicationId not in _shipped:
            _ship(spark)
            _shipped.add(spark.sparkContext.applicationId)


def _ship(spark: SparkSession) -> None:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    folder = tempfile.mkdtemp(prefix="canopy-py-")
    target = os.path.join(folder, "canopy.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
