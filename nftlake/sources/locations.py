"""Where jobs keep their outputs and checkpoints.

Result tables go under ``spark.nftlake.results.dir`` when it is set, else
under the session's warehouse folder. Checkpoints go under the folder the
cluster names in ``spark.checkpoint.dir``; only when that is unset is a
folder beside the results used. Both must be shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def results_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.nftlake.results.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def result_path(spark: SparkSession, table: str) -> str:
    return f"{results_root(spark)}/{table}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set beside the results if the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        current = configured or f"{results_root(spark)}/_checkpoints"
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def fresh_folder(root: str, prefix: str) -> str:
    """A new, unused folder name under ``root`` for one run."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def source_tag(tables_dir: str) -> str:
    """A short name for a table folder, the same from every working directory."""
    place = local_path(tables_dir) or tables_dir.rstrip("/")
    return hashlib.sha1(place.encode()).hexdigest()[:12]
