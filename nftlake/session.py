"""A session configured the way the jobs expect to run."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app: str = "nftlake", master: str | None = None, **conf: str) -> SparkSession:
    """A SparkSession with UTC session time, adaptive execution and skew handling.

    Adaptive execution re-plans joins from runtime sizes (broadcasting only
    sides measured below ``spark.sql.autoBroadcastJoinThreshold``), coalesces
    small shuffle partitions and splits skewed join partitions. Extra
    settings (for example ``spark.checkpoint.dir`` on shared storage) are
    passed as keyword arguments with dots written as underscores, or through
    ``conf`` keys that already contain dots.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
    }
    for k, v in {**defaults, **{k.replace("_", ".") if "." not in k else k: v for k, v in conf.items()}}.items():
        b = b.config(k, v)
    return b.getOrCreate()
