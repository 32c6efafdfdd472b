"""Stream sources and idempotent micro-batch sinks.

Sinks write each micro-batch into its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it. Results are read back from those folders: an
update log keeps the latest batch's row per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nftlake.sources import locations


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream; works whether the table is a folder or a single file."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_locations(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new (checkpoint, output) pair for one run of ``job``."""
    ckpt = locations.fresh_folder(f"{locations.checkpoint_root(spark)}/{job}", "run")
    out = locations.fresh_folder(locations.result_path(spark, job), "run")
    return ckpt, out


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_per_key(spark: SparkSession, root: str, keys: list[str], columns: list[str],
                   schema_if_empty: StructType | str) -> DataFrame:
    """The newest row of each key in an update log written by ``write_batch``."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema_if_empty)
    log = spark.read.parquet(root)
    rest = [c for c in columns if c not in keys]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("r"))
    return best.select(*keys, *[F.col("r." + c).alias(c) for c in rest]).select(*columns)
