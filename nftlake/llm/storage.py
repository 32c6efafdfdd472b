"""Intermediate tables and files on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nftlake.sources.locations import checkpoint_root, fresh_folder


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder name under the session's checkpoint folder."""
    return fresh_folder(checkpoint_root(spark), prefix)


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Has the storage client delete a folder that this application made, once the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def written(df: DataFrame, prefix: str) -> DataFrame:
    """``df`` written once to shared storage and read back: it cuts the lineage and survives lost executors.

    The folder is deleted when the application ends; until then results may still read it.
    """
    path = shared_folder(df.sparkSession, prefix)
    df.write.option("compression", "zstd").parquet(path)
    delete_at_end(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_storage(uri: str):
    """The Arrow file system of ``uri`` and the path in it; usable inside tasks."""
    from pyarrow import fs

    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri[len("file:/"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def joined(rows: DataFrame, small: DataFrame, on: str, how: str, most: int = 1_000_000) -> DataFrame:
    """Joins ``rows`` with a narrow table, broadcast if it has at most ``most`` rows, else by shuffle."""
    from pyspark.sql.functions import broadcast

    small = written(small, "keys")
    return rows.join(broadcast(small) if small.count() <= most else small, on, how)
