"""Writing result tables.

Results are replaced, never appended, unless a job explicitly appends
(``write_append``). A write goes to Parquet by default or through JDBC when
a URL is given; JDBC writes commit per partition and batch their inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    """Append to the Parquet table at ``path``, creating it if absent."""
    df.write.mode("append").parquet(path)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "overwrite",
    batch_size: int = 5000,
    num_partitions: int | None = None,
    column_types: str | None = None,
) -> None:
    """Write through JDBC with batched inserts; one connection per partition."""
    w = df.write.mode(mode).option("batchsize", str(batch_size))
    if num_partitions:
        w = w.option("numPartitions", str(num_partitions))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties or {})


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None):
    """Scan a whole table over one connection."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_jdbc_partitioned(
    spark,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    lower: int | None = None,
    upper: int | None = None,
):
    """Scan in ``num_partitions`` parallel ranges of a numeric column.

    The bounds only set the stride; rows outside them still load. When they
    are not given, they are measured with one ``min``/``max`` query so the
    ranges follow the real ids instead of a guess.
    """
    props = properties or {}
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props
        ).first()
        lower = int(bounds[0] or 0)
        upper = int(bounds[1] or 0)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=max(upper, lower + 1),
        numPartitions=num_partitions, properties=props,
    )
