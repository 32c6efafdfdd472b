"""Choosing between rows of one item by their documents, without moving every document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlake.sources.locations import checkpoint_root

# Keys sent to every task; more of them are joined by shuffle.
SENT_KEYS = 200_000


def rows_of(df: DataFrame, chosen: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` with one of the ``chosen`` keys, or with none of them if ``how`` is left_anti.

    Few keys are broadcast, so ``df`` is not shuffled.
    """
    checkpoint_root(df.sparkSession)
    chosen = chosen.select(*[F.col(k).alias("__" + k) for k in keys]).distinct().checkpoint()
    if chosen.count() <= SENT_KEYS:
        chosen = F.broadcast(chosen)
    same: Column = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("__" + k)) for k in keys])
    return df.join(chosen, same, how)


def least_document(df: DataFrame, keys: list[str], columns: list[str], ties: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` of each key's row with the least json_data, then the least ``ties``.

    Rows of one key mostly agree in ``columns``. Documents are compared, and
    shuffled, only for the keys whose rows do not.
    """
    found = df.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("low"), F.max(F.struct(*columns)).alias("high"))
    agree = F.col("low").eqNullSafe(F.col("high"))
    apart = rows_of(df, found.where(~agree), keys).groupBy(*keys).agg(
        F.min(F.struct("json_data", *ties, F.struct(*columns).alias("row"))).alias("least"))
    rows = found.where(agree).select(*keys, F.col("low").alias("row")).unionByName(
        apart.select(*keys, F.col("least.row").alias("row")))
    return rows.select(*keys, *[F.col(f"row.{c}").alias(c) for c in columns])


def earliest_document(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """insert_date and ``columns`` of each key's row with the earliest insert_date, then the least json_data.

    A NULL date is the earliest. The short columns are shuffled and written
    once; documents are compared, and shuffled, only for keys whose earliest
    rows differ in ``columns``.
    """
    checkpoint_root(df.sparkSession)
    backwards = F.coalesce(-F.unix_micros("insert_date"), F.lit(2**63 - 1))
    found = df.groupBy(*keys).agg(
        F.min(F.struct("insert_date", F.struct(*columns).alias("row"))).alias("low"),
        F.max(F.struct(backwards.alias("age"), F.struct(*columns).alias("row"))).alias("high")).checkpoint()
    agree = F.col("low.row").eqNullSafe(F.col("high.row"))
    apart = found.where(~agree)
    rows = found.where(agree).select(*keys, "low.insert_date", "low.row")
    if not apart.isEmpty():
        least = rows_of(df, apart, keys).groupBy(*keys).agg(
            F.min(F.struct("insert_date", "json_data", F.struct(*columns).alias("row"))).alias("least"))
        rows = rows.unionByName(least.select(*keys, "least.insert_date", "least.row"))
    return rows.select(*keys, "insert_date", *[F.col(f"row.{c}").alias(c) for c in columns])
