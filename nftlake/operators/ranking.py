"""Sorting, numbering and top-k.

Row numbers over a whole result are never computed with an unpartitioned
window, which would pull every row into one task. ``number_rows`` instead
range-partitions the rows on the full sort key (so even one huge group is
split over many tasks), numbers rows inside each partition, and adds the
count of earlier rows of the same group held by earlier partitions. The only
extra data is one small row per (partition, group).

The range boundaries come from sampling, and the partition counts and the
rows must see the same boundaries, so the sorted, tagged rows are written
once with a reliable ``checkpoint()`` and both steps read that copy. This
also means a lost executor can never renumber rows.

``following`` gives the values of the next rows within a group (what
``lead`` over a per-group window gives) on the same range partitioning:
leads are taken inside each (partition, group) block and a block's last rows
take theirs from the first rows of the group's next blocks.

Per-group top-k uses a salted two-step window: each group is first cut to
its best k rows within salt buckets, then the at most ``salt * k``
survivors are ranked. The result is exact because a group's top k rows are
among the top k of its buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlake.sources.locations import checkpoint_root

_PART = "__part"
_POS = "__pos"


def _by_range(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Range partitioning on ``keys``; without a count, adaptive execution may merge
    neighbouring ranges, which keeps each partition one contiguous key range."""
    return df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)


def _group_sort(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def number_rows(
    df: DataFrame,
    order: list[Column],
    within: list[str] | None = None,
    name: str = "row_num",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = 1..n in ``order`` (within each group of ``within``, if given).

    ``order`` (with ``within``) must be a total order of the rows for the
    numbers to be deterministic; callers break ties on the grouping keys.
    """
    within = list(within or [])
    keys = [_group_sort(c) for c in within] + list(order)
    checkpoint_root(df.sparkSession)
    tagged = (
        _by_range(df, keys, partitions)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    stats = tagged.groupBy(_PART, *within).agg(
        F.count(F.lit(1)).alias("__rows"), F.min(_POS).alias("__first")
    )
    earlier = Window.partitionBy(*within).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
    s = stats.select(
        F.col(_PART).alias("__s_part"), *[F.col(c).alias("__s_" + c) for c in within], "__offset", "__first"
    )
    cond = reduce(
        lambda a, b: a & b,
        [tagged[_PART] == s["__s_part"]] + [tagged[c].eqNullSafe(s["__s_" + c]) for c in within],
    )
    joined = tagged.join(s, cond, "inner")
    return joined.withColumn(
        name, (F.col("__offset") + F.col(_POS) - F.col("__first") + F.lit(1)).cast("bigint")
    ).drop(_PART, _POS, "__s_part", "__offset", "__first", *["__s_" + c for c in within])


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    Planned as a per-partition top-k followed by a merge of at most
    ``partitions * k`` rows (``TakeOrderedAndProject``); no full sort.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_of: Column,
    name: str = "rank",
    salts: int = 128,
) -> DataFrame:
    """Exact top ``k`` rows per group, ranked 1..k, safe for very large groups."""
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    survivors = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(name, F.row_number().over(w2).cast("bigint")).where(F.col(name) <= k)


def extremes(
    df: DataFrame,
    measure: str,
    ties: list[str],
    k: int,
    high: str,
    low: str,
) -> DataFrame:
    """The ``k`` highest rows labelled ``high`` and ``k`` lowest labelled ``low``.

    Ties break on ``ties`` ascending. Each side is a bounded top-k, so the
    plan never sorts the whole input.
    """
    tie_cols = [F.col(c).asc_nulls_last() for c in ties]
    top = top_k(df, [F.col(measure).desc_nulls_last(), *tie_cols], k, "position")
    bottom = top_k(df, [F.col(measure).asc_nulls_last(), *tie_cols], k, "position")
    return top.withColumn("side", F.lit(high)).unionByName(bottom.withColumn("side", F.lit(low)))


def sort_by(df: DataFrame, order: list[Column]) -> DataFrame:
    """A global sort (range-partitioned; no single-task step)."""
    return df.orderBy(*order)


def cluster_sorted(df: DataFrame, keys: list[str], order: list[Column], by_range: bool = True,
                   partitions: int | None = None) -> DataFrame:
    """Partitions on ``keys`` (by range or hash) and sorts each partition, ready for a write.

    Without an explicit count, adaptive execution sizes the partitions, so
    the written files follow the data volume rather than a fixed count.
    """
    if by_range:
        parted = _by_range(df, [F.col(k) for k in keys], partitions)
    else:
        parted = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return parted.sortWithinPartitions(*order)


def ordered_slice(df: DataFrame, order: list[Column], offset: int, n: int, name: str = "position") -> DataFrame:
    """Rows ``offset+1 .. offset+n`` in ``order``, with their position.

    Only ``offset + n`` rows ever leave the per-partition top-k step, so a
    slice near the start of a huge table stays cheap.
    """
    head = df.orderBy(*order).limit(offset + n)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(name) > offset)


def following(
    df: DataFrame,
    within: list[str],
    order: list[Column],
    columns: list[str],
    k: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``next{j}_{c}``: column ``c`` of the j-th following row (j = 1..k) in ``order`` within each group.

    Equivalent to ``lead(c, j)`` over a window partitioned by ``within``, but
    a large group is not sent to one task: rows are range-partitioned on
    (group, order) and checkpointed, leads are taken inside each
    (partition, group) block, and a block's last rows take their leads
    from the first ``k`` rows of the group's following blocks, a table of at
    most ``k`` rows per block. ``order`` must be a total order within a
    group.
    """
    keys = [_group_sort(c) for c in within] + list(order)
    checkpoint_root(df.sparkSession)
    tagged = (
        _by_range(df, keys, partitions)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    block = [_PART, *within]
    w_local = Window.partitionBy(*block).orderBy(_POS)
    local = tagged.select(
        "*",
        F.row_number().over(w_local).alias("__i"),
        F.count(F.lit(1)).over(Window.partitionBy(*block)).alias("__n"),
        *[F.lead(c, j).over(w_local).alias(f"__l{j}_{c}") for j in range(1, k + 1) for c in columns],
    )
    # First k rows of every block, in group order; each block start carries the next k rows of its group.
    heads = local.where(F.col("__i") <= k).select(*within, _PART, _POS, "__i", *columns)
    w_heads = Window.partitionBy(*within).orderBy(_PART, _POS)
    starts = heads.select(
        *within, _PART, "__i",
        F.array(*[F.lead(F.struct(*columns), j).over(w_heads) for j in range(1, k)]).alias("__rest")
        if k > 1 else F.array().alias("__rest"),
        F.struct(*columns).alias("__first"),
    ).where(F.col("__i") == 1).select(
        *within, _PART, F.concat(F.array("__first"), F.col("__rest")).alias("__run"))
    w_blocks = Window.partitionBy(*within).orderBy(_PART)
    blocks = starts.select(*within, _PART, F.lead(_PART).over(w_blocks).alias("__next"))
    nxt = starts.select(*[F.col(c).alias("__n_" + c) for c in within], F.col(_PART).alias("__n_part"), "__run")
    cond = blocks["__next"] == nxt["__n_part"]
    for c in within:
        cond = cond & blocks[c].eqNullSafe(nxt["__n_" + c])
    cont = blocks.join(nxt, cond, "left").select(
        *[F.col(c).alias("__c_" + c) for c in within], F.col(_PART).alias("__c_part"), F.col("__run").alias("__cont"))
    cond = local[_PART] == cont["__c_part"]
    for c in within:
        cond = cond & local[c].eqNullSafe(cont["__c_" + c])
    joined = local.join(cont, cond, "left")
    after = F.col("__n") - F.col("__i")
    out = joined
    for j in range(1, k + 1):
        for c in columns:
            spill = F.element_at(F.col("__cont"), (F.lit(j) - after).cast("int"))
            out = out.withColumn(
                f"next{j}_{c}",
                F.when(F.lit(j) <= after, F.col(f"__l{j}_{c}")).otherwise(spill[c]),
            )
    drop = [_PART, _POS, "__i", "__n", "__cont", "__c_part", *["__c_" + c for c in within],
            *[f"__l{j}_{c}" for j in range(1, k + 1) for c in columns]]
    return out.drop(*drop)
