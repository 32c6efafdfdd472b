"""Connected components: of links inside a task, and of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.llm.storage import written

# Links that a task merges at once.
LINKS = 2_000_000


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the sets of ``a[i]`` and ``b[i]``; each set is labelled by its smallest member's position."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (up := label[label]).tobytes() != label.tobytes():
            label = up


def _stars(batches: Iterator) -> Iterator:
    """Replaces links by as few as connect the same nodes, each to the smallest, one bounded lot after another."""
    import pyarrow as pa

    def merged(lot: list) -> pa.RecordBatch:
        a, b = (np.concatenate([part.column(c).to_numpy() for part in lot]) for c in ("a", "b"))
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        label = merge_labels(np.arange(len(nodes)), at[:len(a)], at[len(a):])
        moved = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[label[moved]]), pa.array(nodes[moved])], ["a", "b"])

    lot, held = [], 0
    for batch in batches:
        lot.append(batch)
        held += batch.num_rows
        if held >= LINKS:
            yield merged(lot)
            lot, held = [], 0
    if held:
        yield merged(lot)


def component_ids(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): columns node and component, its smallest member.

    Alternates large-star and small-star steps: neighbours are hung onto the
    smallest node near them until each component is a star. Every step is a
    grouped minimum and a join; a node with very many neighbours is combined
    before the shuffle and its join is split by adaptive execution. Before
    each pair of steps, every task merges the links it reads, without a
    shuffle, so that few rounds are left. Tables
    without rows, links from a node to itself and repeated links are fine.
    """

    def tidy(e: DataFrame) -> DataFrame:
        return e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()

    def state(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.where("a is not null and b is not null")
    edges = written(tidy(links.select(F.col("a").cast("long"), F.col("b").cast("long"))), "links")
    while True:
        edges = written(edges.mapInArrow(_stars, "a long, b long"), "links")
        before = state(edges)
        if not before[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = written(large, "links")
        low = large.groupBy("b").agg(F.min("a").alias("m"))
        edges = written(tidy(large.join(low, "b").select("a", F.col("m").alias("b")).unionByName(
            low.select(F.col("b").alias("a"), F.col("m").alias("b")))), "links")
        if state(edges) == before:
            break
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
