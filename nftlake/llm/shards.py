"""Documents dealt into shards of nearly equal size; equal texts stay together.

Groups of equal texts are put in order of their first document and cut into
contiguous shards; only groups too heavy for a fair share get shards of their
own first. The smallest capacity that every shard can keep to is
found by binary search; a greedy pass over the running sizes tells whether a
capacity suffices.

The running sizes stay on the cluster. The driver holds a bounded number of
them, first spread evenly, then closer together wherever a cut could fall,
until the missing ones cannot change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.llm.storage import written
from nftlake.operators.ranking import number_rows

# Bytes that storing a document takes besides its text.
OVERHEAD = 8
# Running sizes that one step of the search asks for.
POINTS = 65_536


def _running(batches: Iterator) -> Iterator:
    """Adds up the weights of one task's groups in order."""
    import pyarrow as pa

    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = total + np.cumsum(batch.column("weight").to_numpy())
        total = int(ends[-1]) if len(ends) else total
        yield pa.RecordBatch.from_arrays(
            [batch.column("digest"), batch.column("first"), pa.array(ends), pa.array(np.full(len(ends), part))],
            ["digest", "first", "run", "part"])


def running_sizes(groups: DataFrame) -> tuple[DataFrame, int]:
    """Groups (digest, first, weight) with ``end``, the weight up to and with them in order of first; and the total."""
    order = ["first", "digest"]
    local = written(groups.select("digest", "first", "weight").repartitionByRange(*order).sortWithinPartitions(
        *order).mapInArrow(_running, "digest binary, first long, run long, part long"), "groups")
    parts = local.groupBy("part").agg(F.max("run")).orderBy("part").collect()
    totals = np.cumsum([0] + [r[1] for r in parts]).tolist()
    offsets = local.sparkSession.createDataFrame([(r[0], t) for r, t in zip(parts, totals)], "part long, offset long")
    return local.join(F.broadcast(offsets), "part").select(
        "digest", "first", (F.col("run") + F.col("offset")).alias("end")), totals[-1]


class Sizes:
    """Some of the running sizes, and which gaps between them hide others."""

    def __init__(self, total: int) -> None:
        self.ends, self.hidden = np.array([0, total]), np.array([False, True])

    def reach(self, start: int, capacity: int, hopeful: bool) -> int:
        """Where a shard from ``start`` ends at most: at a known size, or hopefully at a hidden one."""
        i = int(np.searchsorted(self.ends, start + capacity, "right"))
        return start + capacity if hopeful and i < len(self.ends) and self.hidden[i] else max(start, int(self.ends[i - 1]))

    def walk(self, shards: int, capacity: int, hopeful: bool) -> list[int]:
        at = [0]
        for _ in range(shards):
            at.append(self.reach(at[-1], capacity, hopeful))
        return at

    def capacity(self, shards: int, hopeful: bool) -> int:
        """The smallest capacity with which ``shards`` shards take everything."""
        low, high = 0, int(self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            if self.walk(shards, middle, hopeful)[-1] >= self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low

    def unclear(self, shards: int) -> np.ndarray:
        """The gaps in which a cut could fall and that hide sizes, by the number of their upper end."""
        low = self.walk(shards, self.capacity(shards, True), False)
        high = self.walk(shards, self.capacity(shards, False), True)
        near = np.zeros(len(self.ends), bool)
        for a, b in zip(low, high):
            near[np.searchsorted(self.ends, a, "right"):np.searchsorted(self.ends, b, "left") + 1] = True
        return np.flatnonzero(near & self.hidden)

    def cuts(self, shards: int) -> list[int]:
        """Ends of all shards but the last, as even as the smallest capacity allows."""
        capacity, total = self.capacity(shards, False), int(self.ends[-1])
        latest = [total]  # where the last shards must have begun, from the back
        for _ in range(shards):
            latest.append(int(self.ends[np.searchsorted(self.ends, latest[-1] - capacity)]))
        out, start = [], 0
        for left in range(shards, 1, -1):
            a = np.searchsorted(self.ends, max(start + 1, latest[left - 1]))
            b = np.searchsorted(self.ends, start + capacity, "right")
            if a < b:
                fair = start + (total - start) / left
                start = int(min(self.ends[a:b].tolist(), key=lambda e: abs(e - fair)))
            out.append(start)
        return out


def minimax_cuts(ends: DataFrame, total: int, shards: int) -> list[int]:
    """Cuts the ordered groups ``ends`` (end) into ``shards`` parts whose greatest weight is as small as possible."""
    sizes = Sizes(total)
    while len(gaps := sizes.unclear(shards)):
        cells = max(2, POINTS // len(gaps))
        edges = np.unique(np.concatenate([
            sizes.ends[g - 1] + (sizes.ends[g] - sizes.ends[g - 1]) * np.arange(cells + 1) // cells for g in gaps]))
        wanted = np.isin(np.searchsorted(sizes.ends, edges), gaps)

        def seen(batches: Iterator, edges=edges, wanted=wanted) -> Iterator:
            import pyarrow as pa

            for batch in batches:
                end = np.sort(batch.column("end").to_numpy())
                cell = np.searchsorted(edges, end)
                end, cell = end[inside := wanted[np.minimum(cell, len(edges) - 1)]], cell[inside]
                cell, at, count = np.unique(cell, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (cell, end[at], end[at + count - 1], count)], ["cell", "low", "high", "groups"])

        found = ends.select("end").mapInArrow(seen, "cell long, low long, high long, groups long").groupBy("cell").agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.sum("groups").alias("groups")).collect()
        both = dict(zip(sizes.ends.tolist(), sizes.hidden.tolist()))
        both |= dict.fromkeys(sizes.ends[gaps].tolist(), False)
        both |= {r.high: r.groups > 2 for r in found} | {r.low: False for r in found}
        sizes.ends = np.array(sorted(both))
        sizes.hidden = np.array([both[e] for e in sizes.ends.tolist()])
    return sizes.cuts(shards)


def heavy_groups(groups: DataFrame, shards: int) -> tuple[DataFrame, int]:
    """Groups that outweigh a fair share of what the others leave, each with a shard of its own; and the shards left."""
    rest, alone = groups.agg(F.sum("weight")).first()[0] or 0, []
    for g in groups.orderBy(F.desc("weight"), "digest").limit(shards - 1).collect():
        if g.weight * (shards - len(alone)) <= rest:
            break
        alone.append((g.digest, g.first, shards - len(alone) - 1))
        rest -= g.weight
    return groups.sparkSession.createDataFrame(alone, "digest binary, first long, shard int"), shards - len(alone)


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Places documents (doc_id, text) in ``shards`` shards of nearly equal size.

    Returns per row doc_id, size (bytes of the text in UTF-8 and 8 more),
    text_crc32, shard (from 0) and slot, its place in the shard, gapless from
    0. Equal texts share a shard; a text whose copies outweigh a fair share has
    one to itself. No division of the other groups, in their order, has a
    smaller largest shard. NULL counts as the empty text. Few groups leave shards
    empty. Repeated rows and NULL ids are placed like others; other columns
    are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("digest")), "sizes")
    groups = known.groupBy("digest").agg(
        F.coalesce(F.min("doc_id"), F.lit(-2**63)).alias("first"), F.sum("size").alias("weight"),
        F.count(F.lit(1)).alias("copies"))
    groups = written(groups, "groups")
    alone, left = heavy_groups(groups, shards)
    ends, total = running_sizes(groups.join(F.broadcast(alone), "digest", "left_anti"))
    cuts = F.array(*[F.lit(c).cast("long") for c in (minimax_cuts(ends, total, left) if total else [0])])
    ends = ends.select("digest", "first", F.size(F.filter(cuts, lambda c: c < F.col("end"))).alias("shard"))
    ends = ends.unionByName(alone)
    # At most a thousand texts make up a thousandth of all rows each; their copies are not gathered by text.
    often = groups.where(F.col("copies") > F.lit(known.count() / 1000)).select("digest")
    often = F.broadcast(written(ends.join(often, "digest"), "groups"))
    placed = known.join(often, "digest").unionByName(known.join(often, "digest", "left_anti").join(ends, "digest"))
    order = [F.col(c).asc_nulls_first() for c in ("first", "digest", "doc_id")]
    return number_rows(placed, order, within=["shard"], name="slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
