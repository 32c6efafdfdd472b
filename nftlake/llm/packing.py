"""Packing documents into token sequences of a fixed size, leaving as little room as possible.

The scheme follows de la Vega and Lueker's linear grouping. Only the number
of pieces of each length matters for the plan, and there are no more
lengths than tokens in a sequence, so the plan is made from one small
histogram whatever the size of the corpus:

1. long lengths are sorted and cut into groups of equal cardinality, and
   each is rounded up to the largest of its group;
2. a linear program over the few rounded sizes chooses how often each
   configuration of sizes is used (column generation);
3. real pieces take the places of their group's rounded size, and the last
   place takes the longest piece that fits the room which rounding left;
4. what is left, and all short pieces, go by decreasing length to the
   fullest sequence that still has room.

Sequences filled alike are kept as one class with a count. The plan names,
for each length, which run of its pieces goes to which run of sequences;
pieces are then placed by their rank among those of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nftlake.llm.encoding import encoder, in_slices
from nftlake.llm.storage import written
from nftlake.llm.token_files import crc32_of

# The plan of one length: its pieces number first .. first + count - 1 go to consecutive sequences.
PLAN = "length int, first long, count long, sequence_id long, offset int"


def best_configuration(sizes: np.ndarray, prices: np.ndarray, room: int) -> np.ndarray:
    """How many of each size fill ``room`` at the highest total price (unbounded knapsack)."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    order = np.argsort(sizes)
    sizes_up, prices_up = sizes[order], prices[order]
    for r in range(int(sizes_up[0]), room + 1):
        n = np.searchsorted(sizes_up, r, "right")
        value = best[r - sizes_up[:n]] + prices_up[:n]
        i = int(value.argmax())
        best[r], last[r] = (value[i], i) if value[i] > best[r - 1] else (best[r - 1], -1)
    use, r = np.zeros(len(sizes), int), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            use[order[last[r]]] += 1
            r -= int(sizes_up[last[r]])
    return use


def configuration_counts(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, from the linear program rounded down."""
    basis = np.diag(room // sizes).astype(float)
    amount = demand / np.diag(basis)
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = best_configuration(sizes, prices, room)
        if new @ prices <= 1 + 1e-7:
            break
        step = np.linalg.solve(basis, new.astype(float))
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        amount = np.maximum(amount - ratio[leaves] * step, 0)
        amount[leaves], basis[:, leaves] = ratio[leaves], new
    return [(basis[:, i].astype(int), int(amount[i] + 1e-6)) for i in range(len(sizes)) if amount[i] + 1e-6 >= 1]


def plan_sequences(histogram: dict[int, int], room: int, groups: int = 64, short: float = 1 / 3) -> list[tuple]:
    """Rows of ``PLAN`` for pieces counted by length."""
    left = {n: c for n, c in histogram.items() if c > 0}
    classes: list[tuple[int, tuple[int, ...]]] = [(left.pop(room), (room,))] if room in left else []
    open_classes: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    # Equal-cardinality groups of the long lengths, longest first: [longest, shortest, pieces].
    long = sorted((n for n in left if n > room * short), reverse=True)
    total, seen, bounds = sum(left[n] for n in long), 0, []
    for n in long:
        if not bounds or seen * groups >= total * len(bounds):
            bounds.append([n, n, 0])
        bounds[-1][1:] = [n, bounds[-1][2] + left[n]]
        seen += left[n]

    def longest(most: int, least: int = 1) -> int | None:
        return next((n for n in range(most, least - 1, -1) if left.get(n, 0) > taken.get(n, 0)), None)

    if bounds:
        sizes, demand = np.array([g[0] for g in bounds]), np.array([float(g[2]) for g in bounds])
        for use, times in configuration_counts(sizes, demand, room):
            places = [g for g, k in enumerate(use) for _ in range(k)]
            while times:
                # Real pieces of each place's group; the last place takes the longest piece that fits the room left.
                taken, filled, free = defaultdict(int), [], room
                for g in places[:-1]:
                    if (n := longest(bounds[g][0], bounds[g][1])) is None:
                        break
                    taken[n] += 1
                    filled.append(n)
                    free -= n
                if len(filled) < len(places) - 1 or (n := longest(free, bounds[places[-1]][1])) is None:
                    break
                taken[n] += 1
                filled.append(n)
                step = min(times, *(left[n] // k for n, k in taken.items()))
                for n, k in taken.items():
                    left[n] -= step * k
                open_classes[room - sum(filled)].append((step, tuple(filled)))
                times -= step
    for n in sorted(left, reverse=True):
        while left[n]:
            gaps = [r for r in open_classes if r >= n and open_classes[r]]
            gap = min(gaps, default=room)
            count, filled = open_classes[gap].pop() if gaps else (-(-left[n] // (room // n)), ())
            fit = gap // n
            whole = min(count, left[n] // fit)
            if whole:
                open_classes[gap - fit * n].append((whole, filled + (n,) * fit))
                left[n] -= whole * fit
                count -= whole
            if count and left[n]:
                open_classes[gap - left[n] * n].append((1, filled + (n,) * left[n]))
                left[n], count = 0, count - 1
            if count and filled:
                open_classes[gap].append((count, filled))
    classes += [c for some in open_classes.values() for c in some]
    used, plan, sequence = defaultdict(int), [], 0
    for count, filled in classes:
        offset = 0
        for n in filled:
            plan.append((n, used[n], count, sequence, offset))
            used[n] += count
            offset += n
        sequence += count
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """Cuts each document's ids, ``end_id`` last, into pieces of at most ``room``; only the first may be shorter.

    Returns doc_id, piece, start, length, ids_crc32, the task that cut it
    and its number among that task's pieces of equal length, and ids if
    asked for. NULL text counts as empty; repeated rows give repeated pieces.
    """

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        enc, task, seen = encoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for part in in_slices(batch, characters=1_000_000):
                rows = []
                for key, raw in zip(part.column("doc_id").to_pylist(), enc.encode(part.column("text").to_pylist()),
                                    strict=True):
                    ids = np.append(np.frombuffer(raw, "<u4"), np.uint32(end_id))
                    starts = [0, *range(len(ids) % room or room, len(ids), room)]
                    for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                        rows.append((key, i, a, b - a, crc32_of(ids[a:b]), task, seen[b - a],
                                     ids[a:b].tobytes() if keep_ids else None))
                        seen[b - a] += 1
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut_up = plain.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, "
                                   "number long, ids binary")
    return cut_up if keep_ids else cut_up.drop("ids")


def pack(pieces: DataFrame, room: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to stored pieces (``token_pieces`` written once, so numbers are fixed)."""
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("count"))
    before = counts.withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))).select(
        "length", "task", F.coalesce("before", F.lit(0)).alias("before"))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}  # ``room`` rows at most
    plan = pieces.sparkSession.createDataFrame(plan_sequences(histogram, room), PLAN)
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("number") + F.col("before"))
    # The plan's size depends on ``room`` alone, not on the corpus.
    p = F.broadcast(plan.select(F.col("length").cast("long").alias("n"), "first", "count",
                                F.col("sequence_id").alias("first_sequence"), F.col("offset").cast("long").alias("offset")))
    placed = ranked.join(p, (F.col("length") == F.col("n")) & (F.col("rank") >= F.col("first"))
                         & (F.col("rank") < F.col("first") + F.col("count")))
    return placed.withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first")).drop(
        "n", "first", "count", "first_sequence", "rank", "before", "task", "number")


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = written(token_pieces(docs, tokenizer, room, end_id), "pieces")
    return pack(pieces, room).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """The sequences themselves: sequence_id and its ids as little-endian unsigned 32-bit integers."""
    pieces = written(token_pieces(docs, tokenizer, room, end_id, keep_ids=True), "pieces")
    parts = pack(pieces, room).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))  # ``room`` ids at most
    return parts.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"))
