"""Removing text that a document shares, line by line, with an earlier one.

Lines of several words are rare: when two documents share one, some of
their text has a common source. Each such line leads to the first document
that holds it, so a document meets a few earlier ones however many copies
exist. Patience diff then aligns the two documents, with a longest common
subsequence where no line is unique, and the common blocks go from the later
one. Short lines, such as headings, never bring documents
together, but they go with the block that they stand in.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from nftlake.llm.storage import written

# Tables up to this many rows are broadcast; larger ones are joined by shuffle.
SMALL_TABLE = 500_000


def _common_lengths(early: list, late: list) -> np.ndarray:
    """Length of the longest common subsequence of ``late`` and each prefix of ``early``, by bit-parallel programming."""
    places: dict = {}
    for i, line in enumerate(early):
        places[line] = places.get(line, 0) | 1 << i
    full = state = (1 << len(early)) - 1
    for line in late:
        match = state & places.get(line, 0)
        state = (state + match | state - match) & full
    bits = np.frombuffer(state.to_bytes(len(early) // 8 + 1, "little"), "u1")
    return np.concatenate([[0], np.cumsum(1 - np.unpackbits(bits, bitorder="little")[:len(early)].astype("i8"))])


def longest_common_lines(early: list, late: list) -> list[int]:
    """Positions in ``late`` of a longest common subsequence, in memory that grows with the lines (Hirschberg, 1975)."""
    both = set(early) & set(late)
    early, at = [line for line in early if line in both], [j for j, line in enumerate(late) if line in both]
    late = [late[j] for j in at]
    found, todo = [], [(0, len(early), 0, len(late))]
    while todo:
        a, b, c, d = todo.pop()
        if a == b or c == d:
            continue
        if d - c == 1:
            found += [at[c]] if late[c] in early[a:b] else []
            continue
        half = (c + d) // 2
        lengths = _common_lengths(early[a:b], late[c:half]) + _common_lengths(early[a:b][::-1], late[half:d][::-1])[::-1]
        cut = a + int(lengths.argmax())
        todo += [(a, cut, c, half), (cut, b, half, d)]
    return sorted(found)


def common_lines(early: list, late: list) -> list[int]:
    """Positions in ``late`` that patience diff aligns with lines of ``early``, in order."""
    found, todo = [], [(0, len(early), 0, len(late))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and early[a] == late[c]:
            found.append(c)
            a, c = a + 1, c + 1
        while a < b and c < d and early[b - 1] == late[d - 1]:
            found.append(d - 1)
            b, d = b - 1, d - 1
        if a == b or c == d:
            continue
        # Lines found once on either side anchor the alignment, in their longest common order.
        one, two = Counter(early[a:b]), Counter(late[c:d])
        place = {line: i for i, line in enumerate(early[a:b], a) if one[line] == 1 and two[line] == 1}
        pairs = [(place[line], j) for j, line in enumerate(late[c:d], c) if line in place]
        tails, ends, back = [], [], {}
        for i, j in pairs:
            k = bisect_left(tails, i)
            tails[k:k + 1], ends[k:k + 1] = [i], [(i, j)]
            back[i, j] = ends[k - 1] if k else None
        at = ends[-1] if ends else None
        while at:
            todo.append((at[0] + 1, b, at[1] + 1, d))
            found.append(at[1])
            b, d, at = at[0], at[1], back[at]
        if ends:
            todo.append((a, b, c, d))
        else:
            found += [c + j for j in longest_common_lines(early[a:b], late[c:d])]
    return sorted(found)


@F.pandas_udf(ArrayType(BooleanType()))
def _marked_places(places: pd.Series) -> pd.Series:
    """True at each of the given places, so that a line is looked up at once however many go."""
    def mark(at: np.ndarray) -> np.ndarray:
        marks = np.zeros(max(at) + 1, bool)
        marks[at] = True
        return marks

    return places.map(mark)


def remove_shared_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` with text cut by what earlier documents (smaller doc_id) share, plus n_lines and n_removed.

    Lines are compared without outer spaces, always as they stand in the
    input. A common block goes if it has a line of ``least_words`` words.
    Texts that are NULL stay NULL, with no lines; rows without a doc_id stay
    as they are. Rows that share a doc_id are not compared with each other.
    Columns n_lines and n_removed of the input are replaced.
    """
    lines = F.split(F.col("text").cast("string"), "\n", -1)
    long = rf"^\s*(\S+\s+){{{least_words - 1}}}\S"
    plain = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("mark"),
        F.transform(lines, lambda x: F.xxhash64(F.trim(x))).alias("lines"),
        F.transform(lines, lambda x: x.rlike(long)).alias("rare"))
    plain = written(plain, "lines")
    rare = plain.select("doc_id", "mark", F.explode(F.array_distinct(F.expr(
        "transform(filter(arrays_zip(lines, rare), x -> x.rare), x -> x.lines)"))).alias("line"))
    owners = rare.groupBy("line").agg(F.min(F.struct("doc_id", "mark")).alias("owner"), F.max("doc_id").alias("last"))
    owners = owners.where(F.col("owner.doc_id") < F.col("last")).select("line", "owner")
    pairs = rare.join(owners, "line").where(F.col("owner.doc_id") < F.col("doc_id")).select(
        "doc_id", "mark", F.col("owner.doc_id").alias("early_id"), F.col("owner.mark").alias("early_mark")).distinct()
    # Repeated rows have equal lines: one of them stands for all.
    texts = plain.dropDuplicates(["doc_id", "mark"])
    early = texts.select(F.col("doc_id").alias("early_id"), F.col("mark").alias("early_mark"),
                         F.col("lines").alias("early"))
    both = pairs.join(early, ["early_id", "early_mark"]).join(texts, ["doc_id", "mark"]).select(
        "doc_id", "mark", "early", "lines", "rare")

    def align(parts):
        for part in parts:
            cut = []
            for early, late, rare in zip(part["early"], part["lines"], part["rare"], strict=True):
                gone, block = [], []
                for i in [*common_lines(early.tolist(), late.tolist()), None]:
                    if block and i != block[-1] + 1:
                        gone += block if any(rare[j] for j in block) else []
                        block = []
                    block.append(i)
                cut.append(gone)
            yield pd.DataFrame({"doc_id": part["doc_id"], "mark": part["mark"], "gone": cut})

    cuts = both.mapInPandas(align, "doc_id long, mark long, gone array<int>")
    cuts = cuts.select("doc_id", "mark", F.explode("gone").alias("at")).groupBy("doc_id", "mark").agg(
        F.collect_set("at").alias("at"))
    cuts = written(cuts.select(F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"), F.size("at").alias("__n"),
                               _marked_places("at").alias("__gone")), "cuts")
    few = cuts.count() <= SMALL_TABLE
    out = docs.drop("n_lines", "n_removed").join(
        F.broadcast(cuts) if few else cuts,
        (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__mark")), "left")
    kept = F.filter(lines, lambda x, i: ~F.coalesce(F.get("__gone", i), F.lit(False)))
    return out.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines))).withColumn(
        "n_removed", F.coalesce("__n", F.lit(0))).withColumn(
        "text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).drop(
        "__id", "__mark", "__n", "__gone")
