"""Removing byte strings that occur earlier in the corpus.

Every window of ``length`` bytes is filed under its anchor, the 40-byte
string in it with the smallest hash, so equal windows always meet.
Neighbouring windows with the same anchor form one stretch of text. Of
equal stretches only the first can be new. Different stretches with one
anchor may still share windows; for these, tasks build the Burrows-Wheeler
transform of each shard of stretches and merge the transforms by refining
their interleave (Holt and McMillan, 2014). After k rounds, suffixes are
in the order of their first k bytes, and the borders between blocks tell
which agree on them. After ``length`` rounds each block is one repeated
string: no suffix is sorted again. An anchor inside a phrase that very many
documents use has too many stretches for one task; their windows are
matched one by one, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlake.llm.encoding import in_slices
from nftlake.llm.storage import written
from nftlake.llm.words import mix

ANCHOR = 40
_POSITION = np.uint64((1 << 31) - 1)
_RANDOM = np.random.default_rng(71)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, "u8") * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
STRETCH = np.dtype([("anchor", "<u8"), ("mark", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("windows", "<u2")])
# Bytes of text whose transforms are merged at once; an anchor with more is crowded.
MERGE_BYTES = 500_000


def stretches(texts: list[bytes], docs: np.ndarray, length: int) -> np.ndarray:
    """The stretches of all texts: runs of windows that share an anchor."""
    raw = np.frombuffer(b"".join(texts), "u1")
    ends = np.cumsum([len(t) for t in texts])
    if len(raw) < length:
        return np.zeros(0, STRETCH)
    powers = np.multiply.accumulate(np.full(len(raw) + 1, _STEP, "u8"))
    backs = np.multiply.accumulate(np.full(len(raw) + 1, _BACK, "u8"))
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(_BYTE[raw] * powers[:-1])])
    del powers
    gram = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * backs[:len(raw) - ANCHOR + 1])
    # The smallest hash of each window, the leftmost of equal ones; the low bits say where it is.
    least = gram & ~_POSITION | np.arange(len(gram), dtype="u8")
    width, reach = length - ANCHOR + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    at = (least & _POSITION).astype("i8")
    doc = np.repeat(np.arange(len(texts)), np.diff(np.concatenate([[0], ends])))[:len(at)]
    whole = np.arange(len(at)) + length <= ends[doc]
    new = np.flatnonzero(whole & np.concatenate([[True], (at[1:] != at[:-1]) | ~whole[:-1]]))
    last = np.flatnonzero(whole & np.concatenate([(at[1:] != at[:-1]) | ~whole[1:], [True]]))
    out = np.zeros(len(new), STRETCH)
    out["anchor"], out["windows"] = gram[at[new]], last - new + 1
    out["mark"] = mix((sums[last + length] - sums[new]) * backs[new] + out["windows"])
    out["doc"], out["start"] = docs[doc[new]], new - np.concatenate([[0], ends])[doc[new]]
    return out


def suffix_order(text: np.ndarray, string: np.ndarray) -> np.ndarray:
    """Suffixes of sorted strings in order, by prefix doubling; 0 ends a string, and ends rank as their strings."""
    rank = np.where(text == 0, string, text.astype("i8") + string[-1] + 1)
    step = 1
    while True:
        key = rank * (len(text) + 300 + int(string[-1])) + np.concatenate([rank[step:], np.zeros(min(step, len(rank)), "i8")])
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        if new[-1] == len(text) - 1:
            return order
        rank = np.empty(len(text), "i8")
        rank[order] = new
        step *= 2


def merged_blocks(shards: list[list[bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merges the transforms of shards of distinct sorted strings (without byte 0).

    Returns, for every suffix of at least ``length`` bytes in merged order: its
    shard, string and offset, and the number of its block. Suffixes in one
    block share their first ``length`` bytes.
    """
    before, longer, strings, offsets, shard, size = [], [], [], [], [], 0
    for number, some in enumerate(shards):
        text = np.frombuffer(b"\0".join(some) + b"\0", "u1")
        sizes = np.array([len(s) + 1 for s in some])
        string = np.repeat(np.arange(len(some)), sizes)
        order = suffix_order(text, string)
        offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        symbols = np.where(offset == 0, 0, np.roll(text, 1))[order].astype("u1")
        before.append(symbols)
        # Where the suffix that is one byte longer stands in its shard.
        place = np.empty(len(text), "i4")
        place[np.argsort(symbols, kind="stable")] = np.arange(size, size + len(text))
        longer.append(place)
        strings.append(string[order])
        offsets.append(offset[order])
        shard.append(np.full(len(text), number, "u1"))
        size += len(text)
    before, longer = np.concatenate(before), np.concatenate(longer)
    shard, strings, offsets = (np.concatenate(x) for x in (shard, strings, offsets))
    # The interleave: which suffix of which shard comes next. Each round makes all of them a byte longer, so only
    # those that stand ``length`` bytes or more into their string are followed.
    merged = np.flatnonzero(offsets >= length).astype("i4")
    block = np.zeros(len(merged), "i4")
    for _ in range(length):
        last = before[merged]
        # A stable sort by the byte before each suffix orders the suffixes that are one byte longer.
        order = np.argsort(last, kind="stable")
        merged, symbol, block = longer[merged[order]], last[order], block[order]
        border = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block[0] = 0
        np.cumsum(border, out=block[1:])
    return shard[merged], strings[merged], offsets[merged], block


def repeated_windows(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """(doc, start) of every window that stands earlier in another of these distinct texts."""
    # Byte 0 ends strings in the transforms. Texts that hold it are rare and compared by plain lookup.
    odd = [i for i, t in enumerate(texts) if b"\0" in t]
    if odd:
        first: dict[bytes, tuple[int, int]] = {}
        found = [(texts[i][k:k + length], (int(docs[i]), int(starts[i]) + k))
                 for i in range(len(texts)) for k in range(len(texts[i]) - length + 1)]
        for window, place in found:
            first[window] = min(place, first.get(window, place))
        return [place for window, place in found if place > first[window]]
    order = sorted(range(len(texts)), key=texts.__getitem__)
    shards = [s for s in (order[k::4] for k in range(4)) if s]
    source, string, offset, block = merged_blocks([[texts[i] for i in s] for s in shards], length)
    text = np.empty(len(source), "i8")
    for number, s in enumerate(shards):
        text[source == number] = np.array(s)[string[source == number]]
    doc, start = docs[text], starts[text] + offset
    order = np.lexsort((start, doc, block))
    doc, start, block = doc[order], start[order], block[order]
    head = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    first = np.repeat(head, np.diff(np.append(head, len(block))))
    again = (doc != doc[first]) | (start != start[first])
    return list(zip(doc[again].tolist(), start[again].tolist(), strict=True))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sorted (start, end) rows joined where they touch or overlap."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reach[:-1]]))
    return np.stack([spans[new, 0], reach[np.append(new[1:], len(spans)) - 1]], 1)


def row_key() -> Column:
    """Orders rows by doc_id, and rows that share one by a byte of their text's hash."""
    return F.shiftleft(F.col("doc_id"), 8) + F.pmod(F.xxhash64("text"), F.lit(256))


def crowded_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Key, start and size of every window of (key, start, anchor, piece) rows that stands earlier in another piece.

    Windows meet their first place in a join, so no task needs all places of a string or an anchor.
    """
    windows = pieces.select("key", "anchor", F.explode(F.transform(
        F.sequence(F.lit(0), F.octet_length("piece") - length), lambda i: F.struct(
            (F.col("start") + i).alias("start"),
            F.xxhash64(F.substring(F.col("piece"), i + 1, F.lit(length))).alias("mark")))).alias("x")).select(
        "key", "anchor", "x.*")
    place = F.struct("key", "start")
    firsts = windows.groupBy("anchor", "mark").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Written, so that the join has its own exchange, of which Spark can split large partitions.
    firsts = written(firsts.where("first < last").select("anchor", "mark", "first"), "crowded")
    return windows.join(firsts, ["anchor", "mark"]).where(place > F.col("first")).select(
        "key", "start", F.lit(length).cast("long").alias("size"))


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte spans of (key, text) rows that strings of ``length`` bytes with an earlier start cover: key, spans.

    ``spans`` holds starts and ends as 64-bit pairs, joined where they touch.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(spark.sparkContext.defaultParallelism * 8, total // 16_000_000)

    def file(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for part in in_slices(batch, characters=1_500_000):
                texts = [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
                rows = stretches(texts, part.column("key").to_numpy(), length)
                if not len(rows):
                    continue
                # Of equal stretches in this slice only the first is sent on.
                rows = rows[np.lexsort((rows["start"], rows["doc"], rows["mark"], rows["anchor"]))]
                again = np.concatenate([[False], (rows["mark"][1:] == rows["mark"][:-1])
                                        & (rows["anchor"][1:] == rows["anchor"][:-1])])
                head = np.flatnonzero(~again)[np.cumsum(~again) - 1]
                again &= (rows["doc"] != rows["doc"][head]) | (rows["start"] != rows["start"][head])
                gone, rows = rows[again], rows[~again]
                bucket = (rows["anchor"] >> np.uint64(30)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                used, at = np.unique(bucket[order], return_index=True)
                cuts, rows = [*at.tolist(), len(order)], rows[order]
                lost = np.array_split(gone, len(used))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used.astype("i8")), *(pa.array(
                        [b"".join(np.ascontiguousarray(x[c]).tobytes() for c in STRETCH.names) for x in xs], pa.binary())
                        for xs in ([rows[a:b] for a, b in zip(cuts, cuts[1:])], lost))], ["bucket", "rows", "gone"])

    def unpack(parts: pd.Series) -> np.ndarray:
        out = []
        for raw in parts:
            rows, at = np.empty(len(raw) // STRETCH.itemsize, STRETCH), 0
            for c in STRETCH.names:
                rows[c] = np.frombuffer(raw, STRETCH[c], len(rows), at)
                at += STRETCH[c].itemsize * len(rows)
            out.append(rows)
        return np.concatenate(out)

    def sort_out(part: pd.DataFrame) -> pd.DataFrame:
        rows, gone = unpack(part["rows"]), unpack(part["gone"])
        rows = rows[np.lexsort((rows["start"], rows["doc"], rows["mark"], rows["anchor"]))]
        other = np.concatenate([[True], rows["anchor"][1:] != rows["anchor"][:-1]])
        fresh = other | np.concatenate([[True], rows["mark"][1:] != rows["mark"][:-1]])
        head = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        again = (rows["doc"] != rows["doc"][head]) | (rows["start"] != rows["start"][head])
        gone = np.concatenate([gone, rows[again]])
        # Firsts of different stretches under one anchor still have to be compared.
        firsts = rows[fresh]
        group = np.cumsum(other)[fresh]
        open_ = firsts[np.bincount(group)[group] > 1]
        every = np.concatenate([gone, open_])
        return pd.DataFrame({"key": every["doc"], "start": every["start"].astype("i8"),
                             "size": every["windows"].astype("i8") + length - 1,
                             "anchor": np.ascontiguousarray(every["anchor"]).view("i8"),
                             "open": np.arange(len(every)) >= len(gone)})

    found = written(docs.mapInArrow(file, "bucket long, rows binary, gone binary").groupBy("bucket").applyInPandas(
        sort_out, "key long, start long, size long, anchor long, open boolean"), "stretches")

    open_ = found.where("open")
    size = open_.agg(F.sum("size")).first()[0] or 0
    # At most one row for every MERGE_BYTES of open text.
    crowded = open_.groupBy("anchor").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > MERGE_BYTES).select(
        "anchor", F.lit(True).alias("crowded"))
    asked = open_.join(F.broadcast(crowded), "anchor", "left").groupBy("key").agg(
        F.collect_list(F.struct("start", "size", "anchor", "crowded")).alias("asked"))
    merges = max(spark.sparkContext.defaultParallelism * 4, size // MERGE_BYTES)
    raw = F.col("text").cast("binary")
    # Cut inside the array: exploding first would copy the whole text for every piece.
    pieces = F.transform("asked", lambda x: F.struct(
        F.pmod(F.xxhash64(x["anchor"]), F.lit(merges)).alias("merge"), x["start"].alias("start"),
        x["anchor"].alias("anchor"), x["crowded"].alias("crowded"),
        F.substring(raw, (x["start"] + 1).cast("int"), x["size"].cast("int")).alias("piece")))
    texts = written(docs.join(asked, "key").select("key", F.explode(pieces).alias("x")).select("key", "x.*"), "pieces")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["key", "start"]).drop_duplicates("piece")
        again = repeated_windows(part["piece"].tolist(), part["key"].to_numpy(), part["start"].to_numpy(), length)
        if not again:
            return pd.DataFrame({"key": [], "start": [], "size": []}, dtype="i8")
        rows = np.unique(np.array(again), axis=0)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 1]) != 1)]))
        runs = np.diff(np.append(new, len(rows)))
        return pd.DataFrame({"key": rows[new, 0], "start": rows[new, 1], "size": runs + length - 1})

    shared = texts.where("crowded is null").select("merge", "key", "start", "piece").groupBy("merge").applyInPandas(
        compare, "key long, start long, size long")
    spans = found.where("not open").select("key", "start", "size").unionByName(shared).unionByName(
        crowded_windows(texts.where("crowded"), length))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def join(parts: Iterator) -> Iterator:
        for part in parts:
            out = [merge_spans(np.array([(s["start"], s["start"] + s["size"]) for s in spans], "i8")).tobytes()
                   for spans in part["spans"]]
            yield pd.DataFrame({"key": part["key"], "spans": out})

    return written(spans.mapInPandas(join, "key long, spans binary"), "spans")


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cuts every byte of (doc_id, text) that a string of ``length`` bytes with an earlier start covers.

    Earlier means in a smaller doc_id, or further left in the same document.
    Texts are judged as given, in UTF-8; strings never cross documents.
    Returns doc_id, n_bytes, n_removed, n_spans and kept, the bytes left. A
    NULL text counts as empty. Equal rows are one document given twice;
    rows that share a doc_id but not the text are ordered by a hash. Ids must
    be below 2^55. Other columns are ignored.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("key", row_key())
    spans = repeated_spans(plain.where("key is not null").select("key", "text"), length)

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for part in (p for batch in batches for p in in_slices(batch)):
            rows = []
            for key, text, spans in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()),
                                        part.column("spans").to_pylist(), strict=True):
                text, at, kept = text.as_py(), 0, []
                spans = np.frombuffer(spans or b"", "i8").reshape(-1, 2).tolist()
                for start, end in spans:
                    kept.append(text[at:start])
                    at = end
                kept.append(text[at:])
                rows.append((key, len(text), sum(b - a for a, b in spans), len(spans), b"".join(kept)))
            if rows:
                types = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return plain.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
