"""Near-duplicate documents: a join on the Jaccard similarity of their word shingles.

The join is a product of the document-by-shingle incidence matrix with its
transpose, done in blocks that cannot link with each other.

Blocks come from the rarest shingles. All shingles are put in one order, by
the number of sets that hold them. Sets similar enough to link then share one
of the first few of each, their number following from the set's size. Most
documents begin with more shingles of their own than that and drop out. The
others are hung together where they begin with the same shingle, and the
connected groups are the blocks.

Inside a block, shared shingles become a 0/1 matrix whose product with its
transpose is accumulated over column blocks. Pairs whose overlap is too
small for their sizes are discarded. Large blocks are split into tiles that
meet pairwise. Equal sets are compared once; tasks return one link per
document, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.llm.components import component_ids, merge_labels
from nftlake.llm.encoding import in_slices
from nftlake.llm.storage import written
from nftlake.llm.words import mix, shingle_sets

# Documents compared in one tile, and columns of the matrix multiplied at once.
TILE = 2_000
COLUMNS = 4_096
# A shingle in more than this share of all documents is frequent; its documents are not gathered in one task.
FREQUENT = 1 / 500


def _sets(batches: Iterator, words: int) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        for part in in_slices(batch):
            yield part, shingle_sets(part.column("text").cast(pa.binary()).to_pylist(), words)


def _packed(group: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pd.DataFrame:
    """The columns as bytes, one row for each number in ``group``."""
    order = np.argsort(group, kind="stable")
    used, at = np.unique(group[order], return_index=True)
    cuts = list(zip(at.tolist(), [*at[1:].tolist(), len(order)]))
    columns = [c[order] for c in columns]
    return pd.DataFrame({names[0]: used.astype("i8"), **{
        name: [c[a:b].tobytes() for a, b in cuts] for name, c in zip(names[1:], columns, strict=True)}})


def _held(part: pd.DataFrame, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(part[column]), kind)


def _marks(sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
    """Two numbers that tell different sets apart."""
    return tuple([int(f(s).sum(dtype="u8").view("i8")) for s in sets] for f in (lambda s: s, mix))


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared shingles of every left and right set: an incidence matrix product over blocks of columns."""
    column, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(column, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    number = np.cumsum(seen > 1) - 1
    column, row = number[column[shared]], row[shared]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out = np.zeros((len(left), len(right)), "f4")
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), "f4")
        held[row[a:b], column[a:b] - start] = 1
        out += held[left] @ held[right].T
    return out


def near_duplicate_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns per row doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links. NULL and wordless texts have no shingles and link
    with nothing; texts with fewer than ``words`` words have one shingle, all
    of them. Rows that share a doc_id belong to one group. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for part, sets in _sets(batches, words):
            shingle, count = np.unique(np.concatenate(sets), return_counts=True)
            often = count >= max(8, len(sets) * FREQUENT)
            common = [shingle[often].tobytes(), count[often].astype("u8").tobytes()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets]), *(pa.array(m) for m in _marks(sets)),
                 *(pa.array([c] + [None] * (len(sets) - 1), pa.binary()) for c in common)],
                ["doc_id", "n_shingles", "mark1", "mark2", "common", "counts"])

    known = written(plain.mapInArrow(
        describe, "doc_id long, n_shingles long, mark1 long, mark2 long, common binary, counts binary"), "sets")
    equal = ["n_shingles", "mark1", "mark2"]
    firsts = known.where("n_shingles > 0 and doc_id is not null").groupBy(*equal).agg(F.min("doc_id").alias("first"))
    firsts = written(firsts, "sets")
    documents, total = (v or 0 for v in known.agg(F.count(F.lit(1)), F.sum("n_shingles")).first())
    buckets = max(spark.sparkContext.defaultParallelism * 8, total // 1_000_000)

    def tally(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            shingle, count = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "i8") for c in ("common", "counts"))
            yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(count)], ["shingle", "n"])

    # Sums leave out slices where a shingle is rare. Any fixed numbers give a valid order, and these come close.
    frequent = known.where("common is not null").select("common", "counts").mapInArrow(
        tally, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(
        F.col("n") >= max(8, documents * FREQUENT)).collect()
    hot = np.array([r.shingle for r in frequent], "i8").view("u8")
    hot_order = np.argsort(hot)
    hot, hot_count = hot[hot_order], np.array([r.n for r in frequent], "u8")[hot_order] + np.uint64(documents)

    def spread(batches: Iterator) -> Iterator:
        """Every slice's different sets as (shingle, set, size), by shingle; frequent shingles with their count."""
        import pyarrow as pa

        names = ["bucket", "shingles", "sets", "sizes", "holders"]
        for part, sets in _sets(batches, words):
            sets = [s for s, k in zip(sets, part.column("doc_id").to_pylist()) if k is not None and len(s)]
            marks, at = np.unique(np.array(_marks(sets)[0], "i8"), return_index=True)
            if not len(marks):
                continue
            n = np.array([len(sets[i]) for i in at], "u4")
            shingle, mark, size = np.concatenate([sets[i] for i in at]), np.repeat(marks, n), np.repeat(n, n)
            place = np.minimum(np.searchsorted(hot, shingle), max(len(hot) - 1, 0))
            often = hot[place] == shingle if len(hot) else np.zeros(len(shingle), bool)
            bucket = (shingle >> np.uint64(40)) % np.uint64(buckets)
            rare = _packed(bucket[~often], [shingle[~often], mark[~often], size[~often]], names[:4]).assign(holders=b"")
            rest = _packed(mark[often].view("u8") % np.uint64(buckets),
                           [shingle[often], mark[often], size[often], hot_count[place[often]] if len(hot) else mark[often]],
                           names)
            for rows in (rare, rest):
                yield pa.RecordBatch.from_pandas(rows, pa.schema(
                    [(names[0], pa.int64()), *((c, pa.binary()) for c in names[1:])]), preserve_index=False)

    packed = "shingles binary, sets binary, sizes binary, holders binary"

    def count_holders(part: pd.DataFrame) -> pd.DataFrame:
        """Shingles that several sets hold, with the number of those, dealt by set."""
        counted = part["holders"].str.len() > 0
        shingle, mark, size = (_held(part[~counted], c, t) for c, t in (("shingles", "u8"), ("sets", "i8"), ("sizes", "u4")))
        order = np.lexsort((mark, shingle))
        shingle, mark, size = shingle[order], mark[order], size[order]
        new = np.ones(len(shingle), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (mark[1:] != mark[:-1])
        shingle, mark, size = shingle[new], mark[new], size[new]
        _, at, holders = np.unique(shingle, return_inverse=True, return_counts=True)
        holders = holders[at].astype("u8") if len(at) else np.zeros(0, "u8")
        several = holders > 1
        rest = part[counted]
        shingle, mark, size, holders = (np.concatenate([a[several], _held(rest, c, t)]) for a, c, t in (
            (shingle, "shingles", "u8"), (mark, "sets", "i8"), (size, "sizes", "u4"), (holders, "holders", "u8")))
        return _packed(mark.view("u8") % np.uint64(buckets), [shingle, mark, size, holders],
                       ["bucket", "shingles", "sets", "sizes", "holders"])

    def first_shingles(part: pd.DataFrame) -> pd.DataFrame:
        """Sets that begin with a shared shingle, as their shared shingles in order; and how many can lead to a link."""
        shingle, mark, size, holders = (_held(part, c, t) for c, t in (
            ("shingles", "u8"), ("sets", "i8"), ("sizes", "u4"), ("holders", "u8")))
        order = np.lexsort((shingle, holders, mark))
        shingle, mark, size = shingle[order], mark[order], size[order].astype("i8")
        new = np.ones(len(shingle), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (mark[1:] != mark[:-1])
        shingle, mark, size = shingle[new], mark[new], size[new]
        marks, at, shared = np.unique(mark, return_index=True, return_counts=True)
        n = size[at]
        # Of n shingles at least percent % are shared, so one of the first n - that + 1 is; n - shared are its own.
        leads = n + percent * n // -100 + 1 - (n - shared)
        some = np.flatnonzero(leads > 0)
        return pd.DataFrame({
            "mark1": marks[some], "n_shingles": n[some], "leads": leads[some],
            "shingles": [shingle[at[i]:at[i] + shared[i]].tobytes() for i in some]})

    near = plain.mapInArrow(spread, "bucket long, " + packed).groupBy("bucket").applyInPandas(
        count_holders, "bucket long, " + packed).groupBy("bucket").applyInPandas(
        first_shingles, "mark1 long, n_shingles long, leads long, shingles binary")
    near = written(near.join(firsts.drop("mark2"), ["mark1", "n_shingles"]), "sets")

    def lead(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            leads = batch.column("leads").to_numpy()
            shingles = [np.frombuffer(s, "i8", k) for s, k in zip(batch.column("shingles").to_pylist(), leads.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("first").to_numpy(), leads)),
                                              pa.array(np.concatenate(shingles))], ["a", "b"])

    # Sets that begin with the same shingle are hung onto the least of them.
    leads = written(near.select("first", "leads", "shingles").mapInArrow(lead, "a long, b long"), "leads")
    least = leads.groupBy("b").agg(F.min("a").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = component_ids(leads.join(least, "b").select("a", F.col("least").alias("b")))
    # Only documents whose block holds another go on.
    inside = near.join(blocks, F.col("first") == F.col("node")).select(
        "first", "n_shingles", "shingles", F.col("component").alias("block"))
    sizes = near.select("first").join(blocks, F.col("first") == F.col("node")).groupBy(
        F.col("component").alias("block")).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    spelt = written(inside.join(sizes, "block"), "blocks")
    few = spelt.count()
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    spelt = spelt.withColumn("own", F.pmod(F.xxhash64("first"), tiles).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    # Small blocks share a task; each tile of a large one has its own.
    shared = max(spark.sparkContext.defaultParallelism * 4, few // TILE)
    spelt = spelt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).withColumn(
        "task", F.when(F.col("size") > TILE, F.col("block")).otherwise(-1 - F.pmod(F.xxhash64("block"), F.lit(shared))))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, block in part.groupby("block"):
            ids, sets = block["first"].to_numpy(), [np.frombuffer(s, "u8") for s in block["shingles"]]
            n = block["n_shingles"].to_numpy()
            low, high = block["low"].iloc[0], block["high"].iloc[0]
            left = np.flatnonzero(block["own"] == low)
            right = left if low == high else np.flatnonzero(block["own"] == high)
            both = overlaps(sets, left, right).astype("i8")
            a, b = np.nonzero(100 * both >= percent * (n[left][:, None] + n[right][None] - both))
            label = merge_labels(np.arange(len(ids)), left[a], right[b])
            moved = label != np.arange(len(ids))
            out.append(pd.DataFrame({"a": ids[label[moved]], "b": ids[moved]}))
        return pd.concat(out)

    links = spelt.groupBy("task", "low", "high").applyInPandas(compare, "a long, b long")
    found = component_ids(links)
    groups = firsts.join(found, F.col("first") == F.col("node"), "left").select(
        *equal, F.coalesce("component", "first").alias("component_id"))
    return known.join(groups, equal, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
