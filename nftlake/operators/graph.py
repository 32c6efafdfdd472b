"""The wallet transfer graph: communities and influence.

Both are iterative. Each round is a DataFrame join plus aggregation, and
the lineage is cut every few rounds with a reliable ``checkpoint()`` into
the session's checkpoint folder, so a lost executor recomputes at most a
few rounds and plans stay small.

Communities use the alternating large-star / small-star rounds of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which
converge in a logarithmic number of rounds, instead of min-label
propagation whose round count grows with the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nftlake.functions.wei import ZERO_ADDRESS
from nftlake.sources.locations import checkpoint_root


def wallet_nodes(transfers: DataFrame) -> DataFrame:
    """Distinct non-NULL wallets other than the mint address."""
    ends = transfers.select(F.explode(F.array("from_address", "to_address")).alias("address"))
    return ends.where(F.col("address").isNotNull() & (F.col("address") != F.lit(ZERO_ADDRESS))).distinct()


def _usable(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(ZERO_ADDRESS))


def _undirected_edges(transfers: DataFrame) -> DataFrame:
    t = transfers.where(_usable("from_address") & _usable("to_address") & (F.col("from_address") != F.col("to_address")))
    e = t.select(F.least("from_address", "to_address").alias("a"), F.greatest("from_address", "to_address").alias("b"))
    return e.distinct()


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Each edge (a < b) points from the larger end b to the smaller a.
    m = edges.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    lower = edges.select(F.col("b").alias("u"), F.col("a").alias("v")).join(m, "u")
    linked = lower.select(F.col("v").alias("x"), "m").unionByName(
        m.select(F.col("u").alias("x"), "m"))
    return linked.select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def wallet_communities(transfers: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Each wallet's connected component: its least address and its size."""
    nodes = wallet_nodes(transfers)
    edges = _checkpoint(_undirected_edges(transfers))
    for _ in range(max_rounds):
        after = _checkpoint(_small_star(_large_star(edges)))
        # Both edge sets are distinct pairs: they differ iff some pair is on one side only.
        changed = after.withColumn("__new", F.lit(True)).join(
            edges.withColumn("__old", F.lit(True)), ["a", "b"], "full").where(
            F.col("__new").isNull() | F.col("__old").isNull()).limit(1).count()
        edges = after
        if changed == 0:
            break
    else:
        raise RuntimeError(f"communities are not settled after {max_rounds} rounds")
    # Converged: every edge links a node to its component's least address.
    labels = edges.select(F.col("b").alias("address"), F.col("a").alias("community"))
    j = nodes.join(labels, "address", "left").select(
        "address", F.coalesce("community", "address").alias("community"))
    sizes = j.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return j.join(sizes, "community").select("address", "community", "size")


def wallet_rank(transfers: DataFrame, damping: float = 0.85, rel_error: float = 1e-5, max_rounds: int = 400,
                check_every: int = 10) -> DataFrame:
    """Stationary random-walk rank over the seller-to-buyer graph weighted by transfer count.

    With uniform teleport and dangling wallets spreading their rank evenly,
    the rank vector is ``y / sum(y)`` where ``y = 1/N + damping * P^T y``
    and ``P`` holds the out-weight shares (rows of dangling wallets are
    zero). Iterating on ``y`` needs no global dangling total per round, so a
    round reads the previous vector once: one join and one aggregation.

    Every ``check_every`` rounds the vector is checkpointed and compared with
    the previous checkpoint: with ``q = damping**check_every`` the remaining
    L1 error is at most ``q / (1 - q)`` times that change. As every ``y`` is
    at least ``1/N``, stopping when the change is below
    ``rel_error * (1 - q) / (2 * q * N)`` keeps each normalised rank within
    ``rel_error`` relative of the fixed point.
    """
    nodes = _checkpoint(wallet_nodes(transfers))
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(None).cast("double").alias("rank"))
    q = damping ** check_every
    tol = rel_error * (1 - q) / (2 * q * n)
    t = transfers.where(_usable("from_address") & _usable("to_address") & (F.col("from_address") != F.col("to_address")))
    w = t.groupBy(F.col("from_address").alias("u"), F.col("to_address").alias("v")).agg(F.count(F.lit(1)).alias("w"))
    out = w.groupBy("u").agg(F.sum("w").alias("out_weight"))
    edges = _checkpoint(w.join(out, "u").select("u", "v", (F.col("w") / F.col("out_weight")).alias("p")))
    base = F.lit(1.0 / n)
    y = _checkpoint(nodes.select("address", base.alias("y")))
    previous = y
    for i in range(1, max_rounds + 1):
        flow = y.join(edges, y["address"] == edges["u"]).groupBy(F.col("v").alias("address")).agg(
            F.sum(F.col("y") * F.col("p")).alias("inflow"))
        y = nodes.join(flow, "address", "left").select(
            "address", (base + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("y"))
        if i % check_every == 0 or i == max_rounds:
            y = _checkpoint(y)
            change = y.alias("a").join(previous.alias("b"), "address").agg(
                F.sum(F.abs(F.col("a.y") - F.col("b.y")))).first()[0] or 0.0
            previous = y
            if change <= tol:
                break
    else:
        raise RuntimeError(f"ranks are not settled after {max_rounds} rounds")
    # The total is one row; joining it on a constant key broadcasts that row.
    total = y.agg(F.sum("y").alias("total")).withColumn("__k", F.lit(1))
    return y.withColumn("__k", F.lit(1)).join(F.broadcast(total), "__k").select(
        "address", (F.col("y") / F.col("total")).alias("rank"))
