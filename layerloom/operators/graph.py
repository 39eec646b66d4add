"""Iterative graph algorithms over edge DataFrames.

Each step is a join of the current node state with the edge list followed
by an aggregation, so the work is spread over the cluster.  Lineage is cut
with ``DataFrame.checkpoint`` (reliable, in ``spark.checkpoint.dir``) every
couple of steps (short plans analyse fastest), which is also where
convergence is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from layerloom.config import ensure_checkpoint_dir


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tol: float = 1e-12, max_steps: int = 1000, check_every: int = 2) -> DataFrame:
    """Weighted PageRank.

    ``edges(src, dst, weight)``; ``nodes(node)`` lists every node.  Each
    step a node passes ``damping`` of its rank to its out-neighbours in
    proportion to weight; nodes without out-edges spread theirs evenly;
    every node also gets ``(1 - damping) / N``.  Iterates until the L1
    change of a step falls below ``tol`` of all rank, and raises
    ``RuntimeError`` if ``max_steps`` do not get there.  Returns
    ``(node, rank)``.

    Rank that nodes without out-edges spread evenly only scales the result,
    so the steps leave it out and the ranks are scaled to 1 at the end: no
    step needs a total over all nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    edges = edges.filter(F.col("weight") > 0)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = (edges.join(out_w, "src")
             .select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("_out")).alias("_p"))).checkpoint()
    base = nodes.select("node", F.lit((1.0 - damping) / n).alias("rank"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))

    def step(r: DataFrame) -> DataFrame:
        sent = (r.join(share, r["node"] == share["src"])
                .select(F.col("dst").alias("node"), (F.col("rank") * F.col("_p")).alias("rank")))
        return sent.unionByName(base).groupBy("node").agg(F.sum("rank").alias("rank"))

    for _ in range(0, max_steps, check_every):
        for _ in range(check_every):
            before, ranks = ranks, step(ranks)
        ranks = ranks.join(before.withColumnRenamed("rank", "_before"), "node").checkpoint()
        total, change = ranks.agg(F.sum("rank"), F.sum(F.abs(F.col("rank") - F.col("_before")))).first()
        ranks = ranks.drop("_before")
        if change < tol * total:
            return ranks.withColumn("rank", F.col("rank") / F.lit(total))
    raise RuntimeError(f"PageRank still changes by {change / total:.3g} after {max_steps} steps")


def bfs_hops(edges: DataFrame, source, max_hops: int | None = None) -> DataFrame:
    """Least number of links from ``source`` to each reachable node
    (``edges(src, dst)``); the source itself at 0.  Returns (node, hops)."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select("src", "dst").distinct().checkpoint()
    visited = spark.createDataFrame([(source, 0)], "node " + _type_of(links, "src") + ", hops int")
    frontier = visited
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        nxt = (frontier.join(links, frontier["node"] == links["src"])
               .select(F.col("dst").alias("node")).distinct()
               .join(visited, "node", "left_anti")
               .withColumn("hops", F.lit(hop))).checkpoint()
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt
    return visited


def _type_of(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def label_propagation(edges: DataFrame, nodes: DataFrame, max_steps: int = 500) -> DataFrame:
    """Communities by weighted label propagation on the undirected graph.

    Every node starts with its own id as label.  A node wants the label with
    the largest total edge weight among its neighbours (ties go to the
    smallest label) if that weight exceeds the weight behind its own.  At
    each step a changing half of the nodes, chosen by hash, take what they
    want: neighbours that would swap labels for ever then move at different
    steps, and such a move always adds weight inside communities.  Ends when
    no node wants another label; raises ``RuntimeError`` if ``max_steps`` do
    not get there.  Returns (node, community).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    und = (edges.select("src", "dst", "weight")
           .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
           .filter(F.col("src") != F.col("dst"))
           .groupBy("src", "dst").agg(F.sum("weight").alias("weight"))).checkpoint()
    labels = nodes.select("node", F.col("node").alias("community")).distinct().checkpoint()
    for step in range(max_steps):
        votes = (und.join(labels, und["dst"] == labels["node"])
                 .groupBy(F.col("src").alias("node"), F.col("community").alias("_label"))
                 .agg(F.sum("weight").alias("_w")))
        own = F.max(F.when(F.col("_label") == F.col("community"), F.col("_w")).otherwise(0.0))
        choice = (labels.join(votes, "node", "left").groupBy("node", "community")
                  .agg(F.min(F.struct((-F.col("_w")).alias("w"), F.col("_label").alias("label"))).alias("_best"),
                       own.alias("_own")))
        # The margin keeps rounding in the sums from looking like a gain.
        wants = F.coalesce(-F.col("_best.w") > F.col("_own") * (1 + 1e-9), F.lit(False))
        turn = F.xxhash64("node", F.lit(step)) % 2 == 0
        moved = choice.select("node", F.when(wants & turn, F.col("_best.label")).otherwise(
            F.col("community")).alias("community"), wants.alias("_wants")).checkpoint()
        labels = moved.drop("_wants")
        if moved.filter("_wants").isEmpty():
            return labels
    raise RuntimeError(f"communities still change after {max_steps} steps")
