"""The zone network: zones are nodes, trips are weighted pickup -> dropoff
links.  Edges are aggregated from the silver trips map-side, so the graph
is at most (number of zones)^2 edges whatever the trip volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from layerloom.config import ensure_checkpoint_dir
from layerloom.operators.graph import bfs_hops, label_propagation, pagerank


def zone_edges(silver: DataFrame) -> DataFrame:
    """(src, dst, weight): trips per pickup -> dropoff pair, self-loops kept.
    Stored at once, so the trips are read a single time however often the
    graph is used."""
    ensure_checkpoint_dir(silver.sparkSession)
    return (silver.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight"))).checkpoint()


def zone_nodes(edges: DataFrame) -> DataFrame:
    """Every zone that an edge starts or ends at."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def zone_flow_rank(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    edges = zone_edges(silver)
    ranks = pagerank(edges, zone_nodes(edges), damping=damping)
    return ranks.select(F.col("node").alias("location_id"), "rank")


def zone_reachability(silver: DataFrame, source: int = 132) -> DataFrame:
    hops = bfs_hops(zone_edges(silver), source)
    return hops.select(F.col("node").cast("int").alias("location_id"), F.col("hops").cast("int"))


def zone_flow_communities(silver: DataFrame) -> DataFrame:
    """Zones grouped by label propagation over trip flow; ``community``
    names each group by one of its zone ids.  ``trips_out`` is each
    zone's pickups, for sizing communities."""
    edges = zone_edges(silver)
    labels = label_propagation(edges, zone_nodes(edges))
    out = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").cast("long").alias("trips_out"))
    return (labels.join(out, "node", "left")
            .select(F.col("node").alias("location_id"), F.col("community").cast("int"),
                    F.coalesce("trips_out", F.lit(0)).alias("trips_out")))
