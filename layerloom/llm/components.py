"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerloom.config import new_run_folder


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back, which cuts the plan behind them.

    Spark removes the shuffle files of the write as soon as it ends, so a job
    of many steps needs the disk of its largest step, not of all together.
    """
    spark = frame.sparkSession
    path = new_run_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in the links ``a``, ``b``.

    Each round hangs every node's links on the smallest node it knows, which
    doubles the distance that the smallest id has spread.  Ends when every
    link leads straight to the smallest id of its component.
    """
    both = lambda d: d.select("a", "b").union(d.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        least = both(links).groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        # every neighbour, and the node itself, links to the smallest neighbour
        hung = (both(links).join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(least.select("a", F.col("low").alias("b"))).where("a > b").distinct())
        hung = stored(hung, "links")
        settled = hung.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").isEmpty()
        if settled and hung.join(hung.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            roots = hung.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return hung.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        links = hung
