"""Connected components of a link table, by Spark joins that shrink every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clinicspark.session import work_dir


def _stored(links: DataFrame) -> DataFrame:
    path = work_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (columns a, b).

    Each pass first hangs the larger neighbours of every node on its smallest neighbour, then does so for the smaller
    ones. Links never grow in number, and the passes end when nothing changes. Between passes the links are written
    to the shared folder, so a lost executor costs one pass at most. Nodes without links aren't returned.
    """
    links = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = _stored(small.union(least.select("a", "m")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
