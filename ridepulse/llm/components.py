"""Connected components of links between integer ids, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import new_output_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the session's shared folder and read back, so that a lost executor costs no recomputation."""
    folder = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) of long ids, each id with a smaller one in its component: (id, root), root the least.

    Every round points each id's larger, then smaller neighbours at the least id around it, which
    leaves one star per component after about log(size) rounds; a hub's links stay separate rows.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(near, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(near).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum("b"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now
