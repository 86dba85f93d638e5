"""Small helpers shared by the operators: cutting lineage and joining sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.session import shared_dir

#: A side with at most this many short rows is sent to every executor; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where a lost executor
    can't take it away."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(left: DataFrame, right: DataFrame, on, how: str = "inner", items: str | None = None) -> DataFrame:
    """Join a wide table with a materialised narrow one, leaving the wide one in place if the narrow
    one is known to fit; both are shuffled otherwise, with the same result. ``items`` names an array
    column whose elements count as rows."""
    size = right.agg(F.sum(F.size(items) + 1)).first()[0] or 0 if items else right.count()
    return left.join(F.broadcast(right) if size <= BROADCAST_ROWS else right, on, how)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): each node but the smallest of its component, with that as ``root``.

    Every round ties the neighbours of each node to the smallest one known, so long chains halve and
    the graph ends as one star per component. Nodes with many neighbours are reduced to a minimum
    before the shuffle.
    """
    def star(rows: DataFrame) -> DataFrame:
        """Tie each neighbour ``b`` of ``a``, and ``a`` itself, to the smallest of them."""
        least = rows.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return rows.join(least, "a")

    def tidy(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    stars, before = materialise(tidy(edges)), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tidy(star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = star(large)
        stars = materialise(tidy(small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b")))))
