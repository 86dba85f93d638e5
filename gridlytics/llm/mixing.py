"""Mixing sources for training by temperature.

Raising every source's share of the tokens to a power between 0 and 1 evens the sources out. The
power is found by bisection so that the entropy of the mixture lies between the natural one and that
of equal shares, unless a source would then be read more often than a limit allows. The largest source
is read once and the others more often, down to the smallest. A source is read in blocks of documents, in another random order in each pass: whole
passes first, then blocks until its budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlytics.llm.common import join_small, materialise

#: Blocks that a source is cut into; its budget is met to within half a block.
BLOCKS = 4096
#: Exponents tried in one pass over the sources, and passes.
TRIED, ROUNDS = 16, 5
WORD = r"[^\x20\x09-\x0D]+"


def _entropies(sources: DataFrame, exponents: list[float]) -> list[float]:
    """Entropy of the shares ``tokens ** exponent`` for each exponent, in one aggregation."""
    log = F.log("relative")
    sums = [x for e in exponents for x in (F.sum(F.exp(e * log)), F.sum(F.exp(e * log) * log))]
    row = sources.agg(*sums).first()
    return [math.log(z) - e * m / z for e, z, m in zip(exponents, row[::2], row[1::2])]


def exponent(sources: DataFrame, evenness: float, max_passes: float) -> float:
    """Largest exponent whose mixture is at least ``evenness`` of the way (0 to 1) from the natural
    entropy of ``sources`` (with ``relative`` sizes) to that of equal shares, or the one that reads the
    smallest source ``max_passes`` times if that is larger."""
    even, natural = _entropies(sources, [0.0, 1.0])
    target, low, high = natural + evenness * (even - natural), 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
        enough = sum(h >= target - 1e-12 for h in _entropies(sources, tried))
        low, high = tried[max(enough - 1, 0)], tried[min(enough, TRIED)]
    smallest = sources.agg(F.min("relative")).first()[0]
    return max(low, 1 + math.log(max_passes) / math.log(smallest)) if smallest < 1 else low


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS))


def passes(docs: DataFrame, evenness: float = 0.5, max_passes: float = 2.0) -> DataFrame:
    """When each block of each source is read: (source, block, weight, reads).

    ``weight`` is the source's share of the mixture. ``reads`` has the ``pass`` of each reading, and its
    ``start`` and ``width`` as shares of all that is read of the source.
    """
    blocks = materialise(docs.groupBy("source", _block().alias("block")).agg(
        F.sum(F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + 1).alias("tokens")))
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("size"))
    largest = sizes.agg(F.max("size")).first()[0]
    if largest is None:
        return blocks.select("source", "block", F.lit(1.0).alias("weight"), F.array(F.struct(
            F.lit(1).alias("pass"), F.lit(0.0).alias("start"), F.lit(1.0).alias("width"))).alias("reads"))
    sources = materialise(sizes.withColumn("relative", F.col("size") / largest))
    power = exponent(sources, evenness, max_passes)
    sources = sources.withColumn("times", F.pow("relative", F.lit(power - 1)))
    total = sources.agg(F.sum(F.col("size") * F.col("times")).alias("total"))
    sources = sources.join(F.broadcast(total)).select(
        F.col("source").alias("of"), "size", "times", (F.col("size") * F.col("times") / F.col("total")).alias("weight"))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy("source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    rest = (F.col("times") - F.floor("times")) * F.col("size")
    copies = F.floor("times") + (F.col("before") + F.col("tokens") / 2 <= rest).cast("int")
    reads = blocks.withColumn("before", before).join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "block", "weight", "tokens", F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("pass"))
    whole = Window.partitionBy("source")
    order = whole.orderBy("pass", F.xxhash64("source", "block", "pass"), "block").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("tokens").over(whole)
    start, width = F.coalesce(F.sum("tokens").over(order), F.lit(0)) / total, F.col("tokens") / total
    return reads.withColumns({"start": start, "width": width}).groupBy("source", "block", "weight").agg(
        F.collect_list(F.struct("pass", "start", "width")).alias("reads"))


def mix(docs: DataFrame, evenness: float = 0.5, max_passes: float = 2.0) -> DataFrame:
    """Repeat the rows of ``docs`` (doc_id, text, source, ...) so that its sources reach their weights.

    Every row is returned at least once. Added are ``pass`` (from 1), ``position`` (0 to 1, where the
    row stands if the sources are read evenly interleaved) and the source's ``weight``; they replace
    columns of the same name. A null source is one of its own, a null text has no words, and every
    document counts one token for its end.
    """
    plan = materialise(passes(docs, evenness, max_passes).select(
        F.col("source").alias("__source"), F.col("block").alias("__block"), F.col("weight").alias("__weight"), F.col("reads").alias("__reads")))
    same = F.col("source").eqNullSafe(F.col("__source")) & (F.col("__at") == F.col("__block"))
    rows = join_small(docs.withColumn("__at", _block()), plan, same).withColumn("__read", F.explode("__reads"))
    within = F.pmod(F.xxhash64("doc_id", "text", "__read.pass"), F.lit(2**32)) / 2.0**32
    added = {"pass": F.col("__read.pass"), "position": F.col("__read.start") + F.col("__read.width") * within, "weight": F.col("__weight")}
    return rows.select(*[c for c in docs.columns if c not in added], *[c.alias(name) for name, c in added.items()])
