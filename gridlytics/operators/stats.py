"""Distributed exact order statistics.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which does not
scale for a global quantile. Here the rows are range-partitioned and sorted, each partition's row
count gives its offset, and every row gets its global position without any single task holding
more than one partition. The sorted copy is checkpointed to the shared checkpoint folder so both
passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.session import shared_dir


def with_global_index(df: DataFrame, order: list[str], index: str = "_index") -> DataFrame:
    """Add a consecutive 0-based position in the total order ``order`` (ties: arbitrary but fixed)."""
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    return local.join(F.broadcast(offsets), "_pid").withColumn(index, F.col("_off") + F.col("_local") - 1).drop(
        "_pid", "_off", "_local"
    )


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> DataFrame:
    """One row with ``q0, q1, ...``: exact quantiles with linear interpolation between ranks
    (the same definition as Spark's ``percentile`` and DuckDB's ``quantile_cont``)."""
    values = df.select(F.col(column).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    indexed = with_global_index(values, ["_v"])
    n = indexed.agg(F.count(F.lit(1)).alias("_n"))
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        wanted.append(F.struct(F.lit(i).alias("_q"), F.floor(pos).alias("_lo"), F.ceil(pos).alias("_hi"), (pos - F.floor(pos)).alias("_frac")))
    asks = n.select(F.inline(F.array(*wanted)))
    lo = indexed.select(F.col("_index").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = indexed.select(F.col("_index").alias("_hi"), F.col("_v").alias("_vhi"))
    got = asks.join(lo, "_lo").join(hi, "_hi").select(
        "_q", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_value")
    )
    return got.agg(*[F.max(F.when(F.col("_q") == i, F.col("_value"))).alias(f"q{i}") for i in range(len(probs))])


def dense_ids(df: DataFrame, column: str, out: str) -> DataFrame:
    """Map each distinct value of ``column`` to a consecutive int id (0-based), distributed."""
    distinct = df.select(column).distinct()
    return with_global_index(distinct, [column], out).withColumn(out, F.col(out).cast("int"))


def clip(col: Column, lo: Column, hi: Column) -> Column:
    return F.least(F.greatest(col, lo), hi)


def _join_parts(rows: DataFrame, parts: DataFrame, key: str) -> DataFrame:
    """Join what is known of each partition's share of a key to its rows, those of a NULL key included."""
    parts = parts.withColumnsRenamed({"_pid": "_part_pid", key: "_part_key"})
    same = (F.col("_pid") == F.col("_part_pid")) & F.col(key).eqNullSafe(F.col("_part_key"))
    return rows.join(parts, same).drop("_part_pid", "_part_key")


def grouped_position(df: DataFrame, key: str, order: list, out: str = "position") -> DataFrame:
    """1-based position of each row within its ``key`` group in the order ``order`` (Columns or
    names, directions allowed), computed without putting a whole group in one task.

    Rows are range-partitioned on (key, order), so a very large group spans many partitions. Each
    partition counts its rows per key; a key's offset in a partition is the count of that key in
    the partitions before it; the local row number only ever sorts one partition's share of a key.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(key)] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*keys[1:])))
    return _join_parts(local, offsets, key).withColumn(out, (F.col("_off") + F.col("_local")).cast("int")).drop(
        "_pid", "_off", "_local")


def grouped_running_max(df: DataFrame, key: str, order: list, value, out: str) -> DataFrame:
    """Maximum of ``value`` over the strictly earlier rows of each ``key`` group in ``order``
    (NULL for a group's first row), with the same range-partitioned plan as
    :func:`grouped_position`, so a very large group is spread over many tasks."""
    shared_dir(df.sparkSession)
    keys = [F.col(key)] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.withColumn("_val", value if not isinstance(value, str) else F.col(value))
              .repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    parts = ranged.groupBy("_pid", key).agg(F.max("_val").alias("_part"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_pid", key, F.max("_part").over(before).alias("_carry"))
    local = Window.partitionBy("_pid", key).orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    x = _join_parts(ranged.withColumn("_local", F.max("_val").over(local)), carried, key)
    return x.withColumn(out, F.greatest("_carry", "_local")).drop("_pid", "_val", "_carry", "_local")


def rank_rows(df: DataFrame, order: list, out: str = "rank") -> DataFrame:
    """1-based position in a total order over the whole frame (``order`` must break all ties),
    computed with :func:`with_global_index` instead of an unpartitioned window."""
    return with_global_index(df, order, "_rank_index").withColumn(out, (F.col("_rank_index") + 1).cast("int")).drop(
        "_rank_index")
