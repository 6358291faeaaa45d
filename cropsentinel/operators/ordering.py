"""Ordered positions, top-k and seeded sampling without a single-task window.

``Window.orderBy`` with no partition funnels every row into one task.  The
helpers here range-partition the rows on the ordering instead, number rows
inside each range partition and add the counts of earlier partitions, so a
large ordered set (or one huge group) is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_within(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence,
    name: str = "position",
    kind: str = "bigint",
) -> DataFrame:
    """Add ``name``: the 1-based row number within ``partition_cols`` by ``order_cols``.

    ``order_cols`` must make the order total (include a unique tie-breaker),
    so that positions are unique and deterministic.  ``kind`` is the type of
    the position; ``int`` suits only reports that are short by nature.
    """
    parts = list(partition_cols)
    orders = [_col(c) for c in order_cols]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *[_col(c) for c in parts], *orders)
        .sortWithinPartitions(*[_col(c) for c in parts], *orders)
        .withColumn("_part", F.spark_partition_id())
    )
    # Range bounds come from sampling; fix the assignment once so the counts
    # and the numbered rows below agree.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy(*parts, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*parts).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *parts, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy("_part", *parts).orderBy(*orders))
    numbered = ranged.withColumn("_local", local)
    cond = [numbered["_part"] == offsets["_part"]] + [
        numbered[c].eqNullSafe(offsets[c]) for c in parts
    ]
    out = numbered.join(offsets, cond, "inner").select(
        numbered["*"], (offsets["_offset"] + numbered["_local"]).cast(kind).alias(name)
    )
    return out.drop("_part", "_local")


def top_k(df: DataFrame, k: int, order_cols: Sequence, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order_cols`` (a total order), numbered 1..k.

    Planned as a distributed top-k: each task keeps its own k best rows and
    only those are merged, so at most k rows per task reach the final step.
    """
    orders = [_col(c) for c in order_cols]
    best = df.orderBy(*orders).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*orders)).cast("int"))


def seeded_hash(seed: int, *cols) -> Column:
    """A hex digest of the seed and the key columns, independent of partitioning."""
    parts = [F.lit(str(seed))] + [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts))
