"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by a hash of ``key``: reruns agree.

    The hash first thins the rows to about the number wanted, so that no task
    has to hand over more than its part of the sample.
    """
    share = min(1.0, 1.1 * rows / max(df.count(), 1))
    turn = F.xxhash64(F.lit("sample"), key)
    thinned = df if share == 1 else df.filter(F.pmod(turn, F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    return thinned.orderBy(turn, key).limit(rows)
