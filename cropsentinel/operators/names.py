"""The closest known name for a misspelt one, without comparing every pair of names.

Two texts within ``d`` edits of each other share a text that each becomes by
deleting at most ``d`` characters.  Names are therefore joined on these shorter
variants, and only names that share one are measured.  Names that need few edits
are settled first, so only the others are looked up by their many shorter variants.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsentinel.session import materialize


def _shorter(v: Column) -> Column:
    """The texts that ``v`` becomes without one of its characters."""
    return F.transform(
        F.sequence(F.lit(1), F.length(v)), lambda i: F.concat(v.substr(F.lit(1), i - 1), v.substr(i + 1, F.length(v)))
    )


def _variants(df: DataFrame, text: str, edits: int) -> DataFrame:
    """Add ``_variant``: the lower-cased text without any 0 to ``edits`` of its characters."""
    levels = [F.array(F.lower(text))]
    for _ in range(edits):
        levels.append(F.array_distinct(F.flatten(F.transform(F.filter(levels[-1], lambda v: v != ""), _shorter))))
    return df.withColumn("_variant", F.explode(F.array_distinct(F.concat(*levels))))


def closest_names(names: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each (kind, name) the (kind, known) name within ``max_distance`` edits, if there is one.

    Case doesn't count; of equally close names the first in code-point order is
    suggested.  Output: kind, name, suggestion, distance.
    """
    known = materialize(known.select("kind", "known").distinct())
    longest = known.groupBy("kind").agg(F.max(F.length(F.lower("known"))).alias("_longest"))
    left = materialize(names.select("kind", "name").distinct().join(longest, "kind"))
    found = []
    for edits in range(max_distance + 1):
        # Names too long for any known one have no partner, and would have many variants.
        near = left.filter(F.length(F.lower("name")) <= F.col("_longest") + edits)
        pairs = _variants(near, "name", edits).join(_variants(known, "known", edits), ["kind", "_variant"])
        # Pairs are measured where they meet: many share a variant, few are close.
        close = pairs.withColumn("distance", F.levenshtein(F.lower("name"), F.lower("known"))).filter(F.col("distance") <= edits)
        found.append(materialize(close.groupBy("kind", "name").agg(F.min(F.struct("distance", "known")).alias("_best"))))
        left = left.join(found[-1], ["kind", "name"], "left_anti")
    best = reduce(DataFrame.unionByName, found)
    return best.select("kind", "name", F.col("_best.known").alias("suggestion"), F.col("_best.distance").alias("distance"))
