"""How far the values of each year depart from those of all earlier years together.

Equal values of a year are counted first, so a frequent one is a single row.  The counts
are then spread in value order over the tasks; each task starts from what lies
before its part, and only one figure a year and column leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsentinel.session import materialize, ship_package

#: Values that one task compares, about.
PART_VALUES = 2_000_000


def part_drift(counts: np.ndarray, before: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greatest distance of shares, and number of values outside the earlier range, per year.

    ``counts`` has a row for each value in order and a column for each year;
    ``before`` counts the values below the first row and ``totals`` all.
    """
    earlier = lambda n: np.cumsum(n, axis=-1) - n
    upto = before + np.cumsum(counts, axis=0)
    all_earlier = earlier(totals)
    old = earlier(upto)
    with np.errstate(divide="ignore", invalid="ignore"):
        distance = np.abs(upto / totals - old / all_earlier).max(axis=0)
    outside = (old == 0) | (old - earlier(counts) == all_earlier)
    return distance, (counts * outside).sum(axis=0)


def value_counts(batches: Iterator[pa.RecordBatch], years: Sequence[int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks (part, column, counts) of ordered rows (at, value, year, n, part): a row of counts for each value, by year.

    A value's years stay together, even if a batch ends between them.
    """
    held = np.zeros((5, 0))
    for batch in chain(batches, [None]):
        if batch is not None:
            now = [batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("at", "value", "year", "n", "part")]
            held = np.concatenate([held, now], axis=1)
        if not held.size:
            continue
        at, value = held[:2]
        same = (value[1:] == value[:-1]) | (np.isnan(value[1:]) & np.isnan(value[:-1]))
        starts = np.concatenate([[True], ~same | (at[1:] != at[:-1])])
        # The last value may go on in the next batch.
        ready = at.size if batch is None else np.flatnonzero(starts)[-1]
        for column in np.unique(at[:ready]):
            own = np.flatnonzero(at[:ready] == column)
            row = np.cumsum(starts[own]) - 1
            counts = np.zeros((row[-1] + 1, len(years)), np.int64)
            counts[row, np.searchsorted(years, held[2, own])] = held[3, own]
            yield int(held[4, own[0]]), int(column), counts
        held = held[:, ready:]


def yearly_drift(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column and year but the first: Kolmogorov-Smirnov distance and share outside the earlier range.

    Nulls don't count; rows without a year are left out.  Both figures are null
    if a side has no value.  An empty table gives no rows.
    """
    spark = table.sparkSession
    ship_package(spark)
    # The calendar bounds the number of years.
    per_year = {r.year: r["count"] for r in table.groupBy("year").count().collect() if r.year is not None}
    years = sorted(per_year)
    pairs = ", ".join(f"{i}, CAST(`{c}` AS DOUBLE)" for i, c in enumerate(columns))
    values = table.selectExpr("year", f"stack({len(columns)}, {pairs}) AS (at, value)")
    counted = values.filter("year is not null and value is not null").groupBy("at", "value", "year").agg(F.count(F.lit(1)).alias("n"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(per_year.values()) * len(columns) // PART_VALUES)
    ranged = counted.repartitionByRange(parts, "at", "value").sortWithinPartitions("at", "value")
    ranged = materialize(ranged.withColumn("part", F.spark_partition_id()))

    # A row for each task and the columns and years it holds, whatever the number of values.
    slot = {year: i for i, year in enumerate(years)}
    sums: dict[tuple[int, int], np.ndarray] = {}
    for part, at, year, n in ranged.groupBy("part", "at", "year").agg(F.sum("n")).collect():
        sums.setdefault((part, at), np.zeros(len(years), np.int64))[slot[year]] = n
    before, totals = {}, np.zeros((len(columns), len(years)), np.int64)
    for part, at in sorted(sums):
        before[part, at] = totals[at].copy()
        totals[at] += sums[part, at]
    known = spark.sparkContext.broadcast((before, totals))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, totals = known.value
        for part, at, counts in value_counts(batches, years):
            distance, outside = part_drift(counts, before[part, at], totals[at])
            before[part, at] = before[part, at] + counts.sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([columns[at]] * len(years)), pa.array(years, pa.int32()), pa.array(distance), pa.array(outside)],
                ["feature", "year", "distance", "outside"],
            )

    found = ranged.mapInArrow(compare, "feature string, year int, distance double, outside long")
    found = found.groupBy("feature", "year").agg(F.max("distance").alias("distance"), F.sum("outside").alias("outside"))
    sizes = [
        (years[i], c, int(totals[at][i]), int(totals[at][:i].sum())) for at, c in enumerate(columns) for i in range(1, len(years))
    ]
    sizes = spark.createDataFrame(sizes, "year int, feature string, rows bigint, earlier_rows bigint")
    both = (F.col("rows") > 0) & (F.col("earlier_rows") > 0)
    return sizes.join(found, ["year", "feature"], "left").select(
        "year", "feature", "rows", "earlier_rows", F.when(both, F.col("distance")).alias("distance"),
        F.when(both, F.col("outside") / F.col("rows")).alias("outside_share"),
    )
