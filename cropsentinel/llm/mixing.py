"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks.

The mix has a fixed number of words, a multiple of the corpus size.  Sources
share it by weight, but no source is taken more than ``max_repeats`` times:
what exceeds that is shared again among the others.  The targets are then
handed out as blocks of equal size, each block going to the source with the
highest quotient ``target / (2 * blocks + 1)``.  Each source's documents are
spread over shards of many blocks; a shard's quota of blocks is rounded by the divisor
form of the same rule.  Inside a shard the documents are laid end to end in a
seeded order, and the mix takes the leading blocks of its quota, starting
again from the front when the quota exceeds the shard.

Sizes are numbers of words, runs of characters other than ASCII white space;
a null text has none.  Documents without words take part with size 0.  Null is
a source of its own, last in order.  The choice depends only on the seed and
the ids, so reruns agree; rows that repeat an id get a stable total, as the
size breaks ties.  Columns besides id, source and text are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropsentinel.llm.exact_duplicates import document_key, free_names
from cropsentinel.operators.ordering import rank_within
from cropsentinel.session import materialize, table_path

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a share of all words.
TOTAL_SHARE = 1.5
#: How often a source can be taken at most.
MAX_REPEATS = 2
#: Words in a block.
BLOCK_WORDS = 64
#: Documents and blocks in a shard, at least, about.  With many blocks, rounding a shard's quota changes it little.
SHARD_DOCUMENTS, SHARD_BLOCKS = 32, 256
#: Shards in a row that hand on what whole documents take too much or too little.
CARRY_SHARDS = 128

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, ...): its words in the mix.

    All sources below their limit have the same target per weight.  Starting
    from the even share, that level rises as sources reach their limit, and
    stays when no further source does.
    """
    ranked = rank_within(sources, [], [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = materialize(
        ranked.withColumn("weight", F.element_at(cycle, (F.pmod(F.col("place") - 1, len(weights)) + 1).cast("int")))
        .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
        .drop("place")
    )
    total = (limited.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, full = 0.0, -1
    while True:
        reached = F.col("limit") <= level * F.col("weight")
        row = limited.agg(
            F.count(F.when(reached, 1)).alias("full"),
            F.sum(F.when(reached, F.col("limit")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(reached, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], max(level, (total - row["fixed"]) / row["open"])
    return limited.withColumn("target", F.least("limit", F.lit(level) * F.col("weight"))).drop("limit", "weight")


def apportion(shares: DataFrame, blocks: int, votes: str = "target", key: str = "source") -> DataFrame:
    """Add ``seats``: ``blocks`` handed out by highest quotients votes / (2 * seats + 1).

    Rounding the votes at a slightly larger and a slightly smaller divisor
    bounds each key's seats from below and above, so only the quotients in
    between, at most two per key on average, have to be ranked.  Ties go to
    the key that comes first.
    """
    row = shares.agg(F.sum(votes), F.count(F.lit(1))).first()
    total, n = float(row[0] or 0), row[1]
    if not total or blocks <= 0:
        return shares.withColumn("seats", F.lit(0).cast("long"))
    share = F.col(votes) / F.lit(total)
    low = F.greatest(F.lit(0), F.floor(share * (blocks - n / 2) + 0.5 - 1e-9)).cast("long")
    high = F.ceil(share * (blocks + n / 2) + 0.5).cast("long")
    bounded = materialize(shares.withColumn("_low", low).withColumn("_high", F.greatest(high, low)))
    given = bounded.agg(F.sum("_low")).first()[0]
    open_seats = bounded.filter((F.col("_high") > F.col("_low")) & (F.col(votes) > 0)).select(
        key, votes, F.explode(F.sequence(F.col("_low") + 1, F.col("_high"))).alias("seat")
    )
    best = open_seats.orderBy(
        (F.col(votes) / (2 * F.col("seat") - 1)).desc(), F.col(key).asc_nulls_last(), "seat"
    ).limit(max(0, blocks - given))
    won = best.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_won"))
    return bounded.join(won, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(
        "seats", F.col("_low") + F.coalesce("_won", F.lit(0))
    ).drop("_low", "_high", "_key", "_won")


def deal_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               seed: int = 7, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
               max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS,
               shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken and shard."""
    sized = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
    ))
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    targets = source_targets(totals, weights, total_share, max_repeats)
    total = targets.agg(F.sum("target")).first()[0] or 0
    quotas = materialize(apportion(targets, round(total / block_words)))

    # Documents without words fill no blocks and are only spread by their number.
    by_number = F.floor(F.col("documents") / shard_documents)
    by_words = F.floor(F.col("source_size") / (SHARD_BLOCKS * block_words))
    shards = F.greatest(F.lit(1), F.when(F.col("size") > 0, F.least(by_number, by_words)).otherwise(by_number))
    placed = (
        sized.withColumnRenamed("source", "_source")
        .join(quotas, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards))
        .withColumn("turn", F.xxhash64(F.lit(seed + 1), "doc_id"))
    )
    shard = Window.partitionBy("source", "shard")
    line = shard.orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.col("shard_size")
    blocks = F.round(F.col("seats") * length / F.col("source_size"))
    words = F.least(blocks * block_words, length * max_repeats).cast("long")
    rounds = F.when(length > 0, F.floor(F.col("words") / length)).otherwise(0)
    rest = F.col("words") - F.col("rounds") * length
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("end") - F.col("size"))))
    return (
        placed.withColumn("shard_size", F.sum("size").over(shard))
        .withColumn("end", F.sum("size").over(line))
        .withColumn("words", F.when(length > 0, words).otherwise(0))
        .withColumn("rounds", rounds)
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("rounds") * F.col("size") + part).cast("long").alias("taken"), "shard")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **options) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and taken.

    The options are those of :func:`deal_words`.
    """
    return deal_words(docs, id_col, text_col, source_col, **options).drop("shard")


def whole_documents(mixed: DataFrame) -> DataFrame:
    """(doc_id, copies): how often each document is taken as a whole.

    ``mixed`` is the result of :func:`deal_words`.  In each shard at most one
    document is taken in part.  It counts as taken if that is nearer to the
    quota than leaving it out; the difference is carried to the next shard.
    """
    part = F.col("taken") % F.col("size")
    cut = mixed.filter("size > 0").filter(part > 0)
    lines = cut.groupBy("source", F.floor(F.col("shard") / CARRY_SHARDS).alias("line")).agg(
        F.sort_array(F.collect_list(F.struct("shard", "doc_id", "size", part.alias("part")))).alias("cut")
    )

    def decide(state, document):
        due = state["carried"] + document["part"]
        whole = 2 * due >= document["size"]
        return F.struct(
            (due - F.when(whole, document["size"]).otherwise(0)).alias("carried"),
            F.concat(state["whole"], F.array(whole)).alias("whole"),
        )

    first = F.struct(F.lit(0).cast("long").alias("carried"), F.array().cast("array<boolean>").alias("whole"))
    decided = lines.select("cut", F.aggregate("cut", first, decide)["whole"].alias("whole"))
    added = decided.select(F.explode(F.arrays_zip("cut", "whole")).alias("x")).filter("x.whole").select(
        F.col("x.cut.doc_id").alias("doc_id"), F.lit(0).cast("long").alias("full"), F.lit(1).alias("more")
    )
    full = mixed.filter("taken >= size and size > 0").select(
        "doc_id", F.floor(F.col("taken") / F.col("size")).alias("full"), F.lit(0).alias("more")
    )
    return full.unionByName(added).groupBy("doc_id").agg((F.max("full") + F.max("more")).alias("copies"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             **options) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``.

    Documents are taken whole; one that the mix takes more than once is repeated.
    """
    key, own, copies, copy = free_names(docs, "key", "own", "copies", "copy")
    keyed = docs.withColumn(key, document_key(docs, id_col, text_col))
    taken = whole_documents(materialize(deal_words(keyed, key, text_col, source_col, **options)))
    taken = taken.select(F.col("doc_id").alias(own), F.sequence(F.lit(1).cast("long"), "copies").alias(copies))
    return keyed.join(taken, F.col(key) == F.col(own)).withColumn(copy, F.explode(copies)).select(docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source and report the words taken from each."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
