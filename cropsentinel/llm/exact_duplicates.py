"""Exact de-duplication of documents, split into frequent and ordinary texts.

A few texts (licence notes, error pages) can make up a large share of a
corpus; grouping them by an ordinary shuffle would send each to one task.
A Misra-Gries pass therefore finds every text that holds at least ``support``
of the rows.  There are at most ``1 / support`` of them, so their verified
groups are broadcast and joined on the map side.  All other texts are grouped
by a shuffle on their digest.

Texts are compared by the SHA-256 of their UTF-8 bytes, unchanged; a null
text counts as empty.  In each group the row with the largest id stays.  Rows
that repeat an id with the same text are marked alike; of those that stay,
:func:`drop_exact_copies` returns one.  An empty table gives an empty result;
columns besides the id and the text are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.session import materialize, table_path

#: A text with this share of all rows is found by the Misra-Gries pass.
SUPPORT = 0.001


def text_digest(text: str) -> Column:
    """SHA-256 of a text column as 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def frequent_digests(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The groups of every digest that holds at least ``support`` of the rows.

    The Misra-Gries summary tracks 64-bit keys of the digests and can contain
    rare ones; counting its candidates exactly gives (digest, keep_id,
    group_size).  The result has at most ``1 / support`` rows.
    """
    keyed = digests.select("doc_id", "digest", F.xxhash64("digest").alias("key"))
    candidates = keyed.stat.freqItems(["key"], support).select(F.explode("key_freqItems").alias("key"))
    floor = support * digests.count()
    return (
        keyed.join(F.broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= floor)
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = SUPPORT) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    # The texts are read once; everything after works on 32 bytes a document.
    digests = materialize(docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest")))
    frequent = materialize(frequent_digests(digests, support))
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    rest = marked.filter(F.col("group_size").isNull()).select("doc_id", "digest")
    groups = rest.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    everything = marked.filter(F.col("group_size").isNotNull()).select(columns).unionByName(
        rest.join(groups, "digest").select(columns)
    )
    return everything.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The id of a document, or where it has none, a large number made from its text."""
    made = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), 2) + F.lit(2**62)
    return F.coalesce(F.col(id_col), made.cast(docs.schema[id_col].dataType))


def free_names(docs: DataFrame, *wished: str) -> list[str]:
    """Names for helper columns that no column of ``docs`` has, whatever the case of its letters."""
    taken, end = {c.lower() for c in docs.columns}, "_"
    while any(w + end in taken for w in wished):
        end += "_"
    return [w + end for w in wished]


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: a row of the largest id that has it."""
    own, digest, kept = free_names(docs, "own", "digest", "kept")
    groups = duplicate_groups(docs, id_col, text_col)
    marked = materialize(
        groups.groupBy(F.col("doc_id").alias(own), F.unhex("text_sha256").alias(digest))
        .agg(F.max("kept").alias(kept), F.count(F.lit(1)).alias("rows"))
        .filter(~F.col(kept) | (F.col("rows") > 1)).drop("rows")
    )
    same = F.col(id_col).eqNullSafe(F.col(own)) & (text_digest(text_col) == F.col(digest))
    # Only rows that are repeated as a whole have to be brought together.
    repeated = docs.join(marked.filter(kept), same).dropDuplicates([own, digest]).select(docs.columns)
    return docs.join(marked, same, "left_anti").unionByName(repeated)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text and mark the row of each group that stays."""
    return duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))


#: The same result in plain SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
