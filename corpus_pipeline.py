"""Turn raw documents into a mixed, de-duplicated and tokenized training corpus.

Each stage takes (session, documents, folder of tables) and returns a
DataFrame; :func:`run` stores it as Parquet in the shared job folder and hands
what it stored to the next stage.  All stages but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropsentinel.llm.exact_duplicates import drop_exact_copies
from cropsentinel.llm.merge_automaton import encode_documents
from cropsentinel.llm.mixing import take_mix
from cropsentinel.llm.near_duplicates import drop_near_copies
from cropsentinel.llm.quality_network import drop_poor_documents
from cropsentinel.session import job_dir, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_poor_documents(docs, spark.read.parquet(table_path(data_dir, "labels")))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose sequences of five words agree by 80 percent."""
    return drop_near_copies(docs, words=5)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source the share of words that its weight gives it."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; one row of token ids and their labels for each document taken."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact de-duplication", keep_one_of_equal_texts),
    ("near de-duplication", keep_one_of_similar_texts),
    ("source mixing", mix_by_source),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of ``data_dir``; returns the tokenized corpus."""
    folder = job_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
