"""Quality rules for documents, learned as boosted trees over text statistics.

Each text is read once and reduced to counts: words, lines, symbols, repeated
lines and repeated passages.  Two fixed rules drop very short and very
repetitive documents.  A small set of boosted trees, fitted to labelled
documents, judges the others; its score never rises with symbols, repeated
lines or repeated words.

Words are runs of characters other than ASCII white space.  A null text has no
words.  Without labelled documents of both kinds the trees keep everything.
Repeated rows are judged alike; columns besides those named are not read.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.llm.batches import map_columns
from cropsentinel.llm.boosting import BoostedTrees, fit_boosted_trees
from cropsentinel.llm.samples import bounded_sample
from cropsentinel.session import materialize, table_path

#: Labelled documents that the trees are fitted to, at most.
TRAIN_ROWS = 20_000
#: Documents with a lower probability of being good are dropped.
KEEP_FROM = 0.3
#: Fewest words, and the largest share of repeated words in percent.
LEAST_WORDS, MOST_REPEATED = 10, 20

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct", "n_upper", "n_digits", "n_marks")
FEATURES = ("symbols", "repeated_lines", "repeated_words", "word_length", "distinct", "upper", "digits",
            "marks", "line_words", "words")
#: Features that can only speak against a document.
MONOTONIC = {0: -1, 1: -1, 2: -1}

_BLANKS = " \t\n\x0b\x0c\r"


def repeated_words(words: list) -> int:
    """Words inside a window of five words that the text has twice or more."""
    size = len(words)
    if size < 6:
        return 0
    first: dict = {}
    # A word is known by the place where it is met first, a window by its words' numbers.
    codes = np.fromiter(map(first.setdefault, words, count()), np.int64, size)
    if len(first) == size:
        return 0
    pairs = np.unique(codes[:-1] * size + codes[1:], return_inverse=True)[1]
    fours = np.unique(pairs[:-2] * size + pairs[2:], return_inverse=True)[1]
    _, window, times = np.unique(fours[:-1] * size + codes[4:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[window] > 1)
    change = np.zeros(size + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + 5, 1)
    return int((change.cumsum() > 0).sum())


def text_counts(text: str | None) -> list[int]:
    """The values of COUNTS for one text."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [x for x in (text or "").split("\n") if x.strip(_BLANKS)]
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    characters = len(text or "") - int(bytes_of[[ord(c) for c in _BLANKS]].sum())
    return [
        len(words), characters, int(bytes_of[[ord(c) for c in SYMBOLS]].sum()), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), len(set(words)), int(bytes_of[65:91].sum()),
        int(bytes_of[48:58].sum()), int(bytes_of[33:48].sum() + bytes_of[58:65].sum()),
    ]


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and COUNTS."""
    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    start = lambda: lambda ids, texts: [ids, *(list(c) for c in zip(*map(text_counts, texts)))]
    return map_columns(pairs, start, schema)


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES from an array with the columns COUNTS: mostly shares, free of the text's length."""
    words, chars, symbols, dup, repeat, lines, distinct, upper, digits, marks = np.asarray(counts, np.float64).T
    some, letters = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([
        symbols / some, dup / np.maximum(lines, 1), repeat / some, chars / some, distinct / some,
        upper / letters, digits / letters, marks / letters, words / np.maximum(lines, 1), np.log1p(words),
    ], 1)


def fit_quality_trees(counts: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> BoostedTrees:
    """Fit to at most ``train_rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, 0 bad, null not judged).
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = bounded_sample(counts.join(known, "doc_id"), train_rows)
    rows = np.array(sample.select("quality", *COUNTS).toPandas(), np.float64).reshape(-1, 1 + len(COUNTS))
    return fit_boosted_trees(features(rows[:, 1:]), rows[:, 0], monotonic=MONOTONIC)


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    train_rows: int = TRAIN_ROWS, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, score and kept."""
    counts = materialize(document_counts(docs, id_col, text_col))
    trees = fit_quality_trees(counts, labels, train_rows)

    def start():
        def score(*columns):
            return [*columns, trees.probability(features(np.array(columns[1:]).T)) if columns[0] else []]
        return score

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double"
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        map_columns(counts, start, schema, rows=10_000)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("score") >= keep_from))
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the quality rules, fitted to the labelled ones."""
    tables = [spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels")]
    return judge_documents(*tables).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
