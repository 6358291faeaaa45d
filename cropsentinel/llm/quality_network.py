"""Document quality from random-indexing word vectors and a small network.

Every word has a sparse random index vector, drawn by a hash of the word.  The
vector of a frequent word is the sum of the index vectors around it in the
training texts; any word without such surroundings keeps its own index vector.  A document pools
the vectors of all its words, and a network of two layers turns the pool into
a probability.  A temperature, fitted on training documents that the network
has not seen, makes the probabilities honest.

The model is fitted to a bounded sample of labelled documents; every document
is scored from its whole text.  A null text counts as empty and is scored from
an empty pool.  Without labels of both kinds the score is a constant.
Repeated rows are scored alike; columns besides id and text are not read.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.llm.batches import SLICE_ROWS, map_columns
from cropsentinel.llm.samples import bounded_sample
from cropsentinel.session import materialize, table_path

#: Labelled documents that the model is fitted to, at most.
TRAIN_ROWS = 8_000
#: Frequent words with a vector of their own, at most; each is in two texts or more.
KNOWN_WORDS = 20_000
#: Length of a vector, number of index vectors, and their entries that are not 0.
WIDTH, INDEXES, ENTRIES = 64, 4096, 4
#: Words on each side that count as context.
REACH = 2
HIDDEN = 32
#: Documents with this score or more are predicted to be good.
GOOD_FROM = 0.3

#: Stands for a word that repeats the one before it, as pooling loses the order of words.
AGAIN = "\n"

_TOKEN = re.compile(r"\w+|[^\w\s]+")


def word_times(text: str | None) -> Counter:
    """How often a text has each word, and AGAIN for its immediate repetitions."""
    tokens = _TOKEN.findall(text or "")
    times = Counter(tokens)
    again = sum(map(eq, tokens, tokens[1:]))
    if again:
        times[AGAIN] = again
    return times


def index_vectors() -> np.ndarray:
    """The random index vectors: a few entries of +1 and -1 each."""
    rng = np.random.default_rng(11)
    table = np.zeros((INDEXES, WIDTH), np.float32)
    places = rng.random((INDEXES, WIDTH)).argsort(1)[:, :ENTRIES]
    np.put_along_axis(table, places, rng.choice(np.float32([-1, 1]), places.shape), 1)
    return table / np.float32(ENTRIES**0.5)


def index_of(word: str) -> int:
    """Which index vector a word has."""
    return zlib.crc32(word.encode("utf-8", "replace")) % INDEXES


def context_sums(texts: list[str], known: dict[str, int]) -> np.ndarray:
    """For each known word, the sum of the index vectors around it in ``texts``."""
    table, sums = index_vectors(), np.zeros((len(known), WIDTH), np.float32)
    for text in texts:
        tokens = _TOKEN.findall(text)
        ids = np.fromiter((known.get(t, -1) for t in tokens), np.int64, len(tokens))
        vectors = table[np.fromiter(map(index_of, tokens), np.int64, len(tokens))]
        around = np.zeros_like(vectors)
        for step in range(1, REACH + 1):
            around[step:] += vectors[:-step]
            around[:-step] += vectors[step:]
        np.add.at(sums, ids[ids >= 0], around[ids >= 0])
    return sums


@dataclass
class QualityNetwork:
    """Word vectors, the scaling of pools, two layers and the temperature."""

    known: dict[str, int]
    vectors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, pools: np.ndarray) -> np.ndarray:
        """Probability of good quality for pooled documents."""
        return _sigmoid(_forward((pools - self.middle) / self.spread, self.layers)[1] / self.temperature)


class VectorRows(dict):
    """From words to rows of the vectors, filled on demand."""

    def __init__(self, known: dict[str, int]) -> None:
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> int:
        row = self.known.get(word)
        found = self[word] = len(self.known) + index_of(word) if row is None else row
        return found


def pool_texts(texts: list[str | None], known: dict[str, int], vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean vector of its words, the mean's length and the log of the number of words.

    ``vectors`` has the known words' rows first and the index vectors after them.
    """
    pools = np.zeros((len(texts), WIDTH + 2))
    rows = VectorRows(known)
    for i, text in enumerate(texts):
        times = word_times(text)
        if times:
            weights = np.fromiter(times.values(), np.float32, len(times))
            mean = weights @ vectors[np.fromiter(map(rows.__getitem__, times), np.int64, len(times))] / weights.sum()
            pools[i] = [*mean, np.sqrt(mean @ mean), np.log1p(weights.sum())]
    return pools


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def fit_layers(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.003,
               decay: float = 1e-3) -> tuple[np.ndarray, ...]:
    """Fit two layers to scaled pools and labels by Adam on small batches."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            hidden, logit = _forward(x[rows], tuple(layers))
            error = (_sigmoid(logit) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + decay * layers[0], back.sum(0), hidden.T @ error + decay * layers[2], error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                layers[k] = layers[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(logit: np.ndarray, y: np.ndarray) -> float:
    """The temperature between 0.25 and 16 at which the logits fit the labels best."""
    choices = np.geomspace(0.25, 16, 97)
    loss = [np.logaddexp(0, np.where(y > 0, -1, 1) * logit / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_quality_network(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        train_rows: int = TRAIN_ROWS, known_words: int = KNOWN_WORDS) -> QualityNetwork:
    """Fit to at most ``train_rows`` documents that ``labels`` (doc_id, quality) marks 0 or 1."""
    marked = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = bounded_sample(marked, train_rows).withColumnRenamed("doc_id", "_id")
    # The chosen labels are few by the bound, so they go to the texts and not the texts to them.
    sample = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id").repartition(8, "doc_id")
    )

    def count_words(ids, texts):
        times = Counter()
        for text in texts:
            times.update(word_times(text).keys())
        return [list(times), list(times.values())]

    words = map_columns(sample.select("doc_id", "text"), lambda: count_words, "word string, texts long")
    frequent = words.groupBy("word").agg(F.sum("texts").alias("texts")).filter("texts > 1")
    known = {r.word: i for i, r in enumerate(frequent.orderBy(F.desc("texts"), "word").limit(known_words).collect())}

    def add_contexts(ids, texts):
        return [[context_sums(texts, known).tobytes()]]

    sums = np.zeros((len(known), WIDTH), np.float32)
    parts = map_columns(sample.select("doc_id", "text"), lambda: add_contexts, "sums binary", rows=10_000)
    for row in parts.toLocalIterator():
        sums += np.frombuffer(row.sums, np.float32).reshape(sums.shape)
    indexes = index_vectors()
    lengths = np.linalg.norm(sums, axis=1, keepdims=True)
    own = indexes[[index_of(word) for word in known]].reshape(sums.shape)
    vectors = np.concatenate([np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), own), indexes])

    pools = materialize(pool_documents(sample, known, vectors, "quality"))
    rows = pools.orderBy("doc_id", "quality").collect()
    x = np.array([r.pool for r in rows], np.float64).reshape(-1, WIDTH + 2)
    y = np.array([r.quality for r in rows], np.float64)
    middle, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(WIDTH + 2), np.ones(WIDTH + 2))
    if len(set(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        layers = (np.zeros((WIDTH + 2, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share)))
        return QualityNetwork(known, vectors, middle, spread, layers, 1.0)
    aside = np.arange(len(x)) % 5 == 0
    scaled = (x - middle) / spread
    layers = fit_layers(scaled[~aside], y[~aside])
    return QualityNetwork(known, vectors, middle, spread, layers, fit_temperature(_forward(scaled[aside], layers)[1], y[aside]))


def pool_documents(docs: DataFrame, known: dict[str, int], vectors: np.ndarray, *more: str) -> DataFrame:
    """The pools of documents (doc_id, text) as arrays, with the integer columns ``more``."""
    model = docs.sparkSession.sparkContext.broadcast((known, vectors))
    pool = lambda ids, texts, *rest: [ids, list(pool_texts(texts, *model.value)), *rest]
    schema = "doc_id long, pool array<double>" + "".join(f", {c} int" for c in more)
    return map_columns(docs.select("doc_id", "text", *more), lambda: pool, schema)


def score_documents(docs: DataFrame, network: QualityNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score."""
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(ids, texts):
        net = model.value
        return [ids, net.score(pool_texts(texts, net.known, net.vectors))]

    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_columns(pairs, lambda: score, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the ids, never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, learned from the labels outside the held-out fifth."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    network = fit_quality_network(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return score_documents(docs, network).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def drop_poor_documents(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose quality score is below ``good_from``.

    Each row is judged by its own text alone, so repeated and missing ids and
    any further columns make no difference, and no text is shuffled.
    """
    network = fit_quality_network(docs, labels.filter(~is_held_out(F.col("doc_id"))), text_col=text_col)
    model = docs.sparkSession.sparkContext.broadcast(network)
    place = docs.columns.index(text_col)

    def keep_good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = model.value
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                scores = net.score(pool_texts(rows.column(place).to_pylist(), net.known, net.vectors))
                yield rows.filter(pa.array(scores >= good_from))

    return docs.mapInArrow(keep_good, docs.schema)
