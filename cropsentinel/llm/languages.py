"""Language of documents, and of the stretches of a mixed document.

The script of a word narrows the languages that it can belong to.  Each word
then has a score per language, from three-letter sequences counted in texts of
known language.  A Viterbi pass over the words finds the most likely sequence
of languages, where each change of language has a price; the runs of one
language are its spans.  The language with the most letters names the text.

The counts come from a bounded sample of each language's documents; every
document is labelled from its whole text.  A text that is null or has no
letter is ``und``; one in a script that no learned language uses gets the
first learned language with score 0.  Repeated rows are labelled alike;
columns besides the id and the text are not read.
"""

from __future__ import annotations

import bisect
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.llm.batches import map_columns
from cropsentinel.session import table_path

#: Documents of each language that the counts come from, about.
TRAIN_ROWS = 4_000
#: Three-letter sequences in the model, at most; the most common ones of all languages.
SEQUENCES = 60_000
#: Price of a change of language, and the most that one word can speak for a language, in nats.
SWITCH, WORD_LIMIT = 12.0, 6.0
#: Scored words that a task keeps before it starts its memory anew.
KEPT_WORDS = 400_000
UNDETERMINED = "und"

#: First code points of scripts; a range ends where the next begins.
SCRIPT_RANGES = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "Thaana"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Cherokee"),
    (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"),
    (0x3040, "Kana"), (0x3130, "Hangul"), (0x3400, "Han"), (0xAC00, "Hangul"), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB50, "Arabic"), (0xFF66, "Kana"), (0x20000, "Han"),
)
_STARTS = [start for start, _ in SCRIPT_RANGES]


def script_of(word: str) -> str | None:
    """The script of the first letter of a word; None if it has no letter."""
    letter = next(filter(str.isalpha, word), None)
    return letter and SCRIPT_RANGES[bisect.bisect(_STARTS, ord(letter)) - 1][1]


def sequences(word: str) -> list[str]:
    """Three-letter sequences of a word with its edges marked."""
    word = f" {word.lower()} "
    return [word[i:i + 3] for i in range(len(word) - 2)]


@dataclass
class LanguageModel:
    """Log probabilities of sequences by language, and the scripts that each language uses."""

    languages: list[str]
    rows: dict[str, int]
    logs: np.ndarray
    scripts: dict[str, np.ndarray]


class WordScores(dict):
    """From words to rows of ``table``: a score per language, then the number of letters."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.fresh: list[str] = []
        self.model, self.table = model, np.zeros((1024, len(model.languages) + 1), np.float32)

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        place = self[word] = len(self)
        return place

    def score_fresh(self) -> None:
        """Fill the rows of the words met since the last call, all at once."""
        model, first = self.model, len(self) - len(self.fresh)
        while len(self) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        rows, scripts, known, ends = model.rows, [script_of(w) for w in self.fresh], [], []
        for word, script in zip(self.fresh, scripts):
            if script in model.scripts:
                known += [rows[s] for s in sequences(word) if s in rows]
            ends.append(len(known))
        sums = np.concatenate([np.zeros((1, model.logs.shape[1])), model.logs[np.array(known, np.int64)].cumsum(0)])
        total = np.diff(sums[ends], axis=0, prepend=0)
        none = np.zeros(total.shape[1], bool)
        fits = np.array([model.scripts.get(s, none) for s in scripts]).reshape(total.shape)
        best = np.where(fits, total, -np.inf).max(1, initial=-np.inf, keepdims=True)
        judged = np.where(fits, np.maximum(total - best, -WORD_LIMIT), -2 * WORD_LIMIT)
        self.table[first:len(self), :-1] = np.where(fits.any(1, keepdims=True), judged, 0)
        self.table[first:len(self), -1] = [
            len(w) if w.isalpha() else sum(map(str.isalpha, w)) if s else 0 for w, s in zip(self.fresh, scripts)
        ]
        self.fresh.clear()


def best_sequences(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label for every row of ``scores``, which holds texts of these ``lengths`` end to end.

    All texts take their steps together, the longest first, so a step is one
    operation on as many rows as there are texts that long.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    states = np.arange(scores.shape[1])
    came = np.empty(scores.shape, np.int16)
    total = np.zeros((len(lengths), scores.shape[1]), np.float64)
    for step in range(longest):
        n = active[step]
        now = total[:n]
        top = now.argmax(1)
        change = now[np.arange(n), top] - switch
        stay = now >= change[:, None]
        came[starts[:n] + step] = np.where(stay, states, top[:, None])
        total[:n] = np.where(stay, now, change[:, None]) + scores[starts[:n] + step]
    labels = np.zeros(len(scores), np.int64)
    current = total.argmax(1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        labels[starts[:n] + step] = current[:n]
        current[:n] = came[starts[:n] + step, current[:n]]
    return labels


def label_texts(texts: list[str | None], words: WordScores) -> tuple[list, list, list]:
    """For each text its language, a score from 0 to 1, and its spans (language, first word, end)."""
    if len(words) > KEPT_WORDS:
        words.clear()
    names = words.model.languages
    split = [(t or "").split() for t in texts]
    lengths = np.array([len(x) for x in split], np.int64)
    places = np.array([words[w] for x in split for w in x], np.int64)
    if words.fresh:
        words.score_fresh()
    found = words.table[places]
    scores, letters = found[:, :-1], found[:, -1].astype(np.float64)
    if not names:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in texts]
    labels = best_sequences(scores, lengths)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    shares = np.bincount(text_of * len(names) + labels, letters, len(texts) * len(names)).reshape(len(texts), -1)
    judged = np.bincount(text_of, letters * (scores != 0).any(1), len(texts))
    total, best = shares.sum(1), shares.argmax(1)
    chosen = [names[b] if t else UNDETERMINED for b, t in zip(best, total)]
    certain = np.where(judged > 0, shares.max(1) / np.maximum(total, 1), 0.0)
    edge = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_of, prepend=-1)) if len(labels) else np.array([], np.int64)
    spans: list[list] = [[] for _ in texts]
    first = np.cumsum(lengths) - lengths
    for start, end in zip(edge.tolist(), [*edge[1:].tolist(), len(labels)]):
        i = int(text_of[start])
        spans[i].append({"lang": names[labels[start]], "first": int(start - first[i]), "end": int(end - first[i])})
    return chosen, certain.tolist(), spans


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       train_rows: int = TRAIN_ROWS, most: int = SEQUENCES) -> LanguageModel:
    """Count sequences in about ``train_rows`` documents of each language in ``docs``."""
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.filter("lang is not null and text is not null")
    share = known.groupBy("lang").agg((F.lit(1e6 * train_rows) / F.count(F.lit(1))).alias("share"))
    turn = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000))
    # One row per language, as the model has; the texts stay where they are.
    sample = known.join(F.broadcast(share), "lang").filter(turn < F.col("share"))

    def count(texts, langs):
        times: dict[str, Counter] = {}
        for text, lang in zip(texts, langs):
            times.setdefault(lang, Counter()).update(text.split())
        rows = Counter()
        for lang, words in times.items():
            for word, n in words.items():
                script = script_of(word)
                if script:
                    rows[lang, script, ""] += n
                    for s in sequences(word):
                        rows[lang, "", s] += n
        return [*(list(c) for c in zip(*rows)), list(rows.values())] if rows else [[], [], [], []]

    counted = map_columns(sample.select("text", "lang"), lambda: count, "lang string, script string, seq string, n long")
    totals = counted.groupBy("lang", "script", "seq").agg(F.sum("n").alias("n"))
    by_sequence = totals.filter("seq != ''").groupBy("seq").agg(
        F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")
    )
    frequent = by_sequence.filter("all > 2").orderBy(F.desc("all"), "seq").limit(most).collect()
    scripts = totals.filter("script != ''").collect()
    languages = sorted({r.lang for r in scripts})
    table = np.array([[r.by_lang.get(x, 0) for x in languages] for r in frequent], np.float64).reshape(len(frequent), len(languages))
    logs = np.log((table + 0.5) / (table.sum(0) + 0.5 * max(len(table), 1)))
    words = Counter()
    for r in scripts:
        words[r.lang] += r.n
    uses: dict[str, np.ndarray] = {}
    for r in scripts:
        if r.n >= 0.01 * words[r.lang]:
            uses.setdefault(r.script, np.zeros(len(languages), bool))[languages.index(r.lang)] = True
    return LanguageModel(languages, {r.seq: i for i, r in enumerate(frequent)}, logs, uses)


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score and spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        words = WordScores(shared.value)
        return lambda ids, texts: [ids, *label_texts(texts, words)]

    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_columns(pairs, start, "doc_id long, lang_pred string, score double, "
                       "spans array<struct<lang: string, first: long, end: long>>", rows=2_000)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the ids, never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, learned outside the held-out quarter."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_language_model(docs.filter(~is_held_out(F.col("doc_id"))))
    return label_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
