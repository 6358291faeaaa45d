"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merge rules
produce.  It starts with one state in which every byte may follow every byte.
Each merge ``u v`` then applies one gadget: the state reached by ``u`` is
split so that ``v`` can no longer follow ``u``, and wherever ``u`` could start,
the new token ``uv`` can start too and leads where ``v`` led.

After all gadgets the state depends on the last token alone, and a split state
inherits the arcs that it had before the split.  An arc therefore exists
unless some gadget removed it: between a right part of the last token and a
left part of the next one, before that part was merged further.  The table of
removed arcs has one entry per merge, instead of one per state and token.

Every prefix of a word has one path, so a word is encoded from left to right by
table look-ups, without applying merges.  Decoding needs the ids alone: it
emits the label of the arc that each id stands for.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.llm.batches import map_columns
from cropsentinel.session import table_path

#: Encoded words that a task keeps before it forgets those that it has not met lately.
KEPT_WORDS = 250_000

#: Characters that ``str.split`` treats as white space and the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: The first character that some Unicode versions have as a letter and others do not.
FIRST_UNASSIGNED = "\u0378"
_SPACE = regex.compile(r"\s+")


def byte_characters() -> list[str]:
    """A printable character for each byte: itself if printable, else the next from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


class MergeAutomaton:
    """Compiled merge rules; ``word_end`` marks the last symbol of a word."""

    def __init__(self, merges: Iterable[tuple[str, str]], vocabulary: dict[str, int], word_end: str = "") -> None:
        self.word_end = word_end
        self.removed: dict[tuple[str, str], int] = {}
        #: For each token, its right parts and its left parts, and the last step at which a gadget counts for them.
        self.tails: dict[str, tuple] = {}
        self.heads: dict[str, tuple] = {}
        letters = byte_characters()
        always = float("inf")
        for symbol in [*letters, *(x + word_end for x in letters)]:
            self.tails[symbol] = self.heads[symbol] = ((symbol, always),)
        for step, (left, right) in enumerate(merges):
            if left in self.tails and right in self.heads and self._has_arc(left, right):
                self.removed[left, right] = step
                token = left + right
                self.tails[token] = ((token, always), *((t, min(x, step - 1)) for t, x in self.tails[right]))
                self.heads[token] = ((token, always), *((h, min(x, step)) for h, x in self.heads[left]))
        self.ids = {token: vocabulary[token] for token in self.tails if token in vocabulary}
        #: Whether an arc leads from one token to another, for pairs seen so far.
        self.arcs: dict[str, dict[str, bool]] = {}
        self.known_arcs = 0
        self._index_beginnings()

    def _has_arc(self, last: str, following: str) -> bool:
        removed = self.removed
        for tail, until in self.tails[last]:
            for head, before in self.heads[following]:
                step = removed.get((tail, head))
                if step is not None and step <= until and step <= before:
                    return False
        return True

    def forget_arcs(self, kept: int = 1_000_000) -> None:
        """Start anew with the arcs seen if they are more than ``kept``."""
        if self.known_arcs > kept:
            self.arcs.clear()
            self.known_arcs = 0

    def _index_beginnings(self) -> None:
        """For each token its length and the next shorter token it begins with; for two letters the longest token."""
        ids, close = self.ids, self.word_end
        self.shorter: dict[str, tuple[int, str | None]] = {}
        self.reach: dict[str, int] = {}
        for token in ids:
            text = token.removesuffix(close) if close else token
            known = next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None)
            self.shorter[token] = len(text), known
            self.reach[text[:2]] = max(self.reach.get(text[:2], 0), len(text))

    def _longest(self, word: str, place: int) -> str | None:
        """The longest token at a place; only the end of the word may take one that closes it."""
        end, ids = place + self.reach.get(word[place:place + 2], 1), self.ids
        if end >= len(word):
            token = word[place:] + self.word_end
            if token in ids:
                return token
            end = len(word) - 1
        while end > place:
            token = word[place:end]
            if token in ids:
                return token
            end -= 1
        return None

    def encode(self, word: str) -> list[str]:
        """The tokens of a word given in :func:`byte_characters`.

        Longer tokens are tried first.  A place from which no arc leads on is
        never entered again, because it has only one path from the front.
        """
        if word + self.word_end in self.ids:
            return [word + self.word_end]
        size, shorter, arcs = len(word), self.shorter, self.arcs
        tokens: list[str] = []
        starts: list[int] = []
        blind: set[int] = set()
        place, token = 0, self._longest(word, 0) if word else None
        known: dict[str, bool] = {}  # arcs from the last token, once there is one
        while place < size:
            while token is not None:
                length, next_token = shorter[token]
                if place + length not in blind:
                    if not place:
                        break
                    arc = known.get(token)
                    if arc is None:
                        arc = known[token] = self._has_arc(tokens[-1], token)
                        self.known_arcs += 1
                    if arc:
                        break
                token = next_token
            if token is not None:
                tokens.append(token)
                starts.append(place)
                place += length
                if place < size:
                    token = self._longest(word, place)
            else:
                blind.add(place)
                token = shorter[tokens.pop()][1]
                place = starts.pop()
            if tokens:
                known = arcs.get(tokens[-1])
                if known is None:
                    known = arcs[tokens[-1]] = {}
        return tokens


def arc_labels(ids: dict[str, int]) -> pa.Array:
    """The label of each id, at the place that the id names; null where there is none."""
    labels: list[str | None] = [None] * (max(ids.values(), default=-1) + 1)
    for label, i in ids.items():
        labels[i] = label
    return pa.array(labels, pa.large_string())


def decode_ids(token_ids: pa.ListArray, labels: pa.Array) -> pa.Array:
    """The texts of lists of ids: the labels of the ids, joined by a space."""
    named = pa.ListArray.from_arrays(token_ids.offsets, labels.take(token_ids.values))
    return pc.binary_join(named, pa.scalar(" ", labels.type)).cast(pa.string())


class WordTokenizer(dict):
    """Splits texts into words as the tokenizer file says and encodes them.

    A dict from stretches without white space to their ids as bytes, filled on
    demand.
    """

    def __init__(self, automaton: MergeAutomaton, pattern: str, special: dict[str, int]) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.automaton, self.pattern = automaton, regex.compile(pattern)
        self.special = {s: i.to_bytes(4, "little") for s, i in special.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.letters = dict(enumerate(byte_characters()))
        self.codes = {token: i.to_bytes(4, "little") for token, i in automaton.ids.items()}
        self.labels = arc_labels({**automaton.ids, **special})

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.pop(stretch, None)
        if found is None:
            found = self._encode_stretch(stretch)
        self[stretch] = found
        return found

    def _encode_stretch(self, stretch: str) -> bytes:
        if stretch[0] == "\n":  # a single word in byte characters; white space marks it, as stretches have none
            tokens = self.automaton.encode(stretch[1:])
        elif stretch.isascii() and stretch.isprintable():
            text = stretch.lower()
            if not text.isalpha() or text != stretch:
                words = [text] if text.isalpha() else self.pattern.findall(text)
                return b"".join([self[w if w.isalpha() else "\n" + w] for w in words])
            tokens = self.automaton.encode(text)
        else:
            # Lower case goes letter by letter, so a final sigma is like any other.
            text = unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower()
            return b"".join(
                [self["\n" + w.encode().decode("latin-1").translate(self.letters)] for w in self.split(text)]
            )
        codes = self.codes
        return b"".join([codes[t] for t in tokens])

    def split(self, text: str) -> list[str]:
        """The words of a text; characters without a category are no letters yet."""
        if max(text) < FIRST_UNASSIGNED:
            return self.pattern.findall(text)
        known = "".join(["\ue000" if unicodedata.category(c) == "Cn" else c for c in text])
        return [text[m.start():m.end()] for m in self.pattern.finditer(known)]

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        self.automaton.forget_arcs()
        if len(self) > KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        found: list[bytes] = []
        for part in self.marks.split(text) if self.special and "<" in text else [text]:
            if part in self.special:
                found.append(self.special[part])
            else:
                words = _SPACE.split(part) if _SEPARATORS.search(part) else part.split()
                found += [self[w] for w in words if w]
        return b"".join(found)


def read_tokenizer(path: str) -> dict:
    """What encoding needs from a tokenizer file: merges, vocabulary, word pattern, special tokens."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    model = described["model"]
    split = next(p for p in described["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return {
        "merges": [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]],
        "vocabulary": model["vocab"],
        "word_end": model["end_of_word_suffix"] or "",
        "pattern": split["pattern"]["Regex"],
        "special": {t["content"]: t["id"] for t in described["added_tokens"]},
    }


def word_tokenizer(described: dict) -> WordTokenizer:
    """Compile the automaton of a file read by :func:`read_tokenizer`."""
    automaton = MergeAutomaton(described["merges"], described["vocabulary"], described["word_end"])
    return WordTokenizer(automaton, described["pattern"], described["special"])


def default_tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _encoder(tokenizer: WordTokenizer) -> Callable:
    def encode(doc_ids: list, texts: list) -> list:
        found = [tokenizer.encode(t or "") for t in texts]
        offsets = [0]
        for ids in found:
            offsets.append(offsets[-1] + len(ids) // 4)
        values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(found))])
        token_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        return [doc_ids, token_ids, decode_ids(token_ids, tokenizer.labels)]

    return encode


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, token_ids and decoded, the text that the ids decode to.

    A null text is encoded as the empty one, which has no tokens.  Repeated
    rows stay; columns besides the id and the text are not read.  The file is
    read where this is called, and its rules are broadcast: their size is that
    of the vocabulary, whatever the corpus.
    """
    spark = docs.sparkSession
    rules = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path or default_tokenizer_path()))
    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_columns(
        pairs, lambda: _encoder(shared_tokenizer(rules)), "doc_id long, token_ids array<int>, decoded string"
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Turn stored ids (doc_id, token_ids) back into texts: doc_id and text.

    A null list has the empty text.
    """
    described = read_tokenizer(tokenizer_path or default_tokenizer_path())
    ids = encoded.sparkSession.sparkContext.broadcast({**described["vocabulary"], **described["special"]})

    def start():
        labels = arc_labels(ids.value)
        return lambda doc_ids, lists: [doc_ids, decode_ids(pa.array([x or [] for x in lists], pa.list_(pa.int32())), labels)]

    return map_columns(encoded.select("doc_id", "token_ids"), start, "doc_id long, text string")


_COMPILED: dict[int, WordTokenizer] = {}


def shared_tokenizer(rules) -> WordTokenizer:
    """The compiled tokenizer of a broadcast, kept between the tasks of a worker."""
    if rules.value["pattern"] and id(rules.value) not in _COMPILED:
        _COMPILED.clear()
        _COMPILED[id(rules.value)] = word_tokenizer(rules.value)
    return _COMPILED[id(rules.value)]


def token_digests(encoded: DataFrame) -> DataFrame:
    """Summarize encoded documents: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents and return digests of both."""
    return token_digests(encode_documents(spark.read.parquet(table_path(data_dir, "documents"))))
