"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct sequences of two words, or of another
number if asked for.  Its signature has
72 MinHash values of 16 bits, cut into 12 chunks of 6.  Two signatures that
differ in at most 23 places have, by the pigeonhole principle, a chunk that
differs in at most one place.  So each chunk gives six keys, leaving out one
value each, and such documents share a key for certain.  At the similarity of
0.8 that links documents, pairs that share no key are about three in a
million.

Candidates are then confirmed on the full sets, in two steps that avoid
comparing all pairs of a large group:

1. Under each key every document is compared with one centre, the document
   that shares keys with the most others.  This ties copies of a common
   original together at a cost that grows with their number.
2. Documents that share a key also share its centre.  Where those around a
   centre still belong to different components, the ones outside the main
   component are compared with the others.  Few centres cover all keys of a
   family of similar texts, so its texts are sent a few times, not once a key.

Blocks are bounded by documents and by the size of their sets, so that one
task holds a bounded amount however large a family or its texts are.

Documents with equal sets are one candidate.  A text is lower-cased in A-Z and
split at ASCII white space; a text with fewer words is a sequence of its own.  Documents
without words, null included, are linked with nothing.  Repeated rows share
their component.  Columns besides the id and the text are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.llm.batches import map_columns
from cropsentinel.llm.components import connected_components
from cropsentinel.llm.exact_duplicates import document_key, free_names
from cropsentinel.session import materialize, table_path

CHUNKS, CHUNK = 12, 6
#: Percent of the union that two sets must share.
SIMILAR = 80
#: Words in a sequence.
WORDS = 2
#: Documents, and sequences in all, on one side of a block that is compared at once.
BLOCK, BLOCK_SEQUENCES = 1024, 500_000
#: Texts that are turned into sets at once.
SLICE = 100
#: Hashed words that a task keeps before it starts its memory anew.
KEPT_WORDS = 200_000

_RANDOM = np.random.default_rng(23)
_FACTORS = _RANDOM.integers(0, 2**63, CHUNKS * CHUNK, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, CHUNKS * CHUNK, np.uint64)
_SALTS = _RANDOM.integers(0, 2**63, (2, CHUNKS, CHUNK), np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a public integer finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler(dict):
    """Turns texts into sets of hashed sequences of ``words`` words; keeps the hashes of words."""

    def __init__(self, words: int = WORDS):
        super().__init__()
        self.words = words

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct sequences of a text as sorted 64-bit hashes."""
        if len(self) > KEPT_WORDS:
            self.clear()
        words = (text or "").encode().lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        own, sequences = _mix(hashes), hashes
        for k in range(1, min(self.words, len(words))):
            sequences = sequences[:-1] * np.uint64(3) + own[k:]
        return np.unique(_mix(sequences))


def signature_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The keys of every set that is not empty, one row each."""
    values = np.empty((len(sets), CHUNKS * CHUNK), np.uint64)
    for row, hashes in zip(values, sets):
        for start in range(0, len(hashes), 4096):
            part = hashes[None, start:start + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]
            least = part.min(1)
            row[:] = np.minimum(row, least) if start else least
    places = _mix((_mix(values) & np.uint64(0xFFFF)).reshape(-1, CHUNKS, CHUNK) + _SALTS[0])
    return _mix(places.sum(2, dtype=np.uint64)[:, :, None] - places + _SALTS[1]).reshape(len(sets), -1)


def sketch_documents(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, text) to doc_id, n_shingles, form (a digest of the set, null if empty) and keys."""

    def start():
        shingler = Shingler(words)

        def sketch(ids, texts):
            sets = [shingler.shingles(t) for t in texts]
            full = [s for s in sets if len(s)]
            keys = iter(signature_keys(full).view(np.int64)) if full else iter(())
            forms = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            return [ids, [len(s) for s in sets], forms, [next(keys) if len(s) else None for s in sets]]

        return sketch

    return map_columns(docs, start, "doc_id long, n_shingles long, form binary, keys array<long>", rows=SLICE)


def shared_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set on the left with each on the right."""
    both = left + right
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    _, ids, times = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    shared = times > 1
    columns = np.cumsum(shared) - 1
    keep = shared[ids]
    owner, ids = owner[keep], columns[ids[keep]]
    sizes = np.zeros((len(left), len(right)))
    order = np.argsort(ids, kind="stable")
    owner, ids = owner[order], ids[order]
    for first in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(ids, [first, first + 4096]))
        has = np.zeros((len(both), 4096), np.float32)
        has[owner[part], ids[part] - first] = 1
        sizes += has[:len(left)] @ has[len(left):].T
    return sizes


def confirm_blocks(requests: DataFrame, texts: DataFrame, similar: int = SIMILAR, words: int = WORDS) -> DataFrame:
    """Compare the documents of each block on their full sets; links (a, b) of similar ones.

    ``requests`` has block (binary), side (0 or 1), doc and component.  Each
    document of side 0 is compared with those of side 1 in other components;
    of the links into one component the first is enough.
    """
    rows = texts.join(requests, texts["doc_id"] == requests["doc"]).select("block", "side", "doc", "component", "text")
    ordered = rows.repartition("block").sortWithinPartitions("block", "side", "doc")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        links: list[tuple[int, int]] = []
        block, sides = None, ([], [])

        def close():
            if sides[0] and sides[1]:
                sizes = [np.array([len(x[2]) for x in side]) for side in sides]
                both = shared_sizes(*([x[2] for x in side] for side in sides))
                union = sizes[0][:, None] + sizes[1][None] - both
                parts = [np.array([x[1] for x in side]) for side in sides]
                i, j = np.nonzero((100 * both >= similar * union) & (parts[0][:, None] != parts[1][None]))
                _, place = np.unique(parts[1], return_inverse=True)
                _, first = np.unique(i * len(place) + place[j], return_index=True)
                links.extend((sides[0][a][0], sides[1][b][0]) for a, b in zip(i[first], j[first]))

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                rows = batch.slice(start, SLICE)
                for own, side, doc, component, text in zip(*(c.to_pylist() for c in rows.columns)):
                    if own != block:
                        close()
                        block, sides = own, ([], [])
                    sides[side].append((doc, component, shingler.shingles(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links) if links else ([], []))], ["a", "b"])
            links.clear()
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links) if links else ([], []))], ["a", "b"])

    return ordered.mapInArrow(compare, "a long, b long")


def _parts(number: str, sequences: str) -> F.Column:
    """Into how many parts documents are dealt, so that each is about a block's side at most."""
    return F.ceil(F.col(number) / BLOCK + F.col(sequences) / BLOCK_SEQUENCES)


def _part(parts: str) -> F.Column:
    return F.pmod(F.xxhash64(F.lit("part"), "doc"), F.col(parts))


def star_requests(around: DataFrame) -> DataFrame:
    """Blocks that compare each document with its centres; ``around`` has centre, doc and n_shingles."""
    sizes = around.groupBy(F.col("centre").alias("own")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("sequences")
    ).select("own", _parts("n", "sequences").alias("parts"))
    placed = around.join(sizes, F.col("centre") == F.col("own"))
    block = lambda part: F.unhex(F.md5(F.concat_ws(":", "centre", part)))
    centres = sizes.select(F.col("own").alias("centre"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return placed.select(block(_part("parts")).alias("block"), F.lit(1).alias("side"), "doc", F.col("doc").alias("component")).unionByName(
        centres.select(block("part").alias("block"), F.lit(0).alias("side"), F.col("centre").alias("doc"), F.col("centre").alias("component"))
    )


def rest_requests(around: DataFrame) -> DataFrame:
    """Blocks that compare, around each centre, what lies outside the main component with everything else.

    ``around`` has centre, doc, n_shingles and component.  The centre itself
    has met all others already.  Centres of the same documents count once.
    """
    parts = around.groupBy("centre", "component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("sequences"),
        F.sum(F.xxhash64("doc").cast("decimal(38,0)")).alias("mark"),
    )
    centres = parts.groupBy("centre").agg(
        F.sum("n").alias("n"), F.sum("sequences").alias("sequences"), F.sum("mark").alias("mark"),
        F.max(F.struct("n", "sequences", "component")).alias("main"), F.count(F.lit(1)).alias("components"),
    ).filter("components > 1")
    once = centres.groupBy("n", "sequences", "mark", "main").agg(F.min("centre").alias("own")).select(
        "own", F.col("main.component").alias("main"), _parts("n", "sequences").alias("right"),
        (F.col("n") - F.col("main.n")).alias("left_n"), (F.col("sequences") - F.col("main.sequences")).alias("left_sequences"),
    ).withColumn("left", _parts("left_n", "left_sequences"))
    placed = around.join(once, F.col("centre") == F.col("own"))
    blocks = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    left = placed.filter("component != main").select(
        "centre", "doc", "component", F.lit(0).alias("side"), _part("left").alias("i"), blocks("right").alias("j")
    )
    right = placed.select(
        "centre", "doc", "component", F.lit(1).alias("side"), blocks("left").alias("i"), _part("right").alias("j")
    )
    return left.unionByName(right).select(
        F.unhex(F.md5(F.concat_ws(":", "centre", "i", "j"))).alias("block"), "side", "doc", "component"
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similar: int = SIMILAR, words: int = WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept (the smallest id of its component)."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = materialize(sketch_documents(texts, words))
    forms = sketches.filter("form is not null").groupBy(F.col("form").alias("own")).agg(F.min("doc_id").alias("doc"))
    first = sketches.join(forms, F.col("doc_id") == F.col("doc"), "left_semi")
    keyed = first.select(F.col("doc_id").alias("doc"), "n_shingles", F.explode("keys").alias("key"))

    # Keys that several sets share, and how many each set shares them with.
    sizes = keyed.groupBy(F.col("key").alias("own")).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = materialize(keyed.join(sizes, F.col("key") == F.col("own")).select("key", "doc", "n_shingles", "size"))
    reach = shared.groupBy(F.col("doc").alias("own")).agg(F.sum("size").alias("reach"))
    ranked = shared.join(reach, F.col("doc") == F.col("own")).select("key", "doc", "reach")
    centres = ranked.groupBy(F.col("key").alias("own")).agg(F.max(F.struct("reach", -F.col("doc"))).alias("best"))
    around = materialize(
        shared.join(centres, F.col("key") == F.col("own")).select((-F.col("best.col2")).alias("centre"), "doc", "n_shingles")
        .filter("doc != centre").distinct()
    )
    asked = around.select("doc").union(around.select("centre")).distinct()
    involved = materialize(texts.join(asked, F.col("doc_id") == F.col("doc"), "left_semi").dropDuplicates(["doc_id"]))

    stars = connected_components(confirm_blocks(star_requests(around), involved, similar, words))
    placed = around.join(stars, F.col("doc") == F.col("node"), "left").select(
        "centre", "doc", "n_shingles", F.coalesce("component", "doc").alias("component")
    )
    more = confirm_blocks(rest_requests(materialize(placed)), involved, similar, words)
    centre_links = stars.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = connected_components(centre_links.unionByName(more))

    grouped = sketches.select("doc_id", "n_shingles", "form").join(forms, F.col("form") == F.col("own"), "left")
    component = F.coalesce("component", "doc", "doc_id")
    return grouped.join(found, F.col("doc") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar: int = SIMILAR,
                     words: int = WORDS) -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each group of near-duplicates.

    Documents without an id come after all others.
    """
    key, copy = free_names(docs, "key", "copy")
    keyed = docs.withColumn(key, document_key(docs, id_col, text_col))
    dropped = near_duplicate_groups(keyed, key, text_col, similar, words).filter("not kept").select(F.col("doc_id").alias(copy))
    return keyed.join(dropped.distinct(), F.col(key) == F.col(copy), "left_anti").drop(key)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose two-word sequences agree by 80 percent or more."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
