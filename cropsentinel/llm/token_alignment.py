"""Align two tokenizers' tokens over the same bytes, and find which tokens go together.

Both tokenizers cut a text into tokens whose bytes, put together, are a space
and the text.  Offsets at which tokens of both end cut them into groups; every
token of one side is linked with every token of the other side of its group.  A
pair of ids counts once for each document that links it.

A space after other than white space always begins a token on both sides, so
texts are cut there and each different piece of a block of texts is encoded and
aligned once.  The work on a block is done on Arrow columns.  Counts of pairs
are added up by Spark; each block of documents gets back those of its own pairs.

A text that is null or empty, or that a tokenizer doesn't keep byte by byte, has
no tokens: its numbers are 0 and its groups empty.  Null ids and repeated rows
are documents of their own.  Only ``doc_id`` and ``text`` are read, so other
columns may have any names.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.session import materialize, ship_package, table_path

#: Characters of text that are aligned at once; a longer text makes a block of its own.
BLOCK_CHARACTERS = 1_500_000

_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Spaces at which a text can't be cut blindly.
_UNUSUAL_SPACE = re.compile(r"\s |\A | \Z")


def pieces(text: str) -> list[str]:
    """Cut a text where tokens of both sides end; each piece lacks its leading space."""
    if _UNUSUAL_SPACE.search(text):
        return [piece[1:] for piece in _CUT.split(" " + text)]
    return text.split(" ")


def _lists(values: list[list[int]]) -> pa.ListArray:
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.fromiter((i for v in values for i in v), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentence-piece model (B), with the bytes of their tokens."""

    def __init__(self, folder: str, a_file: str, b_file: str) -> None:
        import sentencepiece
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.a = Tokenizer.from_file(os.path.join(folder, a_file))
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, b_file))
        # Byte-level tokenizers write printable bytes as they are and the others, in order, from U+0100 on.
        printable = sorted(ord(c) for c in pre_tokenizers.ByteLevel.alphabet() if ord(c) < 256)
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.a_bytes = pa.array(tokens, pa.binary())
        written = (self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))
        self.b_bytes = pa.array([
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(written)
        ], pa.binary())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        a = self.a.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        return _lists([e.ids for e in a]), _lists(self.b.encode(texts, num_threads=1))


def _ends(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """For each token the offset of its end in the bytes of all lists."""
    return pc.cumulative_sum(pc.cast(pc.take(pc.binary_length(token_bytes), ids.flatten()), pa.int64()))


def _spelled(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pc.take(token_bytes, ids.flatten())), b"")


def _offsets(parents: np.ndarray, n: int) -> np.ndarray:
    """List offsets for sorted parent numbers."""
    return np.searchsorted(parents, np.arange(n + 1)).astype(np.int32)


@dataclass
class Aligned:
    """Distinct pieces after alignment; the lists have one entry a piece."""

    kept: np.ndarray  # whether both tokenizers keep the piece's bytes
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array  # written as a1,a2|b1;a3|b2
    links: pa.ListArray  # of (link, times)


def align_pieces(texts: pa.Array, pair: TokenizerPair) -> Aligned:
    """Encode and align distinct pieces; a link is ``a * size of B + b``."""
    n = len(texts)
    a, b = pair.encode(texts.to_pylist())
    whole = pc.binary_join_element_wise(pa.scalar(b""), pc.cast(texts, pa.binary()), b" ")
    kept = pc.and_(pc.equal(_spelled(a, pair.a_bytes), whole), pc.equal(_spelled(b, pair.b_bytes), whole))
    rows = pc.indices_nonzero(kept)
    a, b = pc.take(a, rows), pc.take(b, rows)
    sides = {}
    for name, ids, token_bytes in (("a", a, pair.a_bytes), ("b", b, pair.b_bytes)):
        tokens = pc.list_flatten(ids)
        sides[name] = pa.table({"end": _ends(ids, token_bytes), f"{name}_last": pa.array(np.arange(len(tokens)))})
    # The kept pieces have equal bytes on both sides, so equal ends are ends in the same piece.
    cuts = sides["a"].join(sides["b"], "end", join_type="inner", use_threads=False).sort_by("end")
    n_groups = len(cuts)
    piece = np.asarray(pc.take(pc.take(rows, pc.list_parent_indices(a)), cuts["a_last"].combine_chunks()))
    written, grouped = [], {}
    for name, ids in (("a", a), ("b", b)):
        tokens = pc.list_flatten(ids)
        bounds = np.concatenate([[0], np.asarray(cuts[f"{name}_last"]) + 1]).astype(np.int32)
        written.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), pc.cast(tokens, pa.string())), ","))
        group = np.repeat(np.arange(n_groups), np.diff(bounds))
        grouped[name] = pa.table({"group": group, name: tokens}).group_by(["group", name], use_threads=False).aggregate(
            [([], "count_all")]
        ).rename_columns(["group", name, f"{name}_times"])
    by_piece = pa.array(_offsets(piece, n))
    groups = pc.binary_join(pa.ListArray.from_arrays(by_piece, pc.binary_join_element_wise(*written, "|")), ";")
    links = grouped["a"].join(grouped["b"], "group", join_type="inner", use_threads=False)
    link = np.asarray(links["a"]).astype(np.int64) * len(pair.b_bytes) + np.asarray(links["b"])
    owner = piece[np.asarray(links["group"])] if n_groups else np.zeros(0, np.int64)
    order = np.argsort(owner, kind="stable")
    entries = pa.StructArray.from_arrays(
        [pa.array(link[order]), pa.array((np.asarray(links["a_times"]) * np.asarray(links["b_times"]))[order])], ["link", "times"]
    )
    lengths = {name: np.zeros(n, np.int64) for name in "ab"}
    for name, ids in (("a", a), ("b", b)):
        lengths[name][np.asarray(rows)] = np.asarray(pc.list_value_length(ids))
    return Aligned(
        np.asarray(kept.to_numpy(zero_copy_only=False)), lengths["a"], lengths["b"], np.diff(by_piece.to_numpy()), groups,
        pa.ListArray.from_arrays(pa.array(_offsets(owner[order], n)), entries),
    )


def align_texts(texts: list[str | None], pair: TokenizerPair) -> dict[str, pa.Array]:
    """Tokens, groups and links of each text; links are lists of ids and how often each occurs."""
    cut = [pieces(text) if text else [] for text in texts]
    bounds = np.zeros(len(texts) + 1, np.int32)
    np.cumsum([len(c) for c in cut], out=bounds[1:])
    encoded = pa.array([piece for c in cut for piece in c], pa.string()).dictionary_encode()
    aligned = align_pieces(encoded.dictionary, pair)
    index = np.asarray(encoded.indices)
    document = np.repeat(np.arange(len(texts)), np.diff(bounds))
    lost = np.bincount(document, ~aligned.kept[index], len(texts)) > 0
    index, document = index[~lost[document]], document[~lost[document]]
    offsets = pa.array(_offsets(document, len(texts)))
    lists = pc.take(aligned.links, pa.array(index))
    entries = pc.list_flatten(lists)
    owner = document[np.asarray(pc.list_parent_indices(lists))]
    counted = pa.table({"document": owner, "link": entries.field("link"), "times": entries.field("times")}).group_by(
        ["document", "link"], use_threads=False
    ).aggregate([("times", "sum")]).sort_by("document")
    by_document = pa.array(_offsets(np.asarray(counted["document"]), len(texts)))
    times = counted["times_sum"].combine_chunks()
    total = {name: np.bincount(document, values[index], len(texts)).astype(np.int64)
             for name, values in (("n_a", aligned.n_a), ("n_b", aligned.n_b), ("n_groups", aligned.n_groups))}
    total["n_links"] = np.bincount(np.asarray(counted["document"]), np.asarray(times), len(texts)).astype(np.int64)
    return {name: pa.array(values) for name, values in total.items()} | {
        "groups": pc.binary_join(pa.ListArray.from_arrays(offsets, pc.take(aligned.groups, pa.array(index))), ";"),
        "links": pa.ListArray.from_arrays(by_document, counted["link"].combine_chunks()),
        "times": pa.ListArray.from_arrays(by_document, times),
    }


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with bounded text."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.utf8_length(batch["text"]), 0)))
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_CHARACTERS, "right")))
        yield batch.slice(start, end - start)
        start = end


ALIGNED = "block bigint, doc_id {id}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def align_documents(
    docs: DataFrame, tokenizers: str, a_file: str = "byte_bpe_50k.json", b_file: str = "piece_bpe_32k.model",
    with_groups: bool = False,
) -> DataFrame:
    """Number of tokens, groups and links of each document, how common its links are, and its groups' digest.

    ``n_best`` counts the links that are as common as any of their A token;
    ``count_sum`` adds up in how many documents each link occurs.  With
    ``with_groups`` the groups themselves are a column too.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        pair = TokenizerPair(tokenizers, a_file, b_file)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _blocks(batch):
                found = align_texts(part["text"].to_pylist(), pair)
                groups = found.pop("groups")
                links, times = found.pop("links"), found.pop("times")
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()]
                columns = {"block": pa.array([block] * len(part)), "doc_id": part["doc_id"], **found,
                           "groups_sha256": pa.array(digests, pa.string()), "links": links, "times": times}
                if with_groups:
                    columns["groups"] = groups
                yield pa.RecordBatch.from_pydict(columns)
                block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = ALIGNED.format(id=kind) + ", links array<bigint>, times array<bigint>" + ", groups string" * with_groups
    aligned = materialize(docs.select("doc_id", "text").mapInArrow(align, fields))
    size = _vocabulary_size(tokenizers, b_file)
    return _with_counts(aligned, size).drop("block")


def _vocabulary_size(folder: str, b_file: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, b_file)).get_piece_size()


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each block that hold a link, as far as one batch shows them."""
    for batch in batches:
        block = pc.take(batch["block"], pc.list_parent_indices(batch["links"]))
        counts = pa.table({"block": block, "link": pc.list_flatten(batch["links"])}).group_by(
            ["block", "link"], use_threads=False
        ).aggregate([([], "count_all")]).rename_columns(["block", "link", "documents"])
        yield from counts.to_batches()


def _with_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """Replace ``links`` and ``times`` by ``n_best`` and ``count_sum``."""
    partial = aligned.select("block", "links").mapInArrow(_count_links, "block bigint, link bigint, documents bigint")
    partial = materialize(partial.groupBy("block", "link").agg(F.sum("documents").alias("documents")))
    counts = partial.groupBy("link").agg(F.sum("documents").alias("count"))
    counts = counts.withColumn("a", F.expr(f"link div {b_size}"))
    # An A token has at most as many partners as B has tokens.
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = counts.join(highest, "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    own = partial.select("block", "link").join(counts, "link")

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        links = documents["links"].combine_chunks()
        parents = np.asarray(pc.list_parent_indices(links))
        times = np.asarray(pc.list_flatten(documents["times"].combine_chunks()))
        place = pc.index_in(pc.list_flatten(links), known["link"].combine_chunks())
        count = np.asarray(pc.take(known["count"].combine_chunks(), place))
        best = pc.take(known["best"].combine_chunks(), place).to_numpy(zero_copy_only=False).astype(bool)
        n = len(documents)
        sums = np.zeros((2, n), np.int64)
        np.add.at(sums[0], parents, times * best)
        np.add.at(sums[1], parents, times * count)
        kept = documents.drop_columns(["links", "times"])
        return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    fields = [f for f in aligned.schema.fields if f.name not in ("links", "times")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", n_best bigint, count_sum bigint"
    return aligned.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(look_up, schema)


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment figures of every document; the tokenizers are looked for in ``TOKENIZER_DIR`` by default."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return align_documents(docs, tokenizers or os.environ["TOKENIZER_DIR"])
