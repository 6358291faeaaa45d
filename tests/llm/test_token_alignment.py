"""Alignment of two tokenizers against whole texts encoded and compared token by token."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from cropsentinel.llm.token_alignment import TokenizerPair, align_documents, align_texts, pieces

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files")
FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(FOLDER, *FILES)


@cache
def token_bytes(pair):
    return pair.a_bytes.to_pylist(), pair.b_bytes.to_pylist()


def plain(text, pair):
    """Groups of ids as lists, or None where the tokens' bytes are not those of the text."""
    if not text:
        return None
    a = pair.a.encode(" " + text, add_special_tokens=False).ids
    b = pair.b.encode(text)
    a_bytes, b_bytes = token_bytes(pair)
    if not (b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == (" " + text).encode()):
        return None
    ends = []
    for ids, known in ((a, a_bytes), (b, b_bytes)):
        at, found = 0, []
        for i in ids:
            at += len(known[i])
            found.append(at)
        ends.append(found)
    cuts = set(ends[0]) & set(ends[1])
    sides = []
    for ids, found in zip((a, b), ends):
        groups = [[]]
        for i, end in zip(ids, found):
            groups[-1].append(i)
            groups += [[]] if end in cuts else []
        sides.append(groups[:-1])
    return list(zip(*sides))


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups or [])


def odd_texts():
    draw = random.Random(8)
    parts = ["word", " ", "  ", "\n", " \n ", "don't", "12345", "東京都", "🙂🙃", "<s>", "<|endoftext|>", "\t", " ", "▁",
             "é", "é", "ﬁ", "İ", "...", "=" * 70, "Straße", "\x00", "\x85", "　", "का", "</s>", "<0x41>", "a" * 90]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 12))) for _ in range(400)]
    return texts + [None, "", " ", "  ", "a ", " a", "a  b", "\n", "x\n y", "x  \n  y "]


def test_pieces_align_as_whole_texts(pair):
    texts = odd_texts()
    got = align_texts(texts, pair)
    for i, text in enumerate(texts):
        groups = plain(text, pair)
        assert got["groups"][i].as_py() == written(groups), repr(text)
        links = Counter((a, b) for left, right in groups or [] for a in left for b in right)
        size = len(pair.b_bytes)
        assert {divmod(k, size): n for k, n in zip(got["links"][i].as_py(), got["times"][i].as_py())} == links
        sides = [sum(len(g[s]) for g in groups or []) for s in (0, 1)]
        assert [got[c][i].as_py() for c in ("n_a", "n_b", "n_groups", "n_links")] == [*sides, len(groups or []), links.total()]


def test_pieces_join_to_the_text():
    for text in filter(None, odd_texts()):
        assert "".join(" " + piece for piece in pieces(text)) == " " + text


def test_counts_cover_all_documents(spark, pair):
    texts = odd_texts()[:60] + ["word word 12345", "word word 12345", None, "", "long " * 30_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "again"), (None, "word", "lost")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, links string").repartition(3)
    got = align_documents(docs, FOLDER, with_groups=True).collect()
    links = [Counter((a, b) for left, right in plain(t, pair) or [] for a in left for b in right) for _, t, _ in rows]
    count = Counter(link for doc in links for link in doc)
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    want = Counter()
    for (doc_id, text, _), doc in zip(rows, links):
        groups = written(plain(text, pair))
        best = sum(n for link, n in doc.items() if count[link] == highest[link[0]])
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        want[doc_id, doc.total(), best, sum(n * count[link] for link, n in doc.items()), digest, groups] += 1
    assert Counter((r.doc_id, r.n_links, r.n_best, r.count_sum, r.groups_sha256, r.groups) for r in got) == want


def test_no_documents(spark):
    assert align_documents(spark.createDataFrame([], "doc_id bigint, text string"), FOLDER).count() == 0
