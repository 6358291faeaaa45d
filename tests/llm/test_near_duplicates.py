import random

import numpy as np
import pytest

from cropsentinel.llm import near_duplicates as near
from cropsentinel.llm.components import connected_components


def shingles(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def brute_force(rows, similar=80):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def result(docs):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicate_groups(docs).collect()}


def edited(rng, words, share):
    return [rng.choice("abcdefghij") + str(rng.randrange(999)) if rng.random() < share else w for w in words]


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    rows, i = [], 0
    for size in (150, 30, 6, 2, 2, 1):
        original = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([60, 200]))]
        for _ in range(size):
            rows.append((i, " ".join(edited(rng, original, rng.uniform(0, 0.16)))))
            i += 1
    # A chain, where each link is similar and the ends are not.
    words = [f"c{k}" for k in range(100)]
    for k in range(12):
        rows.append((i, " ".join(words[8 * k % 90:] + [f"d{j}" for j in range(8 * k)])))
        i += 1
    odd = [None, "", " \n", "one", "One", "two words", "TWO\twords", "two words two words", "x " * 60_000, "x x", "É a", "é a"]
    rows += [(1000 + k, t) for k, t in enumerate(odd)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, component long")
    want = brute_force(rows)
    assert result(docs) == want
    assert sorted(r.doc_id for r in near.drop_near_copies(docs).collect()) == sorted(i for i, w in want.items() if w[2])


def test_requests_grow_with_a_family_that_does_not_link(spark):
    rng = random.Random(8)
    original = [f"w{i}" for i in range(200)]
    asked = []
    for size in (200, 400):
        around = spark.createDataFrame([(c, d, 200, d) for c in range(3) for d in range(3, size)],
                                       "centre long, doc long, n_shingles long, component long")
        asked.append(near.rest_requests(around).count())
    assert asked[1] < 2.2 * asked[0]
    texts = [(i, " ".join(edited(rng, original, 0.12))) for i in range(120)]
    assert result(spark.createDataFrame(texts, "doc_id long, text string")) == brute_force(texts)


def test_blocks_of_any_size_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 7)
    monkeypatch.setattr(near, "BLOCK_SEQUENCES", 900)
    rng = random.Random(9)
    original = [f"w{i}" for i in range(120)]
    texts = [(i, " ".join(edited(rng, original, rng.uniform(0.02, 0.14)))) for i in range(90)]
    assert result(spark.createDataFrame(texts, "doc_id long, text string")) == brute_force(texts)


def test_longer_sequences_keep_lightly_edited_texts(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [w + "x" * (i % 20 == 10) for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words[:98])), (4, "one two three"), (5, "one  Two three"),
            (6, "two three"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda n: sorted(r.doc_id for r in near.drop_near_copies(docs, words=n).collect())
    assert kept(2) == [1, 4, 6, 7]
    assert kept(5) == [1, 2, 4, 6, 7]


def test_near_copies_without_an_id_go(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join([*words, "more"]), " ".join(["less", *words]), "something else"]
    docs = spark.createDataFrame([(None, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3])], "doc_id long, text string")
    assert {r.text for r in near.drop_near_copies(docs).collect()} == {texts[1], texts[3]}


def test_documents_equal_brute_force(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    assert result(docs) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**16, (1, near.CHUNKS, near.CHUNK))
    for _ in range(200):
        other = values.copy()
        places = rng.permutation(near.CHUNKS * near.CHUNK)[: 2 * near.CHUNKS - 1]
        other.reshape(-1)[places] += 1
        assert ((values != other).sum(2) <= 1).any()


@pytest.mark.parametrize("seed", range(2))
def test_components_equal_search(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(20)] + [(7, 7)]
    least = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == least


def test_empty_table(spark):
    assert near.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
