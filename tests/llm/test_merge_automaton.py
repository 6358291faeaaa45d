import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from cropsentinel.llm import merge_automaton as automaton


def apply_merges(word, merges):
    """Plain byte-pair encoding: the earliest rule that fits, from left to right, until none does."""
    word = list(word)
    while True:
        ranks = [merges.get(pair, len(merges)) for pair in zip(word, word[1:])]
        if not ranks or min(ranks) == len(merges):
            return word
        best, out, i = min(ranks), [], 0
        while i < len(word):
            if i < len(ranks) and ranks[i] == best and merges.get((word[i], word[i + 1])) == best:
                out.append(word[i] + word[i + 1])
                i += 2
            else:
                out.append(word[i])
                i += 1
        word = out


def test_automaton_equals_merging_on_random_rules():
    rng = random.Random(5)
    for _ in range(60):
        tokens, merges = ["a", "b", "c"], {}
        while len(merges) < 14:
            pair = rng.choice(tokens), rng.choice(tokens)
            if pair[0] + pair[1] not in tokens:
                merges[pair] = len(merges)
                tokens.append(pair[0] + pair[1])
        letters = automaton.byte_characters()
        compiled = automaton.MergeAutomaton(merges, {t: i for i, t in enumerate({*tokens, *letters})})
        for _ in range(150):
            word = "".join(rng.choices("abc", k=rng.randint(1, 14)))
            assert compiled.encode(word) == apply_merges(word, merges), (merges, word)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(automaton.default_tokenizer_path())


def test_documents_match_the_tokenizers_library(spark, library):
    texts = ["", None, "Hello, wörld's 123  x€\n", "a<|endoftext|>B <|startoftext|", "ΣΑΣ İ é \x1cx\x85y\x00z",
             "漢字かな 🙂🙂", "w" * 50_000, "and the " * 20_000, "a", "a"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    encoded = automaton.encode_documents(docs)
    digests = {r.doc_id: r for r in automaton.token_digests(encoded).collect()}
    for row in encoded.collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False)
        decoded = library.decode(want.ids, skip_special_tokens=False)
        assert row.token_ids == want.ids and row.decoded == decoded
        digest = digests[row.doc_id]
        assert digest.n_tokens == len(want.ids)
        assert digest.ids_sha256 == hashlib.sha256(" ".join(map(str, want.ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_stored_ids_decode_without_the_texts(spark, library):
    lists = [(1, [320, 49407, 1125]), (2, []), (3, None), (4, [5, 5])]
    decoded = automaton.decode_documents(spark.createDataFrame(lists, "doc_id long, token_ids array<int>"))
    assert {r.doc_id: r.text for r in decoded.collect()} == {
        i: library.decode(ids or [], skip_special_tokens=False) for i, ids in lists
    }


def test_corpus_matches_the_tokenizers_library(spark, sf_dir, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).collect()}
    for row in automaton.document_tokens(spark, sf_dir).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert automaton.token_digests(automaton.encode_documents(docs)).count() == 0
