import collections

import pytest

from cropsentinel.llm import mixing


def highest_quotients(votes, blocks):
    seats = dict.fromkeys(votes, 0)
    for _ in range(blocks):
        best = min(votes, key=lambda k: (-votes[k] / (2 * seats[k] + 1), k))
        seats[best] += 1
    return seats


@pytest.mark.parametrize("blocks", [0, 1, 7, 100, 1003])
def test_apportionment_equals_seat_by_seat_award(spark, blocks):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 1.0, "e": 24.0, "f": 0.0}
    shares = spark.createDataFrame(list(votes.items()), "source string, target double")
    got = {r.source: r.seats for r in mixing.apportion(shares, blocks).collect()}
    assert got == highest_quotients(votes, blocks)


def reshare(sizes, weights, total, repeats):
    targets, free = dict.fromkeys(sizes, 0.0), set(sizes)
    while free:
        level = (total - sum(targets[s] for s in sizes if s not in free)) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > repeats * sizes[s]}
        if not over:
            return targets | {s: level * weights[s] for s in free}
        targets |= {s: float(repeats * sizes[s]) for s in over}
        free -= over
    return targets


def test_targets_and_words_taken(spark):
    sizes = {"a": (10, 300), "b": (40, 200), "c": (100, 400), "d": (5, 50), None: (7, 90)}
    rows, i = [("", "a", -1), (None, "b", -2)], 0
    for source, (words, count) in sizes.items():
        for _ in range(count):
            rows.append(("w " * words, source, i))
            i += 1
    docs = spark.createDataFrame(rows, "text string, source string, doc_id long").selectExpr("*", "'x' as target", "1 as size")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    totals = {s: w * n for s, (w, n) in sizes.items()}
    weights = dict(zip(sizes, [3, 1, 2, 3, 1]))
    want = reshare(totals, weights, 1.5 * sum(totals.values()), 2)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert all(r.target == pytest.approx(want[source]) and r.source_size == totals[source] for r in own)
        assert sum(r.taken for r in own) == pytest.approx(want[source], rel=0.03, abs=40)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in got}

    corpus = mixing.take_mix(docs)
    assert corpus.columns == docs.columns
    texts = {i: text for text, _, i in rows}
    written = corpus.collect()
    assert all(r.text == texts[r.doc_id] for r in written)
    for source in sizes:
        words = sum(len(r.text.split()) for r in written if r.source == source)
        assert abs(words - sum(r.taken for r in got if r.source == source)) <= sizes[source][0] / 2
    # Only documents that the mix takes in part can differ.
    copies = collections.Counter(r.doc_id for r in written)
    assert all(copies[r.doc_id] in (r.taken // max(r.size, 1), -(-r.taken // max(r.size, 1))) for r in got)


def test_long_documents_are_written_whole_and_shares_hold(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', cast(200 + id * 37 % 3000 as int)) as text", "'a' as source")
    want = mixing.mix_sources(docs, total_share=0.4).agg({"taken": "sum"}).first()[0]
    written = mixing.take_mix(docs, total_share=0.4).collect()
    sizes = [len(r.text.split()) for r in written]
    assert sizes == [200 + r.doc_id * 37 % 3000 for r in written]
    assert abs(sum(sizes) - want) <= 1600


@pytest.mark.parametrize("words, share", [(1, 0.3), (1, 0.5), (4, 0.3)])
def test_very_short_texts_reach_their_target(spark, words, share):
    docs = spark.range(60_000).selectExpr("id as doc_id", f"repeat('w ', {words}) as text", "'a' as source")
    taken = mixing.mix_sources(docs, total_share=share).agg({"taken": "sum"}).first()[0]
    assert taken == pytest.approx(share * words * 60_000, rel=0.02)


def test_documents_without_an_id_are_mixed_like_others(spark):
    docs = spark.range(400).selectExpr("if(id % 2 = 0, id, null) as doc_id", "repeat(concat('w', id, ' '), 20 + id % 7) as text", "'a' as source")
    half = mixing.take_mix(docs, total_share=0.5).selectExpr("doc_id is null as missing", "size(split(trim(text), ' ')) n")
    words = {r.missing: r.n for r in half.groupBy("missing").agg({"n": "sum"}).toDF("missing", "n").collect()}
    assert sum(words.values()) == pytest.approx(0.5 * 400 * 23, rel=0.05)
    assert words[True] > 0.3 * sum(words.values())


def test_empty_and_wordless_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [r.taken for r in mixing.mix_sources(blank).collect()] == [0, 0]
    assert mixing.take_mix(blank).count() == 0
