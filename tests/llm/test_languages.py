from itertools import product

import numpy as np

from cropsentinel.llm import languages


def test_best_sequences_equal_trying_all():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1, 6])
    scores = rng.normal(0, 3, (lengths.sum(), 3))
    got, start = languages.best_sequences(scores, lengths, 2.0), 0
    for n in lengths:
        part = scores[start:start + n]
        value = lambda way: sum(part[i, k] for i, k in enumerate(way)) - 2.0 * sum(a != b for a, b in zip(way, way[1:]))
        best = max(product(range(3), repeat=int(n)), key=value)
        assert np.isclose(value(got[start:start + n]), value(best))
        start += n


def test_mixed_text_and_odd_texts(spark):
    """The training texts are made up: two Latin languages and a Cyrillic one."""
    rng = np.random.default_rng(1)
    words = {"xx": ["the", "thing", "other", "with"], "yy": ["der", "schau", "nicht", "zug"], "zz": ["это", "слово", "дом"]}
    rows = [(i * 3 + k, " ".join(rng.choice(words[x], 40)), x) for i in range(30) for k, x in enumerate(words)]
    train = spark.createDataFrame([*rows, (998, None, "xx"), (999, "what", None)], "doc_id long, text string, lang string")
    model = languages.fit_language_model(train)
    assert model.languages == ["xx", "yy", "zz"]
    mixed = "the other thing with the thing " * 3 + "der zug nicht schau " * 3 + "это дом слово"
    texts = [mixed, "это 12", None, "", "12 !?", "漢字", "der zug " * 30_000, "the", "the"]
    docs = spark.createDataFrame([(i, t, "no") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in languages.label_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(9)] == ["xx", "zz", "und", "und", "und", "xx", "yy", "xx", "xx"]
    assert [(s.lang, s.first, s.end) for s in got[0].spans] == [("xx", 0, 18), ("yy", 18, 30), ("zz", 30, 33)]
    assert got[5].score == 0 and 0 < got[0].score < 1
    assert languages.label_languages(docs.limit(0), model).count() == 0


def test_held_out_documents_are_recognized(spark, data_root):
    sf = f"{data_root}/sf0.01"
    rows = languages.document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet"), "doc_id")
    rows = rows.filter("held_out and text rlike '[a-z]'").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_nothing_to_learn_from(spark, tmp_path):
    spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert languages.document_languages(spark, str(tmp_path)).first().lang_pred == "und"
