import numpy as np

from cropsentinel.llm import quality_network as quality


def test_held_out_documents_are_scored_like_their_labels(spark, data_root):
    sf = f"{data_root}/sf0.1"
    scored = quality.document_quality(spark, sf).join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id")
    rows = scored.filter("held_out").select("score", "quality", "predicted").collect()
    score, good = np.array([r.score for r in rows]), np.array([r.quality for r in rows]) == 1
    assert (score[good][:, None] > score[~good][None]).mean() > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert np.mean([r.predicted for r in rows if r.quality]) > 0.98
    # The probabilities are honest: on average they equal the share of good documents.
    assert abs(score.mean() - good.mean()) < 0.03


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 3), (2, "", 3), (3, "a " * 200_000, 3), (4, "x y", 3), (4, "x y", 3)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    network = quality.fit_quality_network(docs, labels)
    rows = quality.score_documents(docs, network).collect()
    assert len(rows) == 5 and len({r.score for r in rows}) == 1 and 0 < rows[0].score < 1
    assert quality.score_documents(docs.limit(0), network).count() == 0
    assert quality.drop_poor_documents(docs, labels).count() == 5


def test_each_row_is_judged_by_its_own_text(spark):
    good, poor = "a calm and careful report about the river", "win $$$ click click now"
    rows = [(i, (good if i % 2 else poor) + f" {i % 7}") for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    odd = [(1, f"{poor} 0"), (None, f"{poor} 1"), (None, f"{good} 0"), (2, f"{good} 1")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "doc_id long, text string, _poor int, score int")
    kept = quality.drop_poor_documents(docs, labels)
    assert kept.dtypes == docs.dtypes
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t in rows + odd if t.startswith(good))


def test_words_in_like_surroundings_have_like_vectors():
    known = {"cat": 0, "dog": 1, "sum": 2}
    texts = ["a cat eats fish now", "a dog eats fish now", "the sum equals seven here"] * 3
    v = quality.context_sums(texts, known)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    assert v[0] @ v[1] > 0.99 > 0.6 > v[0] @ v[2]
