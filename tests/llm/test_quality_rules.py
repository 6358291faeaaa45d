import re

import numpy as np
import pytest

from cropsentinel.llm import quality_rules as rules
from cropsentinel.llm.boosting import fit_boosted_trees


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered)]


def test_counts_equal_a_plain_version(spark, sf_dir):
    rng = np.random.default_rng(1)
    texts = ["", None, " \t\n", "a\n a\na\n\na", "é ü # x", "a a a a a", "a a a a a a", "x|y\n" * 40]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "é ", "$ "], 30)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r[0]: list(r[1:6]) for r in rules.document_counts(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 3))
    y = (x[:, 0] + 0.5 * np.sin(3 * x[:, 1]) + 0.3 * rng.normal(size=4000) > 0).astype(int)
    trees = fit_boosted_trees(x[:3000], y[:3000], monotonic={0: 1, 2: -1})
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
    for column, sign in ((0, 1), (2, -1)):
        line = np.repeat(x[:50], 40, 0)
        line[:, column] = np.tile(np.linspace(-4, 4, 40), 50)
        assert (sign * np.diff(trees.probability(line).reshape(50, 40), axis=1) >= -1e-12).all()


def test_held_out_documents_are_judged_like_their_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = rules.judge_documents(docs, labels.filter("doc_id % 2 = 0"))
    rows = judged.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed").select("kept", "quality").collect()
    right = np.mean([r.kept == bool(r.quality) for r in rows])
    clean_kept = np.mean([r.kept for r in rows if r.quality])
    assert right > 0.95 and clean_kept > 0.98, (right, clean_kept)


def test_without_labels_only_the_fixed_rules_drop(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, " ".join(f"w{i}" for i in range(20))), (3, "a b c d e f " * 9), (4, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in rules.judge_documents(docs, labels).collect()} == {1: False, 2: True, 3: False, 4: False}
    assert rules.judge_documents(docs.limit(0), labels).count() == 0
