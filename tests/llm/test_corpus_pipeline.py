import corpus_pipeline


def test_stages_pass_documents_on(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).checkpoint()
        assert docs.dtypes == columns, name
        assert 0 < docs.count() <= 2 * before
    assert docs.select("text").distinct().count() > 0.3 * before


def test_stages_leave_other_columns_alone(spark):
    names = ["_id", "_key", "_copy", "key_", "Own_", "digest_", "kept", "size"]
    # Long enough for the mix, which deals words in blocks.
    one, other = (" ".join(f"{w}{i}" for i in range(400)) for w in ("a", "b"))
    texts = [one, one, other, None]
    docs = spark.createDataFrame(
        [(i, t, "web", *range(len(names))) for i, t in enumerate(texts)],
        "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names),
    )
    for stage in (corpus_pipeline.keep_one_of_equal_texts, corpus_pipeline.keep_one_of_similar_texts, corpus_pipeline.mix_by_source):
        docs = stage(spark, docs, "").checkpoint()
        rows = docs.collect()
        assert rows and all(tuple(r)[3:] == tuple(range(len(names))) for r in rows), stage.__name__


def test_run_returns_the_tokenized_corpus(spark, sf_dir):
    corpus = corpus_pipeline.run(spark, sf_dir)
    assert corpus.columns == ["doc_id", "token_ids", "decoded"]
    assert corpus.filter("size(token_ids) > 0").count() > 0
