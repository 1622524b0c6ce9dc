def test_stages_keep_columns_and_take_effect(spark, folder):
    import corpus_pipeline as pipeline
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).cache()
        assert out.schema.names == docs.schema.names, name
        assert 0 < out.count() <= docs.count(), name
        docs = out
    assert docs.count() < before
    assert pipeline.run(spark, folder).count() > 0


def test_texts_keep_their_layout_around_cut_passages(spark, prose):
    import corpus_pipeline as pipeline
    code = "def f(x):\n    if x:\n\treturn  1\n"
    texts = [prose(30, 1), f"Title\n\n{prose(30, 1)}\n\n{code}", f"  one {prose(30, 1)}\n    two\n", f"{code}\n{prose(30, 1)}", prose(30, 1), code]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: texts[0], 1: f"Title\n\n{code}", 2: "  one\n    two\n", 3: code.rstrip(), 5: code}
