import random

import pytest

from shardline.llm import lengths, toxicity


def test_toxic_words_are_learnt_and_found(spark, prose):
    rng = random.Random(4)

    def text(i, bad):
        words = prose(60, i).split()
        for _ in range(3 * bad):
            words.insert(rng.randrange(60), rng.choice(["grumblefax", "snorkwit", "blatherpod"]))  # made-up insults
        return " ".join(words)
    rows = [(i, text(i, i % 4 == 0), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None, None), (9000, "", None), (1, rows[1][1], None)], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    assert len(scored) == 603
    held_out = [r for r in scored if r.doc_id and 400 <= r.doc_id < 600]
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in held_out) >= 0.97 * len(held_out)
    assert all(r.toxicity < 0.5 for r in scored if not r.text)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 440 <= kept.count() <= 465


def test_long_texts_are_judged_by_their_densest_stretch(spark, prose):
    insults = "grumblefax snorkwit blatherpod"  # made up for the test
    rows = [(i, prose(60, i) + f" {insults} {prose(9, i)}" * (i % 4 == 0)) for i in range(400)]
    scattered = " ".join(f"{prose(3000, 500 + k)} snorkwit" for k in range(10))
    rows += [(1000, scattered), (1001, f"{prose(15000, 600)} {insults} {insults} {prose(15000, 601)}")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    clean, toxic = scored.where("doc_id >= 1000").orderBy("doc_id").collect()
    assert clean.toxicity < 0.5 <= toxic.toxicity


def test_texts_with_a_common_footer_all_train(spark, prose):
    footer = "https://example.org/an/address/longer/than/any/word"
    rows = [(i, f"{prose(60, i)} {'grumblefax snorkwit ' * (i % 4 == 0)}{footer}") for i in range(400)]  # made-up insults
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).first().toxicity < 0.5
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_histogram_answers_every_limit(spark, prose):
    texts = [None, "", "one", "one", prose(30, 1), prose(30, 1), prose(700, 2), prose(5000, 3)]
    encoding = lengths.load_encoding()
    sizes = sorted(len(encoding.encode_ordinary(t or "")) for t in texts)
    got = lengths.length_histogram(lengths.encoded_lengths(spark.createDataFrame([(t,) for t in texts], "text string"))).collect()
    assert sorted(r.n_tokens for r in got) == sorted(set(sizes))
    for r in got:
        longer = [s for s in sizes if s >= r.n_tokens]
        assert (r.n_docs, r.docs_at_least, r.tokens_at_least) == (sizes.count(r.n_tokens), len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(s, r.n_tokens) for s in sizes)
        assert r.share_below == pytest.approx(1 - len(longer) / len(sizes))
    assert lengths.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def test_long_runs_of_white_space_are_encoded(spark):
    texts = spark.createDataFrame([(" " * 2_000_000 + "x",), ("\n \t" * 500_000,)], "text string")
    assert [r.n_tokens for r in lengths.encoded_lengths(texts).collect()] == [2_000_001, 1_500_000]
