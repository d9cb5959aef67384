"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline


def test_texts_that_share_four_fifths_of_their_passages_are_near_duplicates(spark, documents):
    words = [f"w{i}" for i in range(360)]
    texts = [" ".join(words[:300]), " ".join(words), " ".join(words[:200] + [f"own{i}" for i in range(100)])]
    kept = corpus_pipeline.keep_one_of_similar(spark, documents(texts), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]
