"""The corpus pipeline from documents to packed sequences. All texts are made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    generator = random.Random(2)
    words = "river house morning letter garden window paper market summer doctor bridge winter music kitchen story".split()

    def prose():
        return " ".join(generator.choices(words, k=80)) + "."

    good = [prose() for _ in range(50)]
    junk = ["!!! $$ CLICK >> " * generator.randint(5, 30) + "#" * i for i in range(50)]
    abuse = [f"{prose()} you grumblehead {prose()} you grumblehead" for _ in range(50)]
    copies = [good[0], good[0].upper(), None]
    texts = [*good, *junk, *abuse, *copies]
    docs = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    labels = [(i, int(not 50 <= i < 100), int(100 <= i < 150)) for i in range(150)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in pieces}
    assert len(ids & set(range(50))) == 50 and not ids & set(range(50, 150))
    for doc_id in ids:
        own = sorted((r["start"], r["length"]) for r in pieces if r["doc_id"] == doc_id)
        assert all(start + length == following for (start, length), (following, _) in zip(own, own[1:])) and own[0][0] == 0
