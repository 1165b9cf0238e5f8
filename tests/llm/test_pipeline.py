"""The way from documents to packed sequences, over made-up texts."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiklmnorst", k=5)) for _ in range(n))


def test_toxic_texts_and_copies_go_and_all_others_are_packed(spark, tmp_path):
    texts = {k: words(k, 60) + "." for k in range(200)}
    toxic = set(range(0, 200, 4))
    for k in toxic:
        texts[k] += f" you {words(k + 1000, 1)} scoundrel."
    texts[201] = texts[1].replace(" ", "  ", 1)  # equal but for a space, and longer, so it stays
    texts[203] = texts[3] + " end"
    texts[204], texts[205] = "", None
    docs = [(k, t, "en", "web") for k, t in texts.items()]
    spark.createDataFrame(docs, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k in toxic)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept == set(texts) - toxic - {1, 203} - {205}  # the empty texts are copies of each other
