"""Language identification: sums over segmentations, held-out accuracy, odd rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionlens.llm.language import UNSEEN_CHARACTER, Segmenter, learn_languages, smallest_hashes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sum_equals_listing_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "ba", "▁a", "aba"]
    table = np.array([[0.2, 0.1, 0.15, 0.05, 0.1, 0.3, 0.1]])

    def total(word):
        if not word:
            return 1.0
        unseen = UNSEEN_CHARACTER * total(word[1:]) if word[0] not in pieces else 0.0
        return unseen + sum(table[0, i] * total(word[len(p):]) for i, p in enumerate(pieces) if word.startswith(p))

    segmenter = Segmenter(pieces, table)
    words = ["a", "abab", "x", "babaab", "abxxa"]
    for word, (score,) in zip(words, segmenter.log_scores(words)):
        assert math.isclose(score, math.log(total("▁" + word)))
        used = list(segmenter.expected(word, 0))
        assert math.isclose(sum(share * len(pieces[p]) for p, share in used), len(word) + 1 - word.count("x"))


@pytest.fixture(scope="module")
def learned(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return learn_languages(spark, docs.where(~held_out), VOCABULARY, 100), docs.where(held_out)


def test_held_out_accuracy(learned):
    model, held_out = learned
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))
    assert model.predict(held_out).where("lang is not null").agg(right).first()[0] >= 0.97


def test_odd_rows(spark, learned):
    model, _ = learned
    texts = [None, "", " 12 ²½ !?", "the", "der " * 300_000, "漢字"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, score int")
    got = [(r.lang_pred, r.score) for r in model.predict(docs.coalesce(1)).collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[3][0] == "en" and got[4] == ("de", 1.0)
    assert got[5][0] in model.languages and 0 <= got[5][1] <= 1
    nothing = learn_languages(spark, docs.withColumns({"doc_id": F.lit(1), "lang": F.lit(None).cast("string")}), VOCABULARY)
    assert {r.lang_pred for r in nothing.predict(docs).collect()} == {"und"}


def test_sample_holds_the_smallest_hashes_of_each_language(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, "fr").otherwise("de").alias("lang"))
    by_hash = docs.withColumn("h", F.xxhash64("doc_id")).orderBy("h", "doc_id").collect()
    expected = {r.doc_id for lang in ("de", "fr") for r in [r for r in by_hash if r.lang == lang][:50]}
    got = [r.doc_id for r in smallest_hashes(docs, 50).collect()]
    assert len(got) == 80 and set(got) == expected
