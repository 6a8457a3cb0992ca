"""The corpus pipeline keeps clean documents and acts on the others."""

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


def test_stages(spark):
    import corpus_pipeline

    texts = {i: " ".join(f"word{chr(97 + (i * 7 + j) % 26)}{chr(97 + i)}{chr(97 + j % 26)}{chr(97 + j // 26)}"
                         for j in range(80)) for i in range(6)}
    shared = texts[0]
    texts |= {10: shared, 11: None, 12: "123 456", 13: texts[5] + " and then " + texts[1][::-1]}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        docs = after
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {0, 1, 2, 3, 4, 5, 13}
    assert all(kept[i].text == texts[i] for i in range(6))
    assert kept[13].text.startswith("and then ") and kept[13].n_chars == len(kept[13].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(kept)


def test_documents_without_any_language(spark, tmp_path):
    import corpus_pipeline

    texts = ["One text of a few words.", "Ein anderer Text.", "漢字", "123 456", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.STAGES[0][1](spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(0, None), (1, None), (2, None)}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2}


def test_sequences_hold_the_language_that_the_text_is_written_in(spark, tmp_path):
    import corpus_pipeline

    # Texts and labels are made up for the test: 40 lacks a label, 41 has a wrong one.
    words = {"en": "the house and with water from they would have which through night",
             "de": "der und nicht wasser haus durch werden eine auch nacht zwischen schon"}
    rng = random.Random(5)
    written = {i: ("en", "de")[i % 2] for i in range(42)}
    given = written | {40: None, 41: "en"}
    docs = spark.createDataFrame(
        [(i, " ".join(rng.choices(words[lang].split(), k=60)), given[i], "s", 0) for i, lang in written.items()],
        "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.lang for r in packed} == written
    languages = {(r.sequence_id, written[r.doc_id]) for r in packed}
    assert len(languages) == len({sequence for sequence, _ in languages}) > 1
