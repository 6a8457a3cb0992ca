"""SentencePiece coding: exact round trips and the best of all segmentations."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from regionlens.llm.pieces import PieceCoder, encode, with_decoded

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "Hello  world", " a ▁ b\n\tc ", "漢字🙂é\x00", "x" * 5000, "Größe naïve"]


@pytest.fixture(scope="module")
def coder():
    return PieceCoder(MODEL)


def test_best_of_all_segmentations(coder):
    model = SentencePieceProcessor(model_file=MODEL)
    ranks = {model.id_to_piece(i).replace("▁", " "): -model.get_score(i) for i in range(259, model.get_piece_size())}

    def best(word):
        """Fewest pieces, then the lowest sum of ranks."""
        if not word:
            return 0, 0.0
        rest = [(ranks[word[:n]], best(word[n:])) for n in range(1, len(word) + 1) if word[:n] in ranks]
        return min((pieces + 1, total + rank) for rank, (pieces, total) in rest)

    for word in (" hello", " tokenize", " worlds", " ungewöhnlich", " xylophones"):
        found = [ranks[coder.text_of[i].decode()] for i in coder.segment(word)]
        assert (len(found), sum(found)) == best(word)


def test_never_more_ids_than_merging_gives(spark, coder, sf001):
    model = SentencePieceProcessor(model_file=MODEL)
    words = {w for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()
             for w in (r.text or "").split() if "▁" not in w}
    merged = {w: model.encode(w) for w in words}
    same = sum(coder.encode(w) == ids for w, ids in merged.items())
    assert all(len(coder.encode(w)) <= len(ids) for w, ids in merged.items()) and same > len(words) / 2


def test_round_trip(spark, coder):
    assert [coder.decode(coder.encode(t)) for t in TEXTS] == TEXTS
    texts = [*TEXTS, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in with_decoded(encode(docs, MODEL), MODEL).collect()}
    assert [got[i].text for i in range(len(texts))] == texts and got[len(TEXTS)].ids is None
    assert encode(docs.limit(0), MODEL).count() == 0
