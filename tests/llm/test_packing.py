"""Packing: ids as the tokenizer gives them, no gaps, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regionlens.llm.packing import OpenSequences, byte_bpe_encoder, packed_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "\n\n  x", "It's the end<|endoftext|>and  more ", "Été ñandú 漢字 🙂‍🙂", "a" * 3000,
             "1234567 $$$ ###\t\r\n", "İ▁ ﬁ", "don't  WON'T 'tis"]


@pytest.fixture(scope="module")
def original():
    return Tokenizer.from_file(TOKENIZER)


def test_ids_equal_the_original_tokenizer(original):
    encode = byte_bpe_encoder(TOKENIZER)
    for text in ODD_TEXTS:
        assert encode(text).tolist() == original.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    open_sequences = OpenSequences(10, limit=2)
    assert [open_sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [open_sequences.place(n) for n in (6, 8, 9, 4)] == [(2, 0), (3, 0), (4, 0), (2, 6)]


def test_pieces_cover_documents_and_sequences(spark, original):
    rng = random.Random(2)
    words = ["the", "quick", "brown", "fox", "of", "Überraschung", "\n"]
    texts = [*ODD_TEXTS, None] + [" ".join(rng.choices(words, k=rng.choice([3, 90, 400, 2500]))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, task string")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packed_pieces(docs, TOKENIZER).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    total = 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*original.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert [r.start for r in own] == np.r_[0, np.cumsum([r.length for r in own])[:-1]].tolist()
        assert all(r.length == 1024 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 1024
    assert len(sequences) <= total / 1024 * 1.02 + 1


def test_empty_table(spark):
    assert packed_pieces(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


def test_groups_share_no_sequence(spark):
    rng = random.Random(3)
    groups = {i: rng.choice(["de", "en", None]) for i in range(300)}
    docs = spark.createDataFrame([(i, "word " * rng.randrange(900), g) for i, g in groups.items()],
                                 "doc_id long, text string, lang string")
    packed = packed_pieces(docs, TOKENIZER, apart="lang")
    assert packed.columns == [*packed_pieces(docs, TOKENIZER).columns, "lang"]
    sequences = defaultdict(list)
    for row in packed.collect():
        assert row.lang == groups[row.doc_id]
        sequences[row.sequence_id].append((row.offset, row.length, row.lang))
    for parts in sequences.values():
        parts.sort(key=lambda part: part[0])
        assert [offset for offset, _, _ in parts] == [sum(p[1] for p in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= 1024 and len({p[2] for p in parts}) == 1
