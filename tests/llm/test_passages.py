"""Repeated passages against a plain search over all windows."""

import random
import re

import pytest

from regionlens.llm.passages import COVER, PERIOD, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plainly(rows, window):
    """(n_words, n_removed, kept words) per id, by comparing every window."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    return out


def removed(spark, rows, window, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    return {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or ""))
            for r in remove_repeated_passages(docs, window).collect()}


def test_cover_reaches_every_shift():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_search(spark, seed):
    rng = random.Random(seed)
    pool = [f"w{i}" for i in range(400)]
    passages = [rng.choices(pool, k=rng.randint(15, 60)) for _ in range(8)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else rng.choices(pool, k=rng.randint(1, 40))
        rows.append((doc_id, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(100 + i, rows[5][1]) for i in range(5)]
    rows.append((200, " ".join(["same"] * 90)))
    assert removed(spark, rows, 20) == plainly(rows, 20)


def test_odd_rows(spark):
    long = " ".join(f"a{i}" for i in range(30))
    rows = [(1, None), (2, ""), (3, " \n "), (4, long), (4, long), (5, "x " + long + "\ny"), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(remove_repeated_passages(docs).collect(), key=lambda r: (r.doc_id or 0, r.text or ""))
    assert [(r.doc_id, r.text, r.n_words, r.n_removed) for r in got] == [
        (None, long, 30, 0), (1, None, 0, 0), (2, "", 0, 0), (3, " \n ", 0, 0),
        (4, long, 30, 0), (4, long, 30, 0), (5, "x y", 32, 30)]


def test_white_space_of_kept_words_and_other_columns_stay(spark):
    shared = " ".join(f"s{i}" for i in range(25))
    rows = [(1, shared, 7, "a"), (2, f"one  two\n{shared}\nthree\tfour ", 8, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, places string")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[2].text == "one  two\nthree\tfour " and got[2].places == "b"
    assert (got[2].n_words, got[2].n_removed) == (29, 25)
    assert got[1].text == shared


def test_other_columns_of_any_name_and_type(spark):
    shared = " ".join(f"s{i}" for i in range(25))
    rows = [(1, shared, 9, "t", {"a": 1}, None), (2, f"one {shared} two", 9, "t", None, "x")]
    docs = spark.createDataFrame(
        rows, "id long, body string, doc_id int, text string, others map<string,int>, `a.b` string")
    cut = remove_repeated_passages(docs, id_col="id", text_col="body")
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted(map(tuple, cut.collect()), key=lambda r: r[0]) == [
        (1, shared, 9, "t", {"a": 1}, None, 25, 0), (2, "one two", 9, "t", None, "x", 27, 25)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
