"""Language identification by piece probabilities, over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A
word can be cut into pieces in many ways; a forward pass sums the probabilities
of all of them, so no single tokenisation decides.  A text's score in a language
is the product over its words, and the best language wins.

The probabilities are learned by expectation maximisation: pieces are counted in
proportion to the segmentations that use them, again with the new
probabilities.  Counting runs in tasks; only tables of (language, piece), whose
size the vocabulary bounds, reach the driver.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regionlens.llm.components import saved
from regionlens.llm.words import slices

UNKNOWN = "und"
# A word is a run of letters; longer runs are cut, so that probabilities stay above 0.
LETTERS = re.compile(r"[^\W\d_]{1,30}")
# Of a character that no piece covers, and what a piece counts at least.
UNSEEN_CHARACTER = 1e-8
LEAST_COUNT = 0.05
KNOWN_WORDS = 400_000
# Words scored in one pass: bounds its arrays.
TOGETHER = 10_000
# Parts of a language whose ids are ranked apart when its sample is chosen.
GROUPS = 16


def vocabulary(path: str) -> list[str]:
    """The lower-case pieces of letters of a SentencePiece file; ``▁`` begins a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == p.lower() and p.removeprefix("▁").isalpha() or p == "▁")


class Segmenter:
    """Sums over the segmentations of words into pieces."""

    def __init__(self, pieces: list[str], probabilities: np.ndarray):
        """``probabilities``: a row for each language."""
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lengths = np.array([len(piece) for piece in pieces], np.int64)
        self.tables = [row.tolist() for row in probabilities]
        # By piece; the last row is that of a character without one.
        self.weights = np.vstack([probabilities.T, np.full(len(probabilities), UNSEEN_CHARACTER)])

    def found(self, word: str) -> list[tuple[int, int, int]]:
        """(start, end, piece) of all pieces in the word, -1 for a character
        that isn't one, in the order of their ends."""
        out, single = [], 0
        for last, piece in self.automaton.iter(word):
            length = int(self.lengths[piece])
            # The shortest piece comes last at its end; characters without one lie between.
            while single < last:
                out.append((single, single + 1, -1))
                single += 1
            out.append((last + 1 - length, last + 1, piece))
            if length == 1:
                single = last + 1
        out += [(at, at + 1, -1) for at in range(single, len(word))]
        return out

    def log_scores(self, words: list[str]) -> np.ndarray:
        """Log-probabilities of the words (letters only): a row for each word, a
        column for each language.  One forward pass advances all words together,
        character by character."""
        # No piece holds a ▁ but at its start, so none crosses into the next word.
        joined = "▁" + "▁".join(words)
        last, pieces = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), np.int64).reshape(-1, 2).T
        ends, lengths = last + 1, self.lengths[pieces]
        alone = np.ones(len(joined) + 1, bool)
        alone[0] = False
        alone[ends[lengths == 1]] = False
        alone = np.flatnonzero(alone)
        ends, lengths = np.r_[ends, alone], np.r_[lengths, np.ones(len(alone), np.int64)]
        pieces = np.r_[pieces, np.full(len(alone), -1)]

        sizes = np.array([len(word) + 1 for word in words])
        starts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)[ends - 1]
        reached = ends - starts[word]
        order = np.argsort(reached * len(words) + word)
        word, reached, lengths, pieces = word[order], reached[order], lengths[order], pieces[order]
        forward = np.zeros((sizes.max() + 1, len(words), self.weights.shape[1]))
        forward[0] = 1.0
        levels = np.searchsorted(reached, np.arange(1, len(forward) + 1))
        for end, (low, high) in enumerate(zip(levels[:-1], levels[1:]), 1):
            own = word[low:high]
            heads = np.flatnonzero(np.diff(own, prepend=-1))
            steps = forward[end - lengths[low:high], own] * self.weights[pieces[low:high]]
            forward[end, own[heads]] = np.add.reduceat(steps, heads)
        return np.log(np.maximum(forward[sizes, np.arange(len(words))], 1e-300))

    def expected(self, word: str, language: int) -> Iterator[tuple[int, float]]:
        """How often each piece is used, on average over the segmentations."""
        word = "▁" + word
        found, table = self.found(word), self.tables[language]
        forward, backward = [1.0] + [0.0] * len(word), [0.0] * len(word) + [1.0]
        weights = [table[piece] if piece >= 0 else UNSEEN_CHARACTER for _, _, piece in found]
        for (start, end, _), weight in zip(found, weights):
            forward[end] += forward[start] * weight
        for (start, end, _), weight in sorted(zip(found, weights), key=lambda x: -x[0][0]):
            backward[start] += backward[end] * weight
        total = max(forward[-1], 1e-300)
        for (start, end, piece), weight in zip(found, weights):
            if piece >= 0:
                yield piece, forward[start] * weight * backward[end] / total


def _words(text: str | None) -> list[str]:
    return [w for w in LETTERS.findall(text.lower()) if w.isalpha() or any(c.isalpha() for c in w)] if text else []


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        counts: Counter = Counter()
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            counts.update((lang, word) for word in _words(text))
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([k[0] for k in counts], pa.string()), "word": pa.array([k[1] for k in counts], pa.string()),
            "n": pa.array(list(counts.values()), pa.int64())})


def _piece_counts(pieces: list[str], languages: list[str], probabilities: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(pieces, probabilities)
        totals = np.zeros(probabilities.shape)
        for batch in batches:
            for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "word", "n"))):
                language = languages.index(lang)
                for piece, share in segmenter.expected(word, language):
                    totals[language, piece] += n * share
        language, piece = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(piece.astype(np.int32)), pa.array(totals[language, piece])],
            names=["language", "piece", "n"])

    return count


class LanguageModel:
    """Languages and the probabilities of pieces in each."""

    def __init__(self, languages: list[str], pieces: list[str], probabilities: np.ndarray):
        self.languages, self.pieces, self.probabilities = languages, pieces, probabilities

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``lang_pred`` and ``score`` (0 to 1, the probability of
        the language among those learned), replaced where they exist.  A text
        that is null or has no letter is ``und`` with score 0; so is every text
        if nothing was learned.  Ties go to the first language by name."""
        guess = F.pandas_udf(
            _guesses(self), "lang_pred string, score double", F.PandasUDFType.SCALAR_ITER)
        return docs.withColumn("_guess", guess(F.col(text_col))).withColumns(
            {"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")


def _runs(texts: pd.Series) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The words of all texts, up to ``KNOWN_WORDS`` at a time, and the number
    of the text that each stands in."""
    words: list[str] = []
    lengths = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = _words(text)
        lengths[i] = len(own)
        words += own
        if len(words) >= KNOWN_WORDS or i == len(texts) - 1:
            owner = np.repeat(np.arange(len(texts)), lengths)
            for start in range(0, len(words), KNOWN_WORDS):
                yield owner[start:start + KNOWN_WORDS], words[start:start + KNOWN_WORDS]
            words = []
            lengths[:] = 0


def _guesses(model: LanguageModel):
    n_languages = len(model.languages)

    def guess(texts):
        segmenter = Segmenter(model.pieces, model.probabilities)
        scores = np.zeros((KNOWN_WORDS, n_languages))
        row_of: dict[str, int] = {}
        for part in texts:
            totals, n_words = np.zeros((len(part), n_languages)), np.zeros(len(part), np.int64)
            for owner, words in _runs(part) if n_languages else ():
                new = list(set(words).difference(row_of))
                if len(row_of) + len(new) > KNOWN_WORDS:
                    row_of.clear()
                    new = list(set(words))
                for start in range(0, len(new), TOGETHER):
                    some = new[start:start + TOGETHER]
                    rows = range(len(row_of), len(row_of) + len(some))
                    scores[rows.start:rows.stop] = segmenter.log_scores(some)
                    row_of.update(zip(some, rows))
                found = np.fromiter(map(row_of.__getitem__, words), np.int64, len(words))
                n_words += np.bincount(owner, minlength=len(part))
                for language in range(n_languages):
                    totals[:, language] += np.bincount(owner, scores[found, language], len(part))
            known = n_words > 0
            names, shares = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
            if known.any():
                own = totals[known]
                names[known] = np.array(model.languages, object)[own.argmax(axis=1)]
                shares[known] = 1 / np.exp(own - own.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": names, "score": shares})

    return guess


def smallest_hashes(labelled: DataFrame, per_language: int) -> DataFrame:
    """``doc_id`` and ``lang`` of the rows with the smallest hashes of their id,
    ``per_language`` of each language.  A language is ranked in ``GROUPS`` parts
    first, so that the task that ranks all of it reads a bounded number of rows."""

    def first(ids: DataFrame, *keys: str) -> DataFrame:
        by_hash = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        return ids.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language)

    ids = labelled.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).alias("part"))
    return first(first(ids, "lang", "part"), "lang").select("doc_id", "lang")


def learn_languages(spark: SparkSession, labelled: DataFrame, vocabulary_path: str, docs_per_language: int = 500,
                    rounds: int = 3) -> LanguageModel:
    """A model of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``),
    from ``docs_per_language`` documents of each: those with the smallest hash
    of their id.  Rows with a null text or language are not used."""
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    chosen = smallest_hashes(usable, docs_per_language).select("doc_id").distinct()
    # At most docs_per_language ids for each language.
    sample = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select(
        F.col("text"), "lang")
    counts = saved(spark, sample.mapInArrow(_word_counts, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    languages = [r.lang for r in counts.select("lang").distinct().orderBy("lang").collect()]
    pieces = vocabulary(vocabulary_path)
    probabilities = np.full((len(languages), len(pieces)), 1 / len(pieces))
    for _ in range(rounds if languages else 0):
        totals = np.full(probabilities.shape, LEAST_COUNT)
        for r in counts.mapInArrow(_piece_counts(pieces, languages, probabilities), "language int, piece int, n double") \
                .groupBy("language", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            totals[r.language, r.piece] += r.n
        probabilities = totals / totals.sum(axis=1, keepdims=True)
    return LanguageModel(languages, pieces, probabilities)
