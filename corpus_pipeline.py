"""Prepares a table of documents for training, in four stages.

Each stage takes ``(spark, docs, tables)`` and returns a table, which is written
as Parquet and read again as the next one's ``docs``: a stage that fails is run
again from what the stage before it kept.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.llm.components import saved
from regionlens.llm.language import UNKNOWN, learn_languages
from regionlens.llm.near_copies import near_copy_groups
from regionlens.llm.packing import packed_pieces
from regionlens.llm.passages import remove_repeated_passages

# Probability from which the text decides on its language against the given one.
SURE = 0.99


def label_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a letter in their text, ``lang`` being the language that
    the text is written in.  A given one stays where the prediction is not sure;
    where no document has one to learn from, it stays null."""
    model = learn_languages(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    predicted = F.nullif("lang_pred", F.lit(UNKNOWN))
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce(F.when(F.col("score") >= SURE, predicted), "lang", predicted)
    return model.predict(written).withColumn("lang", lang).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id."""
    groups = near_copy_groups(spark, docs.select("doc_id", "text"), shingle_words=5, percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus."""
    cut = remove_repeated_passages(docs.drop("n_chars"), window=20)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1,024 tokens, each
    in one language, so that training can mix languages in any proportion."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_pieces(docs.select("doc_id", "text", "lang"), tokenizer, end_id=2, size=1024, apart="lang")


STAGES = [
    ("language", label_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, tables), name)
    return docs
