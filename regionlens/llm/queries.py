"""The corpus operations applied to the tables of a folder.

Each function takes ``(spark, tables)``, where ``tables`` is the folder with
``documents``, ``pages`` and ``embeddings`` as Parquet, and covers every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlens.llm import (
    bitslices,
    language,
    licences,
    near_copies,
    nearest,
    packing,
    page_text,
    passages,
    pieces,
    secrets,
    shards,
    vector_codes,
)
from regionlens.llm.components import saved


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once every run of 20 words that also
    starts earlier in the corpus is cut: word counts and the SHA-256 of the
    kept words joined by one space."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    kept = passages.remove_repeated_passages(docs, window=20)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_copy_components(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-identical documents each document belongs to: sets of
    3-word runs that overlap by at least 85 % of their union."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return near_copies.near_copy_groups(spark, docs, shingle_words=3, percent=85)


def top_quantised_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest integer inner products of every 20th vector with all
    others, components quantised to 1/64."""
    return bitslices.top_by_inner_product(
        _table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def text_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, equal texts together."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return shards.sharded(spark, docs, shards=40).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 1,024 byte-BPE tokens.
    ``tokenizers`` is the folder of vocabularies, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return packing.packed_pieces(docs, os.path.join(folder, "byte_bpe_50k.json"), end_id=2, size=1024)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    texts = page_text.with_main_text(_table(spark, tables, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def languages(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document.  A quarter of the documents, by a
    checksum of their id, is held out of learning."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn_languages(
        spark, docs.where(~held_out), os.path.join(folder, "piece_bpe_32k.model"), docs_per_language=500)
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest others of every 20th vector, by inner product."""
    return nearest.nearest_by_inner_product(
        spark, _table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def piece_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and the text decoded from them."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return pieces.with_decoded(pieces.encode(docs, model), model)


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences whose notices stand in each document."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return licences.with_licences(docs).select("doc_id", "licences", "licence_sentences")


def vector_part_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector as four bytes, with codebooks learned from all vectors:
    the code in hex, its squared error in units of 1/1024, the summed error of
    the vector's label, and the SHA-256 of the codebooks."""
    vectors = _table(spark, tables, "embeddings")
    coder = vector_codes.learn_codebooks(vectors)
    coded = coder.encode(vectors.select("vec_id", "label", "embedding")).select(
        "vec_id", "label", F.lower(F.hex("code")).alias("code"), "error")
    return vector_codes.with_label_errors(saved(spark, coded, "vector-codes")).select(
        "vec_id", "code", "error", "label_error", F.lit(coder.sha256).alias("codebooks_sha256"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """The credentials in every document.  ``n_assign``, ``n_access``,
    ``n_hex`` and ``base_sha256`` cover those that fixed patterns find; ``spans``
    also holds strings of a format learned from them."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.learn_formats(docs)).select(
        "doc_id", "secrets", F.filter("secrets", lambda s: s["known"]).alias("known"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(joined("known"), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"))
