"""Jobs over the tables ``documents``, ``embeddings``, ``pages`` and
``labels`` of a folder. Each takes (spark, folder) and returns its result."""

from __future__ import annotations

import functools
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (byte_pairs, exact_duplicates, languages, near_duplicates, nearest, packing, page_text,
                        repeated_lines, surrogates, toxicity, web_archives)
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

PACKED_END = 1  # id that ends each document in packed sequences
TOXIC_FROM = 0.5  # probability from which a document is toxic
# Labels of the table ``labels`` that the chain learns, in order.
CATEGORIES = ["toxic", "low_quality"]
SURROGATE_KEY = "SURROGATE_KEY"  # environment variable with the secret of surrogates


@functools.cache
def _random_key() -> str:
    return secrets.token_hex(16)


def surrogate_key() -> str:
    """The secret that surrogates are drawn by. Unless one is set, it is random, so
    that nobody can work them out, and those of different sessions differ."""
    return os.environ.get(SURROGATE_KEY) or _random_key()


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level BPE tokens of each document, with digests of its ids
    and of the text they decode to."""
    vocabulary = _vocabulary("byte_bpe_50k.json")
    ids = F.col("ids")
    return read_table(spark, folder, "documents") \
        .select("doc_id", byte_pairs.encode(F.col("text"), vocabulary).alias("ids")) \
        .select("doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
                F.sha2(ids, 256).alias("ids_sha256"),
                F.sha2(byte_pairs.decode(ids, vocabulary), 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth
    embedding."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", nearest.scaled_components(F.col("embedding")).alias("vector"))
    return nearest.top_scores(vectors, F.col("vec_id") % 50 == 0)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    return page_text.main_text(read_table(spark, folder, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that learns from two thirds of the
    labelled documents; the others are marked as held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       languages.predict(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def _toxicity(docs: DataFrame, folder: str) -> toxicity.Chain:
    labels = read_table(docs.sparkSession, folder, "labels") \
        .select("doc_id", "toxic", (1 - F.col("quality")).alias("low_quality"))
    return toxicity.fit(docs, labels, CATEGORIES)


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic or of low quality, and whether
    it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", toxicity.probabilities(F.col("text"), _toxicity(docs, folder)).alias("p")) \
        .select("doc_id", F.col("p.toxic").alias("p_toxic"), F.col("p.low_quality").alias("p_low_quality"),
                (F.col("p.toxic") >= TOXIC_FROM).alias("toxic"))


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"),
                                            surrogate_key())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 4096 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.tokenized_pieces(docs, _vocabulary("word_bpe_49k.json"), PACKED_END)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), docs.count()) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts that each document is in, and whether it stays."""
    return exact_duplicates.duplicate_texts(read_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line."""
    return repeated_lines.drop_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web archives of all pages, read back: length, digest and kind of each
    page's record."""
    path = new_work_dir(spark, "web-archives")
    web_archives.write_archives(read_table(spark, folder, "pages").select(
        "page_id", "url", F.encode("html", "UTF-8").alias("payload")), path)
    page_id = lambda name: F.replace(name, F.lit(web_archives.PAGE_ID), F.lit("")).try_cast("long")
    return web_archives.read_archives(spark, path, payloads=False).select(
        page_id(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.replace("payload_digest", F.lit("sha256:"), F.lit("")).alias("payload_digest"), "record_type",
        page_id(F.col("refers_to")).alias("refers_to"))


# Stages that turn raw documents into training sequences. Each takes the
# documents that the stage before it kept.

def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic, by a chain learned from the labels."""
    p = toxicity.probabilities(F.col("text"), _toxicity(docs, folder))
    return docs.where(p["toxic"] < TOXIC_FROM)


def _keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``kept``; null matches null."""
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row for each group of equal texts: that with the largest doc_id. Of rows
    that repeat both doc_id and text, one stays."""
    chosen = exact_duplicates.duplicate_texts(docs).where("kept") \
        .groupBy(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text")) \
        .agg(F.count("*").alias("rows")).checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & \
        (F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("kept_text"))
    once = docs.join(chosen.where("rows = 1"), same, "left_semi")
    repeated = chosen.where("rows > 1")
    return once if repeated.isEmpty() else once.unionByName(
        docs.join(repeated, same, "left_semi").fillna("", ["text"]).dropDuplicates(["doc_id", "text"]))


def keep_dissimilar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the least
    doc_id."""
    return _keep_rows(docs, near_duplicates.near_duplicates(docs).where("doc_id <=> class_id"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced, and their new lengths."""
    replaced = surrogates.replace_personal_data(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of each document's tokens in training sequences."""
    return packed_pieces(docs)
