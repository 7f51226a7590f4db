"""Exact duplicates of whole texts by composable polynomial fingerprints.

A text is a number in base r modulo a prime, one digit per UTF-8 byte, with
several bases at once. Chunks are hashed independently and
combined by shifting a chunk's hash by the length of what follows it, so a
huge text needs neither one long pass nor one large buffer. Texts with equal
fingerprints are then compared chunk by chunk with the text that stays;
should any differ, they are grouped by their SHA-256 instead.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import byte_slices
from quarry.session import shared_dir

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_597_334_677, 741_103_597)
CHUNK_BYTES = 1 << 16
CHUNK_CHARACTERS = 1 << 15


@functools.cache
def _digits(base: int) -> np.ndarray:
    """base**(n-1) .. base**0 modulo PRIME for the longest chunk."""
    out = [1]
    for _ in range(CHUNK_BYTES - 1):
        out.append(out[-1] * base % PRIME)
    return np.array(out[::-1], np.uint64)


def chunk_fingerprint(chunk: np.ndarray, base: int) -> int:
    """Fingerprint of at most CHUNK_BYTES bytes. Each byte counts from 1, so
    leading zero bytes matter."""
    if not len(chunk):
        return 0
    return int(np.dot(chunk.astype(np.uint64) + np.uint64(1), _digits(base)[-len(chunk):]) % PRIME)


def combine(left: int, right: int, right_length: int, base: int) -> int:
    """Fingerprint of two texts after each other, from those of the two."""
    return (left * pow(base, right_length, PRIME) + right) % PRIME


def fingerprint(data: np.ndarray, bases: tuple[int, ...] = BASES) -> bytes:
    """Length and one hash per base of a text of any length."""
    parts = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    out = [len(data)]
    for base in bases:
        total = 0
        for part in parts:
            total = combine(total, chunk_fingerprint(part, base), len(part), base)
        out.append(total)
    return np.array(out, "<u8").tobytes()


def text_fingerprints(text: Column, bases: tuple[int, ...] = BASES) -> Column:
    """Fingerprint of each text (binary); null counts as empty."""
    @F.arrow_udf("binary")
    def fingerprints(texts: pa.Array) -> pa.Array:
        out = []
        for _, data, offsets in byte_slices(pc.fill_null(texts, "")):
            out += [fingerprint(data[a:b], bases) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(out, pa.binary())

    return fingerprints(text)


def _chunks(texts: DataFrame, *keys: str) -> DataFrame:
    """A row for each chunk of the column ``text``, so that comparing long
    texts spreads over tasks and needs little memory."""
    last = F.greatest(F.lit(0), F.floor((F.length("text") - 1) / CHUNK_CHARACTERS)).cast("int")
    return texts.select(*keys, "text", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no")) \
        .select(*keys, "chunk_no",
                F.expr(f"substring(text, chunk_no * {CHUNK_CHARACTERS} + 1, {CHUNK_CHARACTERS})")
                .alias("chunk"))


def duplicate_texts(docs: DataFrame, bases: tuple[int, ...] = BASES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the group of equal texts it is in.

    Columns: doc_id, keep_id (largest doc_id of the group), group_size, kept,
    text_sha256. Texts are equal when every byte is; null counts as empty. A
    null doc_id sorts before every other. Rows that repeat both doc_id and text
    count each and have equal results. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quick = F.xxhash64("text")  # with doc_id, names one text when ids repeat
    hashed = texts.select("doc_id", quick.alias("quick"), F.sha2("text", 256).alias("text_sha256"),
                          text_fingerprints(F.col("text"), bases).alias("fingerprint")).checkpoint()

    groups = hashed.groupBy("fingerprint").agg(
        F.max(F.struct("doc_id", "quick")).alias("keeper"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    members = hashed.join(groups, "fingerprint") \
        .select("doc_id", "quick", "fingerprint",
                (F.struct("doc_id", "quick") == F.col("keeper")).alias("is_keeper")).distinct()
    found = texts.withColumn("quick", quick).alias("t").join(
        members.alias("m"), F.expr("t.doc_id <=> m.doc_id and t.quick = m.quick")) \
        .select("m.*", "t.text")
    compared = _chunks(found.where("not is_keeper"), "doc_id", "quick", "fingerprint")
    kept = _chunks(found.where("is_keeper").dropDuplicates(["fingerprint"]), "fingerprint") \
        .withColumnRenamed("chunk", "kept_chunk")
    different = compared.join(kept, ["fingerprint", "chunk_no"], "left") \
        .where("not (chunk <=> kept_chunk)").select("doc_id", "quick").distinct()

    exact = hashed.alias("h").join(
        different.withColumn("differs", F.lit(True)).alias("d"),
        F.expr("h.doc_id <=> d.doc_id and h.quick = d.quick"), "left") \
        .select("h.doc_id", "h.text_sha256",
                F.when(F.col("differs"), F.encode("h.text_sha256", "UTF-8"))
                .otherwise(F.col("fingerprint")).alias("same_text"))
    sizes = exact.groupBy("same_text").agg(F.max("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    return exact.join(sizes, "same_text").select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")
