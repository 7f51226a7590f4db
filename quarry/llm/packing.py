"""Best-fit-decreasing packing of tokenized documents into fixed-length
training sequences.

Documents are tokenized where they lie; only documents longer than a sequence
are cut. Their pieces are dealt at random into groups of about
``GROUP_PIECES`` and each group is packed by itself, so no task sees more than
one group and the number of sequences exceeds that of one global packing by
less than one per group.
"""

from __future__ import annotations

import functools
import math
import sys
from array import array
from collections.abc import Iterable
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from quarry.llm.byte_pairs import byte_table

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 4096
FULL_PIECES = 16  # full pieces of a document that may share a group
CACHE_BYTES = 64 << 20  # memory for the ids of known words, per Python worker
CACHED_LENGTH = 32
ENTRY_BYTES = 80  # what a dictionary needs for an entry besides its two values


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()  # little-endian on every machine Spark runs on


class WordIds(dict):
    """Packed ids of words without white space; a missing word is encoded on
    first use. Capitals and a closing full stop or comma never change the other
    tokens of a lower-casing vocabulary, so only the plain word is kept. Words that
    come after ``CACHE_BYTES`` are full are encoded each time; most of them are rare."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.characters = {byte: character for character, byte in byte_table().items()}
        self.used = 0

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[-2:-1].isalnum() and word[-2] != "İ":
            return self[word[:-1]] + self[word[-1]]
        lower = word.lower()
        if word.isascii() and lower != word and word.isalpha():
            return self[lower]
        if word.isalpha() and lower == word and is_normalized("NFC", word):
            # Such a word is one piece, so the model can take its bytes as they are.
            piece = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
            ids = _packed([t.id for t in self.model.tokenize(piece)])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= CACHED_LENGTH and self.used < CACHE_BYTES:
            self[word] = ids
            self.used += sys.getsizeof(word) + sys.getsizeof(ids) + ENTRY_BYTES
        return ids


@functools.cache
def _words(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def token_pieces(text: Column, vocabulary: str, end_id: int,
                 sequence_tokens: int = SEQUENCE_TOKENS) -> Column:
    """Packed ids of each text and its end mark, cut into runs of at most
    ``sequence_tokens`` (array of binary, four bytes an id).

    ``vocabulary`` is a lower-casing tokenizers file whose tokens never cross
    white space, so words are encoded one by one. A null or empty text is its end mark.
    """
    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array) -> pa.Array:
        # Workers are shared; Arrow would hold on to what earlier steps freed.
        pa.default_memory_pool().release_unused()
        ids_of, end = _words(vocabulary).__getitem__, np.array([end_id], "<u4").tobytes()
        step, out = 4 * sequence_tokens, []
        for text in texts:
            words = (text.as_py() or "").replace("\n", " ").split(" ")
            ids = b"".join(map(ids_of, words)) + end
            out.append([ids[i:i + step] for i in range(0, len(ids), step)])
        return pa.array(out, pa.list_(pa.binary()))

    return pieces(text)


def tokenized_pieces(docs: DataFrame, vocabulary: str, end_id: int,
                     sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start (tokens before it),
    length, ids (packed). Rows that repeat a doc_id are separate documents
    with the same id."""
    return docs.select(
        F.col("doc_id"),
        F.posexplode(token_pieces(F.col("text"), vocabulary, end_id, sequence_tokens))
        .alias("piece", "ids")
    ).select("doc_id", "piece", (F.col("piece") * F.lit(sequence_tokens).cast("long")).alias("start"),
             (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


class OpenBins:
    """Open bins by remaining capacity, under a segment tree: a node tells
    whether any bin below it is open, so the tightest bin for a length is found
    in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # number of bins under each node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_no: int, remaining: int) -> None:
        self.bins[remaining].append(bin_no)
        self._count(remaining, 1)

    def _count(self, remaining: int, change: int) -> None:
        node = self.leaves + remaining
        while node:
            self.open[node] += change
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (bin, remaining capacity) of the bin that a piece
        of ``length`` fills best, or None if it fits in no open bin."""
        node = self.leaves + length
        if not self.open[node]:
            while node & 1 or not self.open[node + 1]:  # go up until a right neighbour has bins
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:  # and down to its smallest capacity
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        remaining = node - self.leaves
        self._count(remaining, -1)
        return self.bins[remaining].pop(), remaining


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece; longest pieces are placed first."""
    open_bins, used = OpenBins(capacity), 0
    where, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = open_bins.take_tightest(lengths[i])
        if found is None:
            found, used = (used, capacity), used + 1
        where[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > lengths[i]:
            open_bins.add(found[0], found[1] - lengths[i])
    return where, offsets


def pack(pieces: DataFrame, n_documents: int, sequence_tokens: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset (token position in the sequence).

    ``pieces`` has doc_id, piece and length (1 to ``sequence_tokens``);
    other columns are kept. Each sequence is filled from 0 without gaps.
    ``n_documents`` sets the number of groups. An empty table stays empty.
    """
    groups = max(1, math.ceil(n_documents / group_pieces))
    # Full pieces of long documents go to groups of their own, so that no group grows with them.
    block = F.when(F.col("length") == sequence_tokens, F.floor(F.col("piece") / FULL_PIECES)).otherwise(0)
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)) + block * groups)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    columns = pieces.columns

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")[columns]
        where, offsets = best_fit(rows["length"].tolist(), sequence_tokens)
        return rows.assign(sequence_id=np.array(where, np.int64) + (int(key[0]) << 32),
                           offset=np.array(offsets, np.int64))

    return dealt.groupBy("packing_group").applyInPandas(packed, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, n_tokens, ids (packed),
    doc_ids in order. ``packed`` must still hold ids."""
    placed = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id", "length")))
    return packed.groupBy("sequence_id").agg(placed.alias("placed")).select(
        "sequence_id",
        F.aggregate("placed", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("n_tokens"),
        F.aggregate("placed", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("placed", lambda p: p["doc_id"]).alias("doc_ids"))
