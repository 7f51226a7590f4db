"""Byte-level BPE encoding and decoding of a text column.

Texts are split by the vocabulary's pattern and each piece is encoded by
itself with the tokenizers library; a piece seen before comes from a bounded
per-worker cache. Ids travel packed as little-endian unsigned 32-bit
integers in one binary value per text, which needs a tenth of the memory of
an array of boxed numbers. Decoding turns each token's letters back into
bytes through the reversed byte table and joins bytes before reading them as
UTF-8, so characters whose bytes lie in several tokens come back whole.

Null and empty texts have no ids; they decode to an empty text. Any other text
decodes to itself. Special-token strings in a text are ordinary text.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

# The split pattern published with the vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
CACHED_PIECES = 400_000
CACHED_LENGTH = 32


def byte_table() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for:
    printable Latin-1 characters are themselves, the other bytes take the
    code points from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceIds(dict):
    """Packed ids of split pieces; a missing piece is encoded on first use."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False,
                                                                use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@functools.cache
def _pieces(vocabulary: str) -> PieceIds:
    return PieceIds(vocabulary)


@functools.cache
def _token_bytes(vocabulary: str) -> list[bytes]:
    """Bytes of each token, by id."""
    table = byte_table()
    tokens = Tokenizer.from_file(vocabulary).get_vocab(with_added_tokens=True)
    out = [b""] * (max(tokens.values()) + 1)
    for token, number in tokens.items():
        known = all(letter in table for letter in token)
        out[number] = bytes(table[c] for c in token) if known else token.encode()
    return out


def encode(text: Column, vocabulary: str) -> Column:
    """Packed token ids of each text (binary, four bytes an id).

    ``vocabulary`` is a byte-level vocabulary file of the tokenizers library.
    """
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        split, ids_of = regex.compile(SPLIT_PATTERN).findall, _pieces(vocabulary).__getitem__
        return pa.array((b"".join(map(ids_of, split(t.as_py() or ""))) for t in texts),
                        pa.binary(), size=len(texts))

    return encoded(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """UTF-8 bytes that packed token ids stand for. Ids outside the vocabulary
    fail the job; cast to string (or ``decode_text``) for readable text."""
    @F.arrow_udf("binary")
    def decoded(packed: pa.Array) -> pa.Array:
        bytes_of = _token_bytes(vocabulary).__getitem__
        return pa.array((b"".join(map(bytes_of, np.frombuffer(p.as_py() or b"", "<u4").tolist()))
                         for p in packed), pa.binary(), size=len(packed))

    return decoded(ids)


def decode_text(ids: Column, vocabulary: str) -> Column:
    """Text of packed token ids. A piece of text cut inside a character has a
    replacement character there."""
    @F.arrow_udf("string")
    def readable(raw: pa.Array) -> pa.Array:
        return pa.array([(b.as_py() or b"").decode("utf-8", "replace") for b in raw], pa.string())

    return readable(decode(ids, vocabulary))


def character_spans(text: str, ids: np.ndarray, token_bytes: list[bytes]) -> np.ndarray:
    """(first character, end) of each token in ``text``. Tokens that share a
    character all cover it."""
    if not len(ids):
        return np.zeros((0, 2), np.int32)
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
    ends = np.cumsum([len(token_bytes[i]) for i in ids])
    starts = np.concatenate(([0], ends[:-1]))
    return np.column_stack((character[starts], character[ends - 1] + 1)).astype(np.int32)


def token_spans(text: Column, ids: Column, vocabulary: str) -> Column:
    """Array of (first, end) character positions in ``text``, one per token."""
    @F.arrow_udf("array<struct<first:int,end:int>>")
    def spans(texts: pa.Array, packed: pa.Array) -> pa.Array:
        table = _token_bytes(vocabulary)
        rows = [character_spans(t.as_py() or "", np.frombuffer(p.as_py() or b"", "<u4"), table)
                for t, p in zip(texts, packed)]
        return pa.array([[{"first": a, "end": b} for a, b in row.tolist()] for row in rows],
                        pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))

    return spans(text, ids)


def unpack_ids(ids: Column) -> Column:
    """Packed ids as array<int>."""
    @F.arrow_udf("array<int>")
    def unpacked(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(p.as_py() or b"", "<u4").astype(np.int32) for p in packed],
                        pa.list_(pa.int32()))

    return unpacked(ids)
