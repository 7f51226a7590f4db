"""Language of a text by its nearest centroid.

A text is a TF-IDF vector of hashed three-byte n-grams, scaled to length one.
Each language has several centroids, found by clustering its examples, and a
text gets the language of the centroid with the highest cosine. A text farther
from its centroid than any example was is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import byte_slices

NGRAM_BITS = 12
CLUSTERS = 4
ROUNDS = 10
SAMPLE_TEXTS = 6000  # examples a model is fitted on, over all languages
UNKNOWN = "und"

_SPACED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams, a row per text. Digits, punctuation and white
    space count as one space, as do the ends of a text."""
    out = np.zeros((len(texts), 1 << NGRAM_BITS), np.float32)
    for first, data, offsets in byte_slices(pc.utf8_lower(pc.fill_null(texts, ""))):
        letters = _SPACED[data]
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), first):
            text = np.concatenate(([32], letters[a:b], [32])).astype(np.uint32)
            text = text[np.concatenate(([True], (text[1:] != 32) | (text[:-1] != 32)))]
            if len(text) < 3:
                continue
            grams = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761)
            out[row] = np.bincount(grams >> np.uint32(32 - NGRAM_BITS), minlength=1 << NGRAM_BITS)
    return out


def _to_length_one(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # lowest cosine of a centroid's examples
    weights: np.ndarray  # inverse document frequencies

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _to_length_one(np.log1p(counts) * self.weights)


def _clusters(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of ``rows`` by cosine, and the lowest cosine in each cluster.
    The first centroids are rows far from each other."""
    chosen, nearest = [0], np.full(len(rows), -np.inf, np.float32)
    while len(chosen) < min(k, len(rows)):
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
        chosen.append(int(nearest.argmin()))
    centroids = rows[chosen]
    for _ in range(ROUNDS):
        own = (rows @ centroids.T).argmax(1)
        centroids = _to_length_one(np.array([rows[own == c].sum(0) for c in np.unique(own)]))
    cosines = rows @ centroids.T
    own = cosines.argmax(1)
    return centroids, np.array([cosines[own == c, c].min(initial=1) for c in range(len(centroids))])


def fit(examples: DataFrame, sample_texts: int = SAMPLE_TEXTS, clusters: int = CLUSTERS) -> LanguageModel:
    """Fit on ``examples`` (doc_id, text, lang); rows without text or language
    take no part.

    About ``sample_texts`` examples are used, the same share of that number for
    every language, chosen by a hash of doc_id and text. That bounds what reaches
    the driver. Without any example the model knows no language.
    """
    usable = examples.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 1 << NGRAM_BITS), np.float32), np.zeros(0),
                             np.ones(1 << NGRAM_BITS, np.float32))
    share = sample_texts / len(counts)
    limits = F.create_map(*[F.lit(x) for lang, n in counts.items()
                            for x in (lang, min(1.0, share / n) * 1e6)])
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample"), F.length("text")), F.lit(1_000_000))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in np.minimum(ngram_counts(texts), 65535).astype(np.uint16)],
                        pa.binary())

    sample = usable.where(chosen < limits[F.col("lang")]).select("lang", packed("text").alias("grams")).toArrow()
    langs = np.array(sample["lang"].to_pylist())
    grams = np.frombuffer(b"".join(sample["grams"].to_pylist()), np.uint16).reshape(-1, 1 << NGRAM_BITS)
    weights = np.log((1 + len(grams)) / (1 + (grams > 0).sum(0))).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, 1 << NGRAM_BITS), np.float32), np.zeros(0), weights)
    for lang in sorted(set(langs.tolist())):
        centroids, least = _clusters(model.vectors(grams[langs == lang].astype(np.float32)), clusters)
        model.languages += [lang] * len(centroids)
        model.centroids = np.vstack((model.centroids, centroids.astype(np.float32)))
        model.least = np.concatenate((model.least, least))
    return model


def predict(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score, rejected) of each text. ``lang`` is ``und``, with
    score 0, if the text is null or has no letter, or if the model knows no language;
    score is the cosine to the nearest centroid."""
    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        best, scores = np.zeros(len(texts), int), np.zeros(len(texts))
        for first in range(0, len(texts), 512):
            cosines = model.vectors(ngram_counts(texts.slice(first, 512))) @ model.centroids.T
            best[first:first + 512] = cosines.argmax(1)
            scores[first:first + 512] = np.clip(cosines.max(1), 0, 1)
        languages = pa.array(model.languages).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores), pa.array(scores < model.least[best])],
            ["lang", "score", "rejected"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return unknown
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, nearest(text)).otherwise(unknown)
