"""Toxicity and related categories of texts by a classifier chain.

Each category has a linear model over the words a text holds. The models are
learned in order, and each also sees the probabilities of the categories before
it. For learning, those are out-of-fold predictions: no text is scored by a
model that has seen its labels, so later models learn how far earlier ones can
be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import byte_slices, word_hashes

SAMPLE_TEXTS = 5_000  # labelled texts that a chain is fitted on
SIGNIFICANT = 29.7  # chi-squared that a word without influence exceeds once in twenty million times
FOLDS = 3
RIDGE = 1.0
STEPS = 12


@dataclass
class Chain:
    categories: list[str]
    words: np.ndarray  # hashes of the words that count, ascending
    weights: list[np.ndarray]  # per category: bias, words, earlier categories


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _words(texts: pa.Array):
    for first, data, offsets in byte_slices(pc.utf8_lower(pc.fill_null(texts, ""))):
        yield first, *word_hashes(data, offsets)


def held_words(rows: np.ndarray, hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place in ``words``) of each known word that a row holds, once each."""
    if not len(words):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    known = words[at] == hashes
    pairs = np.unique(rows[known] * len(words) + at[known])
    return pairs // len(words), pairs % len(words)


def _logistic(x: np.ndarray, y: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression on the ``used`` rows by Newton steps; the
    bias, in the first column, is free."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[0] = 1e-3
    for _ in range(STEPS):
        p = _sigmoid(x @ weights)
        bend, curvature = p * (1 - p) * used, np.diag(penalty)
        for first in range(0, len(x), 256):  # a few rows at a time need no second copy of x
            rows = slice(first, first + 256)
            curvature += (x[rows] * bend[rows, None]).T @ x[rows]
        step = np.linalg.solve(curvature, x.T @ ((y - p) * used) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def telling_words(rows: np.ndarray, hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """All words, among those in three texts or more, whose presence depends on a
    0/1 label beyond chance (chi-squared)."""
    unique, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    positive = np.bincount(inverse, labels[rows], len(unique))
    rate = labels.mean()
    score = (positive - counts * rate) ** 2 / (counts * rate * (1 - rate) + 1e-9)
    return unique[(score >= SIGNIFICANT) & (counts >= 3)]


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], sample_texts: int = SAMPLE_TEXTS) -> Chain:
    """Learn a chain for 0/1 columns of ``labels`` (doc_id, categories...).

    Rows with a null label or text take no part. At most about ``sample_texts``
    labelled texts are used, chosen by a hash of doc_id. Categories with one
    value only get a constant model. Without any labelled text there is no evidence
    against a text, and all probabilities are (next to) zero.
    """
    known = labels.select("doc_id", *categories).dropna()
    share = min(1.0, sample_texts / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1e6)

    @F.arrow_udf("binary")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(hashes[a:b]).tobytes() for _, hashes, ends in _words(texts)
                         for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    # The chosen labels are bounded by the sample size.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id") \
        .select(*categories, distinct_words("text").alias("words")).toArrow()
    found = [np.frombuffer(w, np.uint64) for w in sample["words"].to_pylist()]
    n = len(found)
    if not n:
        return Chain(categories, np.zeros(0, np.uint64),
                     [np.array([-30.0] + [0.0] * i) for i in range(len(categories))])
    rows = np.repeat(np.arange(n), [len(w) for w in found])
    hashes = np.concatenate(found)
    targets = [sample[c].to_numpy().astype(float) for c in categories]
    words = np.unique(np.concatenate([telling_words(rows, hashes, y) for y in targets]))
    x = np.zeros((n, 1 + len(words) + len(categories)))
    x[:, 0] = 1
    at = held_words(rows, hashes, words)
    x[at[0], 1 + at[1]] = 1

    weights, fold = [], np.random.default_rng(1).permutation(n) % FOLDS
    for column, y in enumerate(targets, 1 + len(words)):
        known = x[:, :column]  # the words, and the categories before this one
        weights.append(_logistic(known, y, np.ones(n)))
        for f in range(FOLDS if len(weights) < len(targets) else 0):  # no model follows the last
            if (fold != f).any():
                x[fold == f, column] = _sigmoid(known[fold == f] @ _logistic(known, y, fold != f))
    return Chain(categories, words, weights)


def probabilities(text: Column, chain: Chain) -> Column:
    """struct with the probability of each category; a null text counts as
    empty."""
    @F.arrow_udf("struct<" + ",".join(f"`{c}`:double" for c in chain.categories) + ">")
    def scored(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(chain.categories), len(texts)))
        for first, hashes, ends in _words(texts):
            n = len(ends) - 1
            rows, at = held_words(np.repeat(np.arange(n), np.diff(ends)), hashes, chain.words)
            done = np.zeros((0, n))
            for weights in chain.weights:
                by_word = weights[1:1 + len(chain.words)]
                total = weights[0] + np.bincount(rows, by_word[at], n) + weights[1 + len(chain.words):] @ done
                done = np.vstack((done, _sigmoid(total)))
            out[:, first:first + n] = done
        return pa.StructArray.from_arrays([pa.array(p) for p in out], chain.categories)

    return scored(text)
