"""Similarity join of documents on their five-word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least the threshold. The join never lists the pairs of a group:

1. Documents with the same shingles are one text with a number of copies.
2. Each text gets a MinHash signature; texts that agree on a whole band of it
   meet in a bucket.
3. Inside a bucket, signatures are compared a few values at a time. A pair is
   dropped once the probability that its similarity reaches the threshold,
   given the matches so far, is below the tolerance. What survives is kept as a
   spanning forest, not as pairs.
4. The texts of each connected group are brought together and every pair in it
   is measured exactly on the shingle sets; only link counts and a spanning
   forest leave the task.

Large buckets and groups are compared in blocks of bounded size. A pair at
exactly 0.8 misses every bucket with probability 5e-5; more similar pairs with
less.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text_arrays import mix, text_shingles
from quarry.session import shared_dir

THRESHOLD = 0.8
TOLERANCE = 1e-4
BANDS, BAND_ROWS = 25, 5
STEP = 16  # signature values compared between two looks at the posterior
HASHES = 128
BUCKET_BLOCK = 4096
GROUP_BLOCK = 256

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)

_SIGNATURE = {"set_a": pa.int64(), "set_b": pa.int64(), "bands": pa.list_(pa.int64()),
              "signature": pa.binary()}


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, two hashes of the whole shingle set, band values and signature
    of each text that has words; nulls for the other texts."""
    for batch in batches:
        ids = batch.column("doc_id")
        for first, values, ends in text_shingles(batch.column("text")):
            rows, silent = np.flatnonzero(np.diff(ends)), np.flatnonzero(np.diff(ends) == 0)
            if len(silent):
                empty = pa.table({"doc_id": ids.take(pa.array(silent + first))})
                for name, kind in _SIGNATURE.items():
                    empty = empty.append_column(name, pa.nulls(len(silent), kind))
                yield from empty.to_batches()
            if not len(rows):
                continue
            starts = ends[rows]
            least = np.empty((len(rows), HASHES), np.uint64)
            for k, factor in enumerate(_FACTORS):
                least[:, k] = np.minimum.reduceat(values * factor, starts)
            bands = np.zeros((len(rows), BANDS), np.uint64)
            for r in range(BAND_ROWS):
                bands = mix(bands + least[:, r:BANDS * BAND_ROWS:BAND_ROWS] + np.uint64(r + 1))
            short = mix(least).astype(np.uint8)
            yield pa.record_batch({
                "doc_id": ids.take(pa.array(rows + first)),
                "set_a": np.add.reduceat(mix(values), starts).view(np.int64),
                "set_b": np.add.reduceat(mix(values ^ np.uint64(0x5555555555555555)), starts).view(np.int64),
                "bands": pa.FixedSizeListArray.from_arrays(bands.view(np.int64).ravel(), BANDS)
                .cast(pa.list_(pa.int64())),
                "signature": pa.array([row.tobytes() for row in short], pa.binary())})


@functools.cache
def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """Fewest matches after each step with which a pair goes on.

    With a uniform prior on the similarity s, m matches among n values have a
    posterior proportional to p(s)**m * (1 - p(s))**(n - m), where one-byte
    values match with probability p(s) = s + (1 - s) / 256.
    """
    s = (np.arange(2000) + 0.5) / 2000
    p = s + (1 - s) / 256
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            logs = m * np.log(p) + (n - m) * np.log1p(-p)
            weights = np.exp(logs - logs.max())
            if weights[s >= threshold].sum() >= tolerance * weights.sum():
                break
        out.append(m)
    return np.array(out)


def surviving(left: np.ndarray, right: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Whether each pair of signatures passes every step."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), int)
    for step, least in enumerate(needed):
        part = slice(step * STEP, (step + 1) * STEP)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(1)
        alive = alive[matches[alive] >= least]
        if not len(alive):
            break
    out = np.zeros(len(left), bool)
    out[alive] = True
    return out


def _roots(parents: np.ndarray) -> np.ndarray:
    while True:
        above = parents[parents]
        if (above == parents).all():
            return parents
        parents = above


def _join_roots(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Roots after linking the rows ``left`` and ``right``; the least row of a
    component is its root."""
    while len(left):
        a, b = parents[left], parents[right]
        apart = a != b
        left, right = left[apart], right[apart]
        np.minimum.at(parents, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        parents = _roots(parents)
    return parents


def bucket_forest(buckets: np.ndarray, signatures: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Least row that each row is linked to, through surviving pairs inside
    runs of equal ``buckets``. Rows already connected aren't compared again."""
    parents = np.arange(len(buckets))
    rows = parents.copy()
    shift = 1
    while True:
        rows = rows[rows + shift < len(buckets)]
        rows = rows[buckets[rows] == buckets[rows + shift]]
        if not len(rows):
            return parents
        apart = rows[parents[rows] != parents[rows + shift]]
        linked = apart[surviving(signatures[apart], signatures[apart + shift], needed)]
        parents = _join_roots(parents, linked, linked + shift)
        shift += 1


def _candidate_links(threshold: float, tolerance: float):
    needed = least_matches(threshold, tolerance)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; a bucket cut by a batch's end waits for
        the next batch."""
        held: list[pa.RecordBatch] = []

        def forest(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            buckets = table["bucket"].to_numpy()
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8) \
                .reshape(-1, HASHES)
            nodes = table["node"].to_numpy()
            parents = bucket_forest(buckets, signatures, needed)
            linked = np.flatnonzero(parents != np.arange(len(parents)))
            return pa.record_batch({"node": nodes[linked], "other": nodes[parents[linked]]})

        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch["bucket"][-1].as_py()
            cut = int(np.searchsorted(batch["bucket"].to_numpy(), last))
            if cut:
                yield forest(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and held[0]["bucket"][0].as_py() != last:
                yield forest(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield forest(pa.Table.from_batches(held))

    return links


def _in_blocks(rows: DataFrame, key: str, size: str, block: int) -> DataFrame:
    """``rows`` with pair_low and pair_high: each key's rows are dealt into
    blocks of about ``block`` rows, and every two blocks (and each with itself)
    meet once. Column ``own_block`` tells a row's own block."""
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return rows.withColumn("own_block", own).withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), blocks - 1))) \
        .withColumn("pair_low", F.least("own_block", "other_block")) \
        .withColumn("pair_high", F.greatest("own_block", "other_block")).drop("other_block", size)


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    width = max(1, (1 << 22) // n)
    out = np.zeros((n, n))
    for low in range(0, int(columns[-1]) + 1, width):
        part = slice(*np.searchsorted(columns, (low, low + width)))
        present = np.zeros((n, width), np.float32)
        present[rows[part], columns[part] - low] = 1
        out += present @ present.T
    return out


def _exact_links(threshold: float):
    def links(table: pa.Table) -> pa.Table:
        """Links of each text to the others of its group, counted between the
        two blocks that meet here, and the least text it is linked to."""
        table = table.combine_chunks()
        sets = []
        for _, values, ends in text_shingles(table["text"].chunk(0)):
            sets += [np.unique(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        sizes = np.array([len(s) for s in sets])
        common = common_shingles(sets)
        similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        np.fill_diagonal(similar, False)
        block = table["own_block"].to_numpy()
        if table["pair_low"][0] != table["pair_high"][0]:
            similar &= block[:, None] != block[None, :]
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes)
        left, right = np.nonzero(similar[np.ix_(order, order)])
        parents = np.empty(len(nodes), np.int64)
        parents[order] = nodes[order][_join_roots(np.arange(len(nodes)), left, right)]
        return pa.table({"node": nodes, "other": parents,
                         "links": similar @ table["copies"].to_numpy()})

    return links


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its near-duplicate class.

    Columns: doc_id, class_id (least doc_id of the documents connected through
    links), n_links (other documents with at least ``threshold`` of the
    shingles in common, copies counted each). A null, empty or wordless text, or
    a null doc_id, is alone in its class with no links. A text of fewer than
    five words is one shingle. Rows that repeat a doc_id are one document: they
    share a class. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    every = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures, "doc_id long, set_a long, set_b long, bands array<long>, signature binary"
    ).checkpoint()
    signed = every.where("doc_id is not null and set_a is not null")
    same = signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"),
                                                F.count("*").alias("copies"))
    texts = signed.join(same.select("node", "set_a", "set_b"),
                        (signed.doc_id == F.col("node")) & (signed.set_a == same.set_a)
                        & (signed.set_b == same.set_b)).select("node", "bands", "signature") \
        .dropDuplicates(["node"])

    hits = texts.select("node", F.posexplode("bands").alias("band", "value")) \
        .select("node", F.xxhash64("band", "value").alias("bucket"))
    shared = hits.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = _in_blocks(hits.join(shared, "bucket").join(texts.select("node", "signature"), "node"),
                     "bucket", "size", BUCKET_BLOCK)
    met = met.select(F.xxhash64("bucket", "pair_low", "pair_high").alias("bucket"), "node", "signature")
    candidates = met.repartition("bucket").sortWithinPartitions("bucket", "node") \
        .mapInArrow(_candidate_links(threshold, tolerance), "node long, other long")
    groups = connected_components(candidates).checkpoint()

    group_sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    first_text = docs.select(F.col("doc_id").alias("node"), "text").where("text is not null")
    gathered = _in_blocks(groups.join(group_sizes, "component"), "component", "size", GROUP_BLOCK) \
        .join(same.groupBy("node").agg(F.sum("copies").alias("copies")), "node")
    measured = first_text.join(gathered, "node") \
        .groupBy("component", "pair_low", "pair_high") \
        .applyInArrow(_exact_links(threshold), "node long, other long, links long").checkpoint()
    classes = connected_components(measured.select("node", "other"))
    links = measured.groupBy("node").agg(F.sum("links").alias("links"))

    by_text = same.join(classes, "node", "left").join(links, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = signed.select("doc_id", "set_a", "set_b").join(by_text, ["set_a", "set_b"]) \
        .select("doc_id", "class_id", "n_links")
    alone = every.where("doc_id is null or set_a is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(alone)
