"""Tag recommendation for Q&A posts.

Posts come from a one-element-per-line XML dump. Posts with two or more tag
entries give the training pairs; tags get dense ids in code-point order; an
alternating-least-squares factorization of the all-ones post x tag matrix
scores every (post, tag) cell, and the best tags per requested post are the
suggestions. Posts that the model doesn't know get factors from the tags they have.

Scale notes: parsing is narrow; the vocabulary is one aggregation; the
ratings join the vocabulary on the tag (a dimension-sized side that adaptive
execution broadcasts when its measured size allows); ALS shuffles factor
blocks per iteration and keeps its ratings persisted; suggestions come from
products of blocks of factors, of which only the best tags of each post leave a
task, so (post, tag) candidate rows are only materialised where a job's output
is that table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ids import dense_index
from quarry.functions.once import evaluate_once
from quarry.functions.posts import (
    creation_year, is_row_element, post_id, tag_list)

# Matrix factorization settings of the tag model.
RANK = 30
MAX_ITER = 10
REG_PARAM = 0.01
SEED = 42


def _line_place() -> Column:
    return F.concat(F.lit("line "), F.col("line_no").cast("string"))


def parse_post_rows(lines: DataFrame) -> DataFrame:
    """Post id and tag list of every ``<row .../>`` line of the dump."""
    rows = lines.where(is_row_element(F.col("line")))
    return evaluate_once(rows, ["line_no"], post_id=post_id(F.col("line"), _line_place()),
                         tags=tag_list(F.col("line")))


def tag_posts_by_year(lines: DataFrame) -> DataFrame:
    """Distinct posts carrying each tag per creation year, over every tagged
    post (one-tag posts included): the tag-popularity trend of the dump."""
    rows = lines.where(is_row_element(F.col("line")))
    parsed = evaluate_once(rows, [], year=creation_year(F.col("line")),
                           post_id=post_id(F.col("line"), _line_place()),
                           tags=tag_list(F.col("line")))
    pairs = parsed.select("year", "post_id", F.explode(F.array_distinct("tags")).alias("tag"))
    return pairs.groupBy("year", "tag").agg(F.countDistinct("post_id").alias("posts"))


def post_tag_pairs(lines: DataFrame) -> DataFrame:
    """One row per tag entry of posts with at least two entries."""
    posts = parse_post_rows(lines).where(F.size("tags") >= 2)
    return posts.select("line_no", "post_id", F.posexplode("tags").alias("_pos", "tag")) \
        .select("line_no", (F.col("_pos") + 1).cast("int").alias("position"), "post_id", "tag")


def tag_vocabulary(pairs: DataFrame) -> DataFrame:
    """Each distinct tag with a dense id (1..V, code-point order) and the
    number of distinct posts carrying it."""
    per_tag = pairs.groupBy("tag").agg(F.countDistinct("post_id").alias("posts"))
    return dense_index(per_tag, "tag", "tag_id").select("tag", "tag_id", "posts")


def tag_ratings(pairs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every pair encoded by its tag id, rating 1.0 (repeats kept)."""
    return pairs.join(vocabulary.select("tag", "tag_id"), "tag") \
        .select("post_id", "tag_id", F.lit(1.0).alias("rating"))


def tag_cooccurrence(pairs: DataFrame) -> DataFrame:
    """Distinct posts per unordered pair of different tags. Each post's tag
    set is gathered once (a post is a small group), pairs are generated inside
    that row, and the pair counts aggregate map-side before the shuffle."""
    sets = pairs.groupBy("post_id").agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    pair_lists = F.transform(
        F.col("tags"),
        lambda a, i: F.transform(F.slice(F.col("tags"), i + 2, F.size(F.col("tags"))),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    exploded = sets.select(F.explode(F.flatten(pair_lists)).alias("p"))
    return exploded.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")) \
        .agg(F.count(F.lit(1)).alias("posts"))


def requested_posts(requests: DataFrame) -> DataFrame:
    """Distinct requested post ids (a repeated request counts once)."""
    return requests.select("post_id").distinct()


def first_requested_post(requests: DataFrame) -> DataFrame:
    """The post of the lowest request id, as a one-row DataFrame."""
    return requests.orderBy("request_id").limit(1).select("post_id")


def vocabulary_size(vocabulary: DataFrame) -> int:
    """Number of tags, checking that the ids are exactly 1..V."""
    row = vocabulary.agg(F.count(F.lit(1)).alias("n"), F.max("tag_id").alias("top"),
                         F.min("tag_id").alias("low")).first()
    if row.n and (row.top != row.n or row.low != 1):
        raise ValueError("tag ids are not dense from 1")
    return int(row.n or 0)


def candidate_pairs(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every requested post with every vocabulary tag id. Tag ids are dense
    (1..V), so each post row generates its V ids: no join and no broadcast.
    The posts, few and often in one partition, are dealt out first."""
    size = vocabulary_size(vocabulary)
    if size == 0:
        return posts.select("post_id", F.lit(None).cast("int").alias("tag_id")).limit(0)
    slots = posts.sparkSession.sparkContext.defaultParallelism
    return posts.repartition(slots, "post_id").select("post_id", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("tag_id"))


# Tags per item block of the factorization: the tag side is a vocabulary, so
# it needs few blocks; the post side grows with the data and gets one block
# per task slot.
TAGS_PER_BLOCK = 5_000


def als(implicit: bool = False, rank: int = RANK, max_iter: int = MAX_ITER,
        reg: float = REG_PARAM, seed: int = SEED, post_blocks: int = 10,
        tag_blocks: int = 10) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, seed=seed,
               userCol="post_id", itemCol="tag_id", ratingCol="rating",
               coldStartStrategy="drop", nonnegative=False,
               numUserBlocks=post_blocks, numItemBlocks=tag_blocks,
               intermediateStorageLevel="MEMORY_AND_DISK", finalStorageLevel="MEMORY_AND_DISK")


def train_tag_model(ratings: DataFrame, implicit: bool = False, **settings) -> ALSModel:
    """Fit the factorization. The ratings are persisted (memory, spilling to
    disk) because every iteration rereads them; ALS checkpoints its factor
    lineage into the session's checkpoint directory. Post blocks follow the
    cluster's parallelism, tag blocks the vocabulary size."""
    spark = ratings.sparkSession
    cached = ratings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if "post_blocks" not in settings or "tag_blocks" not in settings:
            slots = max(1, spark.sparkContext.defaultParallelism)
            tags = cached.agg(F.max("tag_id")).first()[0] or 1
            settings.setdefault("post_blocks", slots)
            settings.setdefault("tag_blocks", max(1, min(slots, tags // TAGS_PER_BLOCK + 1)))
        return als(implicit, **settings).fit(cached)
    finally:
        cached.unpersist()


def model_factors(model: ALSModel) -> DataFrame:
    posts = model.userFactors.select(F.lit("post").alias("entity"), F.col("id").cast("int"),
                                     "features")
    tags = model.itemFactors.select(F.lit("tag").alias("entity"), F.col("id").cast("int"),
                                    "features")
    return posts.unionByName(tags).select(
        "entity", "id", F.col("features").cast("array<float>").alias("features"))


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0).cast("float"), lambda acc, x: acc + x)


def score_candidates(model: ALSModel, candidates: DataFrame) -> DataFrame:
    """Dot product of post and tag factors for each candidate; candidates of
    posts unknown to the model drop out in the inner join.

    Candidates made from few posts look as small as these to the planner, which
    would send the whole pair table through Spark's driver. A merge join never does."""
    posts = model.userFactors.select(F.col("id").alias("post_id"), F.col("features").alias("pf"))
    tags = model.itemFactors.select(F.col("id").alias("tag_id"), F.col("features").alias("tf"))
    scored = candidates.join(posts.hint("merge"), "post_id").join(tags, "tag_id")
    return scored.select("post_id", "tag_id", _dot(F.col("pf"), F.col("tf")).cast("float")
                         .alias("score"))


def format_score(score: Column) -> Column:
    """Score text with exactly three decimals, rounded half-up from the
    score's shortest decimal form."""
    exact = score.cast("string").try_cast("decimal(38,12)")
    return F.round(exact, 3).cast("decimal(38,3)").cast("string")


# Factors that meet in one task: a product has at most this many scores.
POSTS_PER_BLOCK, TAGS_PER_PRODUCT = 1024, 8192


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return np.array(lists.to_pylist(), np.float64)


def _best_of_block(posts: pa.Table, tags: pa.Table) -> pa.Table:
    """The ``most`` highest scores of each post among a block of tags, without the
    tags it ``has``. Equal scores go to the lower tag id."""
    found = {"number": [], "tag_id": [], "score": []}
    if posts.num_rows and tags.num_rows:
        ids = tags["tag_id"].to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        scores = (_matrix(posts["features"]) @ _matrix(tags["features"])[order].T).astype(np.float32)
        for number, most, has, row in zip(posts["number"].to_pylist(), posts["most"].to_pylist(),
                                          posts["has"].to_pylist(), scores):
            left = np.flatnonzero(~np.isin(ids, has)) if has else np.arange(len(ids))
            if most < len(left):  # all that reach the last place's score, ties included
                left = left[row[left] >= np.partition(row[left], -most)[-most]]
            best = left[np.argsort(-row[left], kind="stable")[:most]]
            found["number"] += [number] * len(best)
            found["tag_id"] += ids[best].tolist()
            found["score"] += row[best].tolist()
    return pa.table(found, pa.schema([("number", pa.int64()), ("tag_id", pa.int32()), ("score", pa.float32())]))


def best_tags(posts: DataFrame, tag_factors: DataFrame) -> DataFrame:
    """The tags with the highest scores for each post: number, tag_id, score, rank.

    ``posts`` has number (a unique long), features, most (how many tags) and has
    (array of tag ids to leave out, or null); ``tag_factors`` are a model's
    (id, features). Scores stay in the task that computes them, except the best of each block.
    """
    known, tags = (df.agg(F.count("*")).first()[0] for df in (posts, tag_factors))
    post_blocks, tag_blocks = known // POSTS_PER_BLOCK + 1, tags // TAGS_PER_PRODUCT + 1
    deal = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = posts.select("number", "features", F.col("most").cast("long").alias("most"), "has",
                        deal("number", post_blocks).alias("post_block"), every(tag_blocks).alias("tag_block"))
    right = tag_factors.select(F.col("id").alias("tag_id"), "features", every(post_blocks).alias("post_block"),
                               deal("id", tag_blocks).alias("tag_block"))
    found = left.groupBy("post_block", "tag_block").cogroup(right.groupBy("post_block", "tag_block")) \
        .applyInArrow(_best_of_block, "number long, tag_id int, score float")
    w = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("tag_id").asc())
    return found.withColumn("rank", F.row_number().over(w).cast("int")) \
        .join(posts.select("number", "most"), "number").where("rank <= most").drop("most")


def rank_scores(scores: DataFrame, vocabulary: DataFrame, n: int,
                min_score: float | None = None) -> DataFrame:
    """Per post: keep scores strictly above ``min_score`` (if given), rank by
    score descending then tag id, keep ranks 1..n, decode the tag text and
    format the score. The ranking window is planned with a per-group limit."""
    kept = scores if min_score is None else scores.where(F.col("score") > F.lit(min_score))
    w = Window.partitionBy("post_id").orderBy(F.col("score").desc(), F.col("tag_id").asc())
    ranked = kept.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where(F.col("rank") <= n)
    return ranked.join(vocabulary.select("tag_id", "tag"), "tag_id") \
        .select("post_id", "rank", "tag", format_score(F.col("score")).alias("score"))


def suggestion_lists(ranked: DataFrame) -> DataFrame:
    """One ordered (tag, score) list per post; each list holds at most n
    entries, so the per-post gather is bounded."""
    gathered = ranked.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "tag", "score"))).alias("_s"))
    return gathered.select("post_id", F.transform(
        "_s", lambda s: F.struct(s["tag"].alias("tag"), s["score"].alias("score")))
        .alias("suggestions"))


def recommend(model: ALSModel, posts: DataFrame, vocabulary: DataFrame, n: int = 10,
              min_score: float | None = None, exclude: DataFrame | None = None) -> DataFrame:
    """Best n tags per requested post known to the model.

    Equal scores are ordered by tag id however many there are. ``exclude``
    (post_id, tag_id) removes tags a post already has, before the ranking.
    """
    found = _best_for_posts(model, posts.select("post_id", F.lit(n).alias("most")).distinct(), exclude)
    kept = found if min_score is None else found.where(F.col("score") > F.lit(min_score))
    return kept.join(vocabulary.select("tag_id", "tag"), "tag_id") \
        .select("post_id", "rank", "tag", format_score(F.col("score")).alias("score"))


def _best_for_posts(model: ALSModel, wanted: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """``best_tags`` for the posts of ``wanted`` (post_id, most) that the model knows."""
    factors = model.userFactors.select(F.col("id").alias("post_id"), "features")
    known = wanted.join(factors, "post_id")
    if exclude is None:
        known = known.withColumn("has", F.lit(None).cast("array<int>"))
    else:
        own = exclude.join(wanted, "post_id", "left_semi").groupBy("post_id").agg(F.collect_set("tag_id").alias("has"))
        known = known.join(own, "post_id", "left")
    return best_tags(known.withColumn("number", F.col("post_id").cast("long")), model.itemFactors) \
        .withColumn("post_id", F.col("number").cast("int"))


def serve_orders(model: ALSModel, orders: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The ``max_tags`` best tags for the post of each order (order_id, post_id,
    max_tags), without a threshold; none for a post the model doesn't know."""
    asked = orders.where("max_tags > 0").select("order_id", F.col("post_id").try_cast("int").alias("post_id"),
                                                "max_tags")
    most = asked.groupBy("post_id").agg(F.max("max_tags").alias("most"))
    ranked = _best_for_posts(model, most).join(vocabulary.select("tag_id", "tag"), "tag_id")
    return ranked.join(asked, "post_id").where("rank <= max_tags") \
        .select("order_id", F.col("post_id").cast("long"), "rank", "tag", format_score(F.col("score")).alias("score"))


def folded_factors(tag_sets: DataFrame, tag_factors: DataFrame, reg: float = REG_PARAM) -> DataFrame:
    """Factors of posts that the implicit model wasn't trained on: number, features.

    ``tag_sets`` has number and has (array of distinct tag ids). With the tag
    factors unchanged, a post's factors solve the small least-squares system that
    training solves for a post with these tags, each rated one.
    """
    rank = F.size("features")
    products = tag_factors.select(F.posexplode("features").alias("row", "x"), "features") \
        .select("row", "x", F.posexplode("features").alias("column", "y"))
    cells = products.groupBy("row", "column").agg(F.sum(F.col("x").cast("double") * F.col("y"))).collect()
    width = tag_factors.select(rank).first()[0]  # a few dozen
    gram = np.zeros((width, width))
    for row, column, total in cells:
        gram[row, column] = total

    @F.arrow_udf("array<float>")
    def solved(sets: pa.Array) -> pa.Array:
        out = []
        for features in sets.to_pylist():
            own = np.array(features, np.float64)
            system = gram + own.T @ own + reg * len(own) * np.eye(width)
            out.append(np.linalg.solve(system, 2 * own.sum(0)).astype(np.float32))
        return pa.array(out, pa.list_(pa.float32()))

    return tag_sets.select("number", F.explode("has").alias("id")).join(tag_factors, "id") \
        .groupBy("number").agg(F.sort_array(F.collect_list("features")).alias("own")) \
        .select("number", solved("own").alias("features"))


def suggest_for_tagged(posts: DataFrame, model: ALSModel, vocabulary: DataFrame, n: int = 10) -> DataFrame:
    """Further tags for posts (archive_id, position, post_id, tags) that came after
    the implicit model was trained, ranked from 1. Posts with the same known tags
    are served once; posts without any get nothing."""
    known = posts.select("archive_id", "position", "post_id", F.explode(F.array_distinct("tags")).alias("tag")) \
        .join(vocabulary.select("tag", "tag_id"), "tag").groupBy("archive_id", "position", "post_id") \
        .agg(F.sort_array(F.collect_list("tag_id")).alias("has")).persist(StorageLevel.MEMORY_AND_DISK)
    sets = dense_index(known.select("has").distinct(), "has", "number") \
        .select(F.col("number").cast("long"), "has", F.lit(n).alias("most")).persist(StorageLevel.MEMORY_AND_DISK)
    best = best_tags(sets.join(folded_factors(sets, model.itemFactors), "number"), model.itemFactors)
    return known.join(sets.select("has", "number"), "has").join(best, "number") \
        .join(vocabulary.select("tag_id", "tag"), "tag_id") \
        .select("archive_id", "position", "post_id", "rank", "tag", format_score(F.col("score")).alias("score"))


def companion_tags(posts: DataFrame, pairs: DataFrame, n: int = 10) -> DataFrame:
    """For posts (post_id, tags) with one distinct tag, the ``n`` tags that most
    often stand beside it on other posts.

    The ranking is made once per known tag. share: of the multi-tag posts with
    the known tag, those that carry the suggested one too.
    """
    both = tag_cooccurrence(pairs)
    sides = both.select(F.col("tag_a").alias("known_tag"), F.col("tag_b").alias("tag"), "posts").unionByName(
        both.select(F.col("tag_b").alias("known_tag"), F.col("tag_a").alias("tag"), "posts"))
    order = Window.partitionBy("known_tag").orderBy(F.desc("posts"), "tag")
    best = sides.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    totals = pairs.groupBy(F.col("tag").alias("known_tag")).agg(F.countDistinct("post_id").alias("_all"))
    single = posts.select("post_id", F.explode("tags").alias("tag")).groupBy("post_id").agg(
        F.min("tag").alias("known_tag"), F.max("tag").alias("_last")).where("known_tag = _last")
    return single.join(best.join(totals, "known_tag"), "known_tag").select(
        "post_id", "known_tag", "rank", "tag", "posts", (F.col("posts") / F.col("_all")).alias("share"))


def holdout_split(pairs: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hide one tag of every post that has two or more distinct tags: the tag
    with the smallest hash of (post, tag), a fixed pseudo-random choice.
    Returns (training ratings, hidden (post_id, tag_id))."""
    distinct = pairs.select("post_id", "tag").distinct() \
        .join(vocabulary.select("tag", "tag_id"), "tag")
    w = Window.partitionBy("post_id")
    marked = distinct.withColumn("_h", F.xxhash64("post_id", "tag")) \
        .withColumn("_n", F.count(F.lit(1)).over(w)) \
        .withColumn("_min", F.min("_h").over(w))
    hidden_flag = (F.col("_n") >= 2) & (F.col("_h") == F.col("_min"))
    hidden = marked.where(hidden_flag).select("post_id", "tag_id")
    train = marked.where(~hidden_flag).select("post_id", "tag_id", F.lit(1.0).alias("rating"))
    return train, hidden


def holdout_hits(model: ALSModel, train: DataFrame, hidden: DataFrame,
                 vocabulary: DataFrame, n: int = 10) -> DataFrame:
    """Posts evaluated, hits (hidden tag within the top n suggestions that
    leave out the post's remaining tags) and the hit rate."""
    suggestions = recommend(model, hidden.select("post_id"), vocabulary, n,
                            exclude=train.select("post_id", "tag_id"))
    found = suggestions.join(vocabulary.select("tag", "tag_id"), "tag") \
        .join(hidden, ["post_id", "tag_id"], "left_semi")
    evaluated = hidden.join(model.userFactors.select(F.col("id").alias("post_id")), "post_id",
                            "left_semi").select("post_id").distinct()
    hit_posts = found.select("post_id").distinct().withColumn("_hit", F.lit(1))
    counted = evaluated.join(hit_posts, "post_id", "left").agg(
        F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("_hit"), F.lit(0)).alias("hits"))
    return counted.select(
        "posts", F.col("hits").cast("long"),
        (F.col("hits") / F.greatest(F.col("posts"), F.lit(1))).alias("hit_rate"))
