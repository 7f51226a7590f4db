"""Post parsing, vocabulary, co-occurrence and tag-model properties."""

import itertools
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.ids import dense_index
from quarry.operators import tags
from quarry.plans import tag_jobs
from tests.helpers import data_dir


def dump(spark, elements):
    lines = ['<?xml version="1.0" encoding="utf-8"?>', "<posts>"] + \
        [f"  {e}" for e in elements] + ["</posts>"]
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)],
                                 "line_no long, line string")


def test_parse_rows(spark):
    df = dump(spark, [
        '<row Id="1" ParentId="7" Tags="&lt;c#&gt;&lt;.net&gt;" />',
        '<row Id="2" Tags="&lt;lonely&gt;" />',
        '<row Id="3" />',
        '<row Id="4" Tags="&lt;sql&gt;&lt;sql&gt;" OwnerUserId="5" />',
        '<row Id="5" Tags="" />',
        '<row Id="6" Tags="&lt;a&amp;b&gt;&lt;C++&gt;" />',
    ])
    got = {r.post_id: r.tags for r in tags.parse_post_rows(df).collect()}
    assert got == {1: ["c#", ".net"], 2: ["lonely"], 3: [], 4: ["sql", "sql"], 5: [],
                   6: ["a&b", "C++"]}
    pairs = tags.post_tag_pairs(df).orderBy("line_no", "position").collect()
    assert [(r.post_id, r.position, r.tag) for r in pairs] == [
        (1, 1, "c#"), (1, 2, ".net"), (4, 1, "sql"), (4, 2, "sql"), (6, 1, "a&b"), (6, 2, "C++")]
    vocab = tags.tag_vocabulary(tags.post_tag_pairs(df)).orderBy("tag_id").collect()
    assert [(r.tag, r.tag_id, r.posts) for r in vocab] == [
        (".net", 1, 1), ("C++", 2, 1), ("a&b", 3, 1), ("c#", 4, 1), ("sql", 5, 1)]


@pytest.mark.parametrize("element", ['<row PostTypeId="1" Tags="&lt;a&gt;" />',
                                     '<row Id="x1" Tags="&lt;a&gt;" />'])
def test_missing_or_bad_id_fails(spark, element):
    with pytest.raises(Exception, match="numeric Id"):
        tags.parse_post_rows(dump(spark, [element])).collect()


def test_dense_index_matches_sorted_order(spark):
    words = [f"w{i:04d}" for i in range(0, 3000, 7)] + ["Z", "a", "é", "ä"]
    df = spark.createDataFrame([(w,) for w in words], "tag string").repartition(5)
    got = [(r.tag, r.tag_id) for r in dense_index(df, "tag", "tag_id", 4).orderBy("tag_id")
           .collect()]
    expected = sorted(words, key=lambda s: s.encode("utf-8"))
    assert got == [(w, i + 1) for i, w in enumerate(expected)]


def test_cooccurrence_matches_brute_force(spark):
    posts = {1: ["a", "b", "c", "a"], 2: ["b", "c"], 3: ["c", "d"], 4: ["a", "a"]}
    rows = [(p, i + 1, p, t) for p, ts in posts.items() for i, t in enumerate(ts)]
    pairs = spark.createDataFrame(rows, "line_no long, position int, post_id int, tag string")
    got = {(r.tag_a, r.tag_b): r.posts for r in tags.tag_cooccurrence(pairs).collect()}
    expected = Counter(pair for ts in posts.values()
                       for pair in itertools.combinations(sorted(set(ts)), 2))
    assert got == dict(expected)


def planted_pairs(spark):
    """Two disjoint tag clusters; every post draws three tags from one."""
    rows = []
    for post in range(1, 201):
        cluster = ["a1", "a2", "a3", "a4", "a5"] if post % 2 else ["b1", "b2", "b3", "b4", "b5"]
        for k in range(3):
            rows.append((post, k + 1, post, cluster[(post + k) % 5]))
    return spark.createDataFrame(rows, "line_no long, position int, post_id int, tag string")


def test_model_properties(spark):
    pairs = planted_pairs(spark)
    vocab = tags.tag_vocabulary(pairs).cache()
    ratings = tags.tag_ratings(pairs, vocab).cache()
    explicit = tags.train_tag_model(ratings, rank=8, max_iter=8)
    factors = tags.model_factors(explicit)
    assert factors.where("entity = 'post'").count() == 200
    assert factors.where("entity = 'tag'").count() == 10
    scored = tags.score_candidates(explicit, ratings.select("post_id", "tag_id"))
    mean = scored.agg(F.avg("score")).first()[0]
    assert 0.8 <= mean <= 1.2
    requested = spark.createDataFrame([(1,), (2,), (999,)], "post_id int")
    recs = tags.recommend(explicit, requested, vocab, n=4, min_score=0.5).collect()
    assert {r.post_id for r in recs} <= {1, 2}
    for post in (1, 2):
        mine = sorted((r for r in recs if r.post_id == post), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1)) and len(mine) <= 4
        scores = [float(r.score) for r in mine]
        assert scores == sorted(scores, reverse=True) and all(s >= 0.5 for s in scores)


def test_implicit_model_separates_clusters(spark):
    pairs = planted_pairs(spark)
    vocab = tags.tag_vocabulary(pairs).cache()
    ratings = tags.tag_ratings(pairs, vocab).cache()
    model = tags.train_tag_model(ratings, implicit=True, rank=2, max_iter=10)
    requested = spark.createDataFrame([(1,), (2,)], "post_id int")
    recs = tags.recommend(model, requested, vocab, n=2, exclude=ratings).collect()
    for r in recs:
        assert r.tag[0] == ("a" if r.post_id == 1 else "b")
    assert len(recs) == 4


def test_rank_and_lists_on_fixed_scores(spark):
    vocab = spark.createDataFrame([("t1", 1), ("t2", 2), ("t3", 3)], "tag string, tag_id int")
    scores = spark.createDataFrame(
        [(1, 1, 0.5), (1, 2, 0.525), (1, 3, 0.525), (2, 1, 0.1)],
        "post_id int, tag_id int, score double")
    ranked = tags.rank_scores(scores, vocab, n=10, min_score=0.5).orderBy("post_id", "rank")
    assert [(r.post_id, r.rank, r.tag, r.score) for r in ranked.collect()] == [
        (1, 1, "t2", "0.525"), (1, 2, "t3", "0.525")]
    lists = tags.suggestion_lists(ranked).collect()
    assert [(s.tag, s.score) for s in lists[0].suggestions] == [("t2", "0.525"), ("t3", "0.525")]


def test_saved_model_is_reused_for_suggestions(spark):
    path = tempfile.mkdtemp(prefix="tag-model-") + "/model"
    factors = tag_jobs.train_tag_model(spark, data_dir("sf0.001"), model_path=path)
    assert factors.where("entity = 'tag'").count() > 0
    first = tag_jobs.recommend_tags_batch(spark, data_dir("sf0.001"), model_path=path).collect()
    again = tag_jobs.recommend_tags_batch(spark, data_dir("sf0.001"), model_path=path).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) and first


def test_candidate_pairs_are_not_broadcast(spark):
    pairs = planted_pairs(spark)
    vocab = tags.tag_vocabulary(pairs).cache()
    model = tags.train_tag_model(tags.tag_ratings(pairs, vocab), rank=4, max_iter=2)
    requested = spark.createDataFrame([(1,), (2,), (999,)], "post_id int")
    scored = tags.score_candidates(model, tags.candidate_pairs(requested, vocab))
    assert len(scored.collect()) == 20
    plan = scored._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    pair_table = next(i for i, line in enumerate(plan) if "Generate explode(" in line)
    above = [line for i, line in enumerate(plan[:pair_table]) if depth[i] < min(depth[i + 1:pair_table + 1])]
    # Later joins know the measured size of what they get; the first one can't.
    assert "SortMergeJoin" in [line for line in above if "Join" in line][-1]
