"""Tags after training: posts that the model doesn't know, a dictionary that
grows, and the choice of settings."""

import os

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from quarry.operators import tag_dictionary, tags
from quarry.plans import stream_jobs, tag_jobs
from tests.helpers import data_dir


def test_best_tags_equal_sorting_all(spark, monkeypatch):
    monkeypatch.setattr(tags, "POSTS_PER_BLOCK", 5)
    monkeypatch.setattr(tags, "TAGS_PER_PRODUCT", 7)  # so that several blocks meet
    rng = np.random.default_rng(4)
    posts = [(i, rng.integers(-2, 3, 2).astype(float).tolist(), i % 9, [3, 5] if i % 2 else None) for i in range(23)]
    factors = [(i, rng.integers(-2, 3, 2).astype(float).tolist()) for i in range(1, 31)]  # many equal scores
    found = tags.best_tags(spark.createDataFrame(posts, "number long, features array<float>, most int, has array<int>"),
                           spark.createDataFrame(factors, "id int, features array<float>"))
    expected = []
    for number, features, most, has in posts:
        ranked = sorted((-float(np.dot(features, f)), i) for i, f in factors if i not in (has or []))[:most]
        expected += [(number, i, -score, rank) for rank, (score, i) in enumerate(ranked, 1)]
    assert sorted((r["number"], r["tag_id"], r["score"], r["rank"]) for r in found.collect()) == sorted(expected)


def test_new_posts_get_what_training_gives(spark, tmp_path):
    folder = data_dir("sf0.001")
    model = tag_jobs.TagModel(spark, folder, implicit=True)
    scores = {}
    for row in tags.score_candidates(model.model, model.ratings.select("post_id").distinct()
                                     .crossJoin(model.vocabulary.select("tag_id"))).join(model.vocabulary, "tag_id").collect():
        scores[row["post_id"], row["tag"]] = row["score"]
    trained = model.pairs.groupBy("post_id").agg(F.collect_list("tag").alias("tags")).collect()
    posts = [(1, i, r.post_id, r.tags) for i, r in enumerate(trained) if len(set(r.tags)) == len(r.tags)]
    posts += [(2, 1, 9, [*posts[0][3][::-1], posts[0][3][0], "not known"]), (2, 2, 9, ["not known"]), (2, 3, 9, [])]
    df = spark.createDataFrame(posts, "archive_id long, position int, post_id int, tags array<string>")
    found = tags.suggest_for_tagged(df, model.model, model.vocabulary).collect()
    first = [(r.rank, r.tag, r.score) for r in found if (r.archive_id, r.position) == (1, posts[0][1])]
    assert sorted(first) == sorted((r.rank, r.tag, r.score) for r in found if r.archive_id == 2)
    own = {(a, p): set(names) for a, p, _, names in posts}
    assert {(r.archive_id, r.position) for r in found} == set(own) - {(2, 2), (2, 3)}
    for r in found:
        assert r.tag not in own[r.archive_id, r.position]
        assert r.archive_id == 2 or abs(float(r.score) - scores[r.post_id, r.tag]) < 0.01


def test_new_post_stream_resumes(spark, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path / "root")
    first = stream_jobs.suggest_tags_for_new_posts(spark, folder, root).collect()
    again = stream_jobs.suggest_tags_for_new_posts(spark, folder, root).collect()
    assert first and sorted(first) == sorted(again)
    assert len({(r.archive_id, r.position, r.rank) for r in first}) == len(first)


def test_dictionary_keeps_its_ids(spark, tmp_path):
    vocabulary = spark.createDataFrame([("b", 1), ("d", 2)], "tag string, tag_id int")
    posts = spark.createDataFrame([(1, ["z", "b"]), (1, ["a", "a"]), (1, ["single"]), (2, ["a", "c", "B"]), (3, ["0", "z"])],
                                  "archive_id long, tags array<string>")
    expected = [("b", 1, None), ("d", 2, None), ("a", 3, 1), ("z", 4, 1), ("B", 5, 2), ("c", 6, 2), ("0", 7, 3)]
    rows = lambda path: sorted(map(tuple, tag_dictionary.read(spark, path).collect()), key=lambda r: r[1])
    for name, groups in {"one": [[1], [2], [3]], "two": [[1, 2], [2, 3]], "all": [[1, 2, 3], [1, 2, 3]]}.items():
        path = str(tmp_path / name)
        tag_dictionary.start(vocabulary, path)
        for group in groups:
            tag_dictionary.extend(spark, path, posts.where(F.col("archive_id").isin(group)))
        assert rows(path) == expected
    os.remove(f"{path}/part=1/_SUCCESS")  # as a failed run leaves it
    assert rows(path) == expected[:2]
    tag_dictionary.extend(spark, path, posts)
    assert rows(path) == expected


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_tuned_model_is_saved_with_its_tags(spark, tmp_path, scale):
    path = str(tmp_path / "model")
    rows = tag_jobs.tune_tag_model(spark, data_dir(scale), path).collect()
    assert [r.place for r in rows] == list(range(1, len(tag_jobs.SETTINGS) + 1))
    assert [r.hits for r in rows] == sorted((r.hits for r in rows), reverse=True)
    assert {(r.feedback, r.factors, r.regularization) for r in rows} == set(tag_jobs.SETTINGS)
    assert ALSModel.load(path).rank == rows[0].factors
    assert tag_jobs.recommend_tags_batch(spark, data_dir(scale), path).columns == ["post_id", "rank", "tag", "score"]
