"""Jobs without an SQL statement, checked against brute-force computations
on the sf0.01 tables: approximate aggregates within their stated error, model
factors and scores against numpy, suggestion lists against their rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import devices, tags, visits
from quarry.plans import device_jobs, salary_jobs, stream_jobs, tag_jobs, visit_jobs
from quarry.sources.tables import read_table
from tests.helpers import data_dir

SCALE = "sf0.01"


def rank_ok(values, value, target, slack):
    ranks = [i + 1 for i, x in enumerate(values) if x == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_distinct_visitors_within_five_percent(spark):
    folder = data_dir(SCALE)
    got = {r.country_code: r for r in
           visit_jobs.approx_distinct_visitors_by_country(spark, folder).collect()}
    fields = visits.visit_fields(read_table(spark, folder, "visit_log_lines"), "source_ip",
                                 "country_code")
    exact = {r.country_code: r for r in fields.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("v"), F.countDistinct("source_ip").alias("d")).collect()}
    assert set(got) == set(exact)
    for code, row in exact.items():
        assert got[code].visits == row.v
        assert abs(got[code].visitors - row.d) <= 0.05 * row.d


def test_salary_quantiles_within_rank_error(spark):
    folder = data_dir(SCALE)
    salaries = salary_jobs.vacancy_salaries_usd(spark, folder).toPandas()
    for row in salary_jobs.approx_salary_quantiles_by_position(spark, folder).collect():
        values = sorted(salaries[salaries.position == row.position].salary_usd)
        n = len(values)
        assert row.vacancies == n
        assert rank_ok(values, row.p50, math.ceil(0.5 * n), 0.01 * n)
        assert rank_ok(values, row.p90, math.ceil(0.9 * n), 0.01 * n)


def test_minute_medians_within_rank_error(spark):
    folder = data_dir(SCALE)
    readings = devices.decode_readings(read_table(spark, folder, "device_status_records"))
    windows = readings.groupBy(F.date_trunc("minute", "arrival").alias("w")) \
        .agg(F.sort_array(F.collect_list("value")).alias("vals")).collect()
    medians = {r.window_start: r for r in
               device_jobs.approx_device_minute_median(spark, folder).collect()}
    assert len(medians) == len(windows)
    for w in windows:
        m = medians[w.w]
        assert m.readings == len(w.vals)
        assert rank_ok(w.vals, m.median_value, math.ceil(len(w.vals) / 2),
                       max(1, 0.01 * len(w.vals)))


def test_processing_time_stats_cover_every_valid_reading(spark):
    folder = data_dir(SCALE)
    rows = stream_jobs.device_minute_stats_processing_time(spark, folder).collect()
    valid = devices.decode_readings(read_table(spark, folder, "device_status_records"))
    assert sum(r.readings for r in rows) == valid.count()
    assert all(r.min_value <= r.avg_value <= r.max_value for r in rows)


@pytest.fixture(scope="module")
def factors(spark):
    folder = data_dir(SCALE)
    out = {}
    for mode, job in (("explicit", tag_jobs.train_tag_model),
                      ("implicit", tag_jobs.train_tag_model_implicit)):
        f = job(spark, folder).toPandas()
        out[mode] = ({r.id: np.array(r.features) for r in f[f.entity == "post"].itertuples()},
                     {r.id: np.array(r.features) for r in f[f.entity == "tag"].itertuples()})
    return out


def test_model_factor_properties(spark, factors):
    ratings = tag_jobs.tag_ratings(spark, data_dir(SCALE)).toPandas()
    vocabulary = tag_jobs.tag_vocabulary(spark, data_dir(SCALE)).toPandas()
    for mode, (posts, tags) in factors.items():
        assert set(posts) == set(ratings.post_id) and set(tags) == set(vocabulary.tag_id)
        assert all(len(v) == 30 and np.isfinite(v).all() for v in [*posts.values(),
                                                                    *tags.values()])
        scores = np.stack([posts[p] for p in sorted(posts)]) @ \
            np.stack([tags[t] for t in sorted(tags)]).T
        has = np.zeros_like(scores, dtype=bool)
        pi = {p: i for i, p in enumerate(sorted(posts))}
        ti = {t: i for i, t in enumerate(sorted(tags))}
        for p, t in zip(ratings.post_id, ratings.tag_id):
            has[pi[p], ti[t]] = True
        if mode == "explicit":
            mean = np.mean([posts[p] @ tags[t] for p, t in zip(ratings.post_id, ratings.tag_id)])
            assert 0.8 <= mean <= 1.2
        else:
            assert scores[has].mean() - scores[~has].mean() >= 0.3


def test_batch_suggestions_properties(spark):
    folder = data_dir(SCALE)
    vocabulary = {r.tag for r in tag_jobs.tag_vocabulary(spark, folder).collect()}
    known = {r.post_id for r in tag_jobs.tag_ratings(spark, folder).select("post_id").collect()}
    rows = tag_jobs.recommend_tags_batch(spark, folder).collect()
    by_post = {}
    for r in rows:
        by_post.setdefault(r.post_id, []).append(r)
    assert set(by_post) <= known
    for post, items in by_post.items():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1)) and len(items) <= 10
        assert len({r.tag for r in items}) == len(items) and {r.tag for r in items} <= vocabulary
        scores = [float(r.score) for r in items]
        assert scores == sorted(scores, reverse=True) and min(scores) >= 0.5
    lists = {r.post_id: r.suggestions for r in tag_jobs.tag_suggestion_lists(spark, folder)
             .collect()}
    assert set(lists) == set(by_post)


def test_implicit_suggestions_leave_out_own_tags(spark):
    folder = data_dir(SCALE)
    pairs = tag_jobs.post_tag_pairs(spark, folder).toPandas()
    vocabulary_size = tag_jobs.tag_vocabulary(spark, folder).count()
    rows = tag_jobs.recommend_tags_implicit_batch(spark, folder).collect()
    by_post = {}
    for r in rows:
        by_post.setdefault(r.post_id, []).append(r)
    assert by_post
    for post, items in by_post.items():
        own = set(pairs[pairs.post_id == post].tag)
        assert not own & {r.tag for r in items}
        assert len(items) == min(10, vocabulary_size - len(own))


def test_candidate_scores_equal_factor_dot_products(spark):
    folder = data_dir(SCALE)
    pairs = tags.post_tag_pairs(read_table(spark, folder, "post_dump_lines")).cache()
    vocabulary = tags.tag_vocabulary(pairs).cache()
    model = tags.train_tag_model(tags.tag_ratings(pairs, vocabulary))
    requested = tags.requested_posts(read_table(spark, folder, "tag_requests"))
    scored = tags.score_candidates(model, tags.candidate_pairs(requested, vocabulary)).toPandas()
    posts = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    tag_factors = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    known = {r.post_id for r in requested.collect()} & set(posts)
    assert set(scored.post_id) == known and len(scored) == len(known) * len(tag_factors)
    expected = np.array([posts[p] @ tag_factors[t] for p, t in zip(scored.post_id, scored.tag_id)])
    assert np.allclose(scored.score.to_numpy(), expected, rtol=1e-4, atol=1e-5)


def test_holdout_evaluation_is_a_rate(spark):
    rows = tag_jobs.tag_model_holdout_eval(spark, data_dir(SCALE)).collect()
    assert {r.model for r in rows} == {"explicit", "implicit"}
    for r in rows:
        assert 0 <= r.hits <= r.posts and 0.0 <= r.hit_rate <= 1.0 and r.posts > 0
