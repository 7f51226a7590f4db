"""Streams over tables stored as folders, and models kept for later."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from quarry.plans import stream_jobs, tag_jobs, visit_jobs
from quarry.sources.tables import TOPIC_RECORD_SCHEMA, stream_table
from quarry.streaming import devices as streams
from tests.helpers import assert_same_rows, data_dir


def test_stream_reads_a_table_stored_as_part_files(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "visit_log_lines.parquet"))
    lines.repartition(3).write.parquet(str(tmp_path / "visit_log_lines.parquet"))
    streamed = stream_jobs.country_counts_stream(spark, str(tmp_path))
    whole = visit_jobs.visit_counts_by_country(spark, str(tmp_path))
    assert streamed.count() > 1
    assert_same_rows(streamed.select(sorted(streamed.columns)).collect(),
                     whole.select(sorted(whole.columns)).collect())


def test_saved_model_keeps_its_tags_when_new_ones_enter(spark, tmp_path):
    folder, path = data_dir("sf0.001"), str(tmp_path / "model")
    tag_jobs.train_tag_model(spark, folder, path).count()
    before = tag_jobs.recommend_tags_batch(spark, folder, path).collect()
    posts = spark.read.parquet(os.path.join(folder, "post_dump_lines.parquet"))
    new = spark.createDataFrame([(10 ** 9, '<row Id="999999" Tags="&lt;aaa&gt;&lt;aab&gt;" />')],
                                "line_no long, line string")
    posts.unionByName(new).write.parquet(str(tmp_path / "later/post_dump_lines.parquet"))
    requests = spark.read.parquet(os.path.join(folder, "tag_requests.parquet"))
    requests.write.parquet(str(tmp_path / "later/tag_requests.parquet"))
    after = tag_jobs.recommend_tags_batch(spark, str(tmp_path / "later"), path).collect()
    assert len(before) > 0
    assert_same_rows(before, after)


def test_outages_lie_between_readings(spark):
    from quarry.operators import devices
    times = ["2026-03-02 10:00:05", "2026-03-02 10:00:50", "2026-03-02 10:02:00", "2026-03-02 10:03:59",
             "2026-03-02 23:59:00", "2026-03-03 00:00:10", "2026-03-05 00:00:00"]
    readings = spark.createDataFrame([(t,) for t in times], "arrival string").selectExpr("timestamp(arrival) arrival")
    found = devices.outages(readings).selectExpr("string(outage_start)", "string(outage_end)", "minutes").collect()
    assert sorted(map(tuple, found)) == [
        ("2026-03-02 10:01:00", "2026-03-02 10:02:00", 1), ("2026-03-02 10:04:00", "2026-03-02 23:59:00", 835),
        ("2026-03-03 00:01:00", "2026-03-05 00:00:00", 2879)]
    assert devices.outages(readings.limit(0)).count() == 0


def test_companion_tags(spark):
    from quarry.operators import tags
    posts = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "c"]), (3, ["a", "c"]), (4, ["a"]), (5, ["a", "a"]),
                                   (6, ["z"]), (7, [])], "post_id int, tags array<string>")
    pairs = posts.where("size(tags) > 1").selectExpr("post_id", "explode(tags) tag")
    assert sorted(map(tuple, tags.companion_tags(posts, pairs).collect())) == [
        (p, "a", r, t, n, n / 4) for p in (4, 5) for r, t, n in ((1, "c", 2), (2, "b", 1))]


RECORDS = ("topic string, partition int, offset long, timestamp timestamp, timestamp_type int, "
           "key binary, value binary")


def records(spark, folder, payloads):
    rows = [("device-status", 0, i, dt.datetime(2026, 3, 2, 10, i), 0, None, bytearray(p.encode()))
            for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{folder}/device_status_records.parquet")
    return stream_table(spark, str(folder), "device_status_records", TOPIC_RECORD_SCHEMA)


def test_only_invalid_records_give_no_window(spark, tmp_path):
    records(spark, tmp_path, ["broken", "{}"])
    assert stream_jobs.device_minute_stats(spark, str(tmp_path)).count() == 0


def test_batch_replayed_in_a_later_minute_counts_once(spark, tmp_path, monkeypatch):
    stream = records(spark, tmp_path, ['{"value":1}', '{"value":2}'])
    paths = streams.StreamPaths(str(tmp_path / "out"))
    for minute in ("10:00", "10:05"):
        monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(f"2026-03-02 {minute}:00").cast("timestamp"))
        found = streams.processing_time_stats(spark, stream, paths).collect()
        assert [r["readings"] for r in found] == [2]
        shutil.move(paths.checkpoint("processing"), tmp_path / f"lost-{minute[-2:]}")
