"""Streaming jobs: a stop and restart from the checkpoint neither loses nor
double counts input, and the final result equals the batch job."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from quarry.operators import devices, salaries, visits
from quarry.sources.tables import (
    TOPIC_RECORD_SCHEMA, VACANCY_LINES_SCHEMA, VISIT_LINES_SCHEMA, read_table, stream_folder)
from quarry.streaming import devices as device_streams
from quarry.streaming import reports
from tests.helpers import assert_same_rows, data_dir


def split_into_files(df, parts, order=None):
    """Number the rows in key order and tag each with its part (0..parts-1)."""
    ordered = df.orderBy(*(order or df.columns[:3])).cache()
    total = ordered.count()
    chunk = -(-total // parts)
    with_index = ordered.rdd.zipWithIndex().map(lambda p: (p[1] // chunk,) + tuple(p[0]))
    return with_index, ordered.schema


def write_part(spark, rows_with_part, schema, part, folder):
    rows = rows_with_part.filter(lambda r: r[0] == part).map(lambda r: r[1:])
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run_in_two_halves(spark, table, schema, run):
    source = tempfile.mkdtemp(prefix="stream-src-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    df = read_table(spark, data_dir("sf0.001"), table)
    rows, schema_ = split_into_files(df, 4)
    for part in (0, 1):
        write_part(spark, rows, schema_, part, source)
    run(stream_folder(spark, source, schema, max_files_per_trigger=1), root)
    for part in (2, 3):
        write_part(spark, rows, schema_, part, source)
    return df, run(stream_folder(spark, source, schema, max_files_per_trigger=1), root)


def test_country_counts_resume(spark):
    df, result = run_in_two_halves(
        spark, "visit_log_lines", VISIT_LINES_SCHEMA,
        lambda lines, root: reports.run_country_counts(spark, lines, f"{root}/counts",
                                                       f"{root}/cp"))
    assert_same_rows(result.collect(), visits.visit_counts_by_country(df).collect())


def test_salary_report_resume(spark):
    df, result = run_in_two_halves(
        spark, "vacancy_feed", VACANCY_LINES_SCHEMA,
        lambda lines, root: reports.run_salary_report(spark, lines, f"{root}/sums",
                                                      f"{root}/cp"))
    assert_same_rows(result.collect(), salaries.salary_by_city_position(df).collect())


def test_device_event_time_resume(spark):
    def run(records, root):
        return device_streams.run_minute_stats(
            spark, records, device_streams.StreamPaths(root), time_col="event_time")

    df, result = run_in_two_halves(spark, "device_status_records", TOPIC_RECORD_SCHEMA, run)
    readings = devices.decode_readings(df).where("has_timestamp")
    assert_same_rows(result.collect(), devices.minute_stats(readings, "event_time").collect(),
                     tol=1e-9)


def test_device_arrival_time_with_quarantine(spark):
    root = tempfile.mkdtemp(prefix="stream-out-")
    df = read_table(spark, data_dir("sf0.001"), "device_status_records")
    source = tempfile.mkdtemp(prefix="stream-src-")
    df.write.mode("overwrite").parquet(source)
    paths = device_streams.StreamPaths(root)
    result = device_streams.run_minute_stats(
        spark, stream_folder(spark, source, TOPIC_RECORD_SCHEMA), paths)
    assert_same_rows(result.collect(), devices.minute_stats(devices.decode_readings(df))
                     .collect(), tol=1e-9)
    quarantined = spark.read.parquet(paths.quarantine)
    assert quarantined.count() == devices.quarantine(df).count()


def test_device_arrival_time_resume_out_of_order(spark):
    """Files ordered by (partition, offset) replay each partition's whole week
    in turn: arrival times jump back, and no record may be lost."""
    def run(records, root):
        return device_streams.run_minute_stats(spark, records, device_streams.StreamPaths(root))

    df, result = run_in_two_halves(spark, "device_status_records", TOPIC_RECORD_SCHEMA, run)
    assert_same_rows(result.collect(), devices.minute_stats(devices.decode_readings(df))
                     .collect(), tol=1e-9)


def test_messages_are_corrected_after_late_records(spark):
    """Files ordered by partition bring each minute's records in several batches."""
    def run(records, root):
        paths = device_streams.StreamPaths(root)
        device_streams.start_minute_stats(records, paths, messages=True).awaitTermination()
        return device_streams.latest_messages(spark, paths)

    df, result = run_in_two_halves(spark, "device_status_records", TOPIC_RECORD_SCHEMA, run)
    expected = devices.minute_stats(devices.decode_readings(df))
    assert_same_rows(result.collect(), [(r.window_start, "statistics", None, r.payload)
                                        for r in expected.collect()])


def test_a_failed_message_stops_the_job(spark, monkeypatch):
    def fail(*_):
        raise ConnectionError("no topic")

    monkeypatch.setattr(device_streams.topic, "publish", fail)
    root, source = tempfile.mkdtemp(prefix="send-"), tempfile.mkdtemp(prefix="send-src-")
    read_table(spark, data_dir("sf0.001"), "device_status_records").write.mode("overwrite").parquet(source)
    records = stream_folder(spark, source, TOPIC_RECORD_SCHEMA)
    with pytest.raises(StreamingQueryException):
        device_streams.run_minute_stats(spark, records, device_streams.StreamPaths(root), servers="nowhere")


def test_file_listing_resumes(spark):
    df, result = run_in_two_halves(
        spark, "visit_log_lines", VISIT_LINES_SCHEMA,
        lambda lines, root: reports.run_file_listing(spark, lines, f"{root}/counts", f"{root}/cp"))
    counts = Counter(r.file_name for r in df.collect() if "$folder$" not in r.file_name)
    assert [tuple(r) for r in result.orderBy("rank").collect()] == [
        (name, i + 1, counts[name]) for i, name in enumerate(sorted(counts))]


def test_single_read_stream_equals_batch_across_restart(spark):
    def run(records, root):
        paths = device_streams.StreamPaths(root)
        device_streams.start_minute_stats(records, paths).awaitTermination()
        return device_streams.merged_stats_result(spark, paths)

    df, result = run_in_two_halves(spark, "device_status_records", TOPIC_RECORD_SCHEMA, run)
    assert_same_rows(result.collect(), devices.minute_stats(devices.decode_readings(df))
                     .collect(), tol=1e-9)


def minute_stats_of_parts(spark, parts):
    """Run the statistics query once after each part of the records arrives."""
    root, source = tempfile.mkdtemp(prefix="replay-"), tempfile.mkdtemp(prefix="replay-src-")
    df = read_table(spark, data_dir("sf0.001"), "device_status_records")
    rows, schema = split_into_files(df, parts)
    paths = device_streams.StreamPaths(root)
    for part in range(parts):
        write_part(spark, rows, schema, part, source)
        yield df, paths, lambda: device_streams.start_minute_stats(
            stream_folder(spark, source, TOPIC_RECORD_SCHEMA), paths, messages=True).awaitTermination()


def test_replayed_partials_count_once(spark):
    df, paths, run = next(minute_stats_of_parts(spark, 1))
    run()
    before = device_streams.merged_stats_result(spark, paths).collect()
    # Without its commit, the last batch runs again after a restart.
    commits = os.path.join(paths.checkpoint("decoded"), "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    run()
    assert before and assert_same_rows(device_streams.merged_stats_result(spark, paths).collect(), before, tol=1e-12) is None


def test_compaction_keeps_all_partials(spark):
    for number, (df, paths, run) in enumerate(minute_stats_of_parts(spark, 3)):
        run()
        if number == 0:
            device_streams.compact(spark, paths)
            device_streams.compact(spark, paths)  # nothing new
        if number == 1:  # a stop during compaction leaves a table without its mark
            device_streams.compact(spark, paths)
            os.remove(f"{paths.compacted}/{device_streams.THROUGH}=1/_SUCCESS")
    expected = devices.minute_stats(devices.decode_readings(df)).collect()
    assert_same_rows(device_streams.merged_stats_result(spark, paths).collect(), expected, tol=1e-9)
    device_streams.compact(spark, paths)
    assert_same_rows(device_streams.merged_stats_result(spark, paths).collect(), expected, tol=1e-9)
    messages = {r.window_start: r.value for r in device_streams.latest_messages(spark, paths).collect()}
    assert messages == {r.window_start: r.payload for r in expected}


def test_latest_status_resumes(spark):
    df, result = run_in_two_halves(
        spark, "device_status_records", TOPIC_RECORD_SCHEMA,
        lambda records, root: reports.run_latest_status(spark, records, f"{root}/status", f"{root}/cp"))
    newest = {}
    for r in devices.decode_readings(df).where("has_timestamp and device is not null").collect():
        newest[r.device] = max(newest.get(r.device, ()), (r.event_time, r.arrival, r.value))
    assert newest and sorted(map(tuple, result.collect())) == sorted((name, *best) for name, best in newest.items())
