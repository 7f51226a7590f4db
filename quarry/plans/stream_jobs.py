"""Streaming jobs over a folder of stored tables.

Each reads its table as a file stream (new part files are picked up as they
arrive), processes everything available, and returns the current result.
A fresh checkpoint folder is taken under the shared root unless one is given;
passing the same checkpoint again resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from quarry.plans.tag_jobs import TagModel, vocabulary_path
from quarry.session import new_work_dir
from quarry.sources import topic
from quarry.sources.tables import (
    ARCHIVES_SCHEMA, TOPIC_RECORD_SCHEMA, VACANCY_LINES_SCHEMA, VISIT_LINES_SCHEMA, is_folder, stream_table)
from quarry.streaming import devices as device_streams
from quarry.streaming import reports
from quarry.streaming import tags as tag_streams


def country_counts_stream(spark: SparkSession, folder: str, root: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Running per-country counts of well-formed visit lines arriving as files; resumable."""
    root = root or new_work_dir(spark, "country-counts")
    lines = stream_table(spark, folder, "visit_log_lines", VISIT_LINES_SCHEMA)
    return reports.run_country_counts(spark, lines, f"{root}/counts", f"{root}/checkpoint",
                                      trigger)


def salary_report_stream(spark: SparkSession, folder: str, root: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """The city and role salary report kept current as vacancy files arrive; resumable."""
    root = root or new_work_dir(spark, "salary-report")
    lines = stream_table(spark, folder, "vacancy_feed", VACANCY_LINES_SCHEMA)
    return reports.run_salary_report(spark, lines, f"{root}/sums", f"{root}/checkpoint",
                                     trigger)


def visit_log_files_stream(spark: SparkSession, folder: str, root: str | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Listing of all log files in key order with their line counts, kept current as files
    arrive; resumable."""
    root = root or new_work_dir(spark, "log-files")
    lines = stream_table(spark, folder, "visit_log_lines", VISIT_LINES_SCHEMA)
    return reports.run_file_listing(spark, lines, f"{root}/counts", f"{root}/checkpoint", trigger)


def _records(spark: SparkSession, folder: str, servers: str | None = None,
             trigger: dict | None = None) -> DataFrame:
    """The topic's records. A first run that takes what is available starts with
    the oldest record; one that keeps running starts with new records."""
    if servers:
        return topic.read_topic_stream(spark, servers,
                                       starting_offsets="latest" if trigger else "earliest")
    return stream_table(spark, folder, "device_status_records", TOPIC_RECORD_SCHEMA)


def device_minute_stats(spark: SparkSession, folder: str, root: str | None = None,
                        servers: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-minute statistics by arrival time, with a quarantine of bad
    records. With ``servers`` the records come from the live topic and each
    updated window's payload is published to the statistics topic."""
    paths = device_streams.StreamPaths(root or new_work_dir(spark, "device-stats"))
    return device_streams.run_minute_stats(spark, _records(spark, folder, servers, trigger), paths,
                                           time_col=device_streams.ARRIVAL, trigger=trigger,
                                           servers=servers)


def device_minute_stats_publish(spark: SparkSession, folder: str, root: str | None = None,
                                servers: str | None = None, trigger: dict | None = None
                                ) -> DataFrame:
    """The messages of the statistics topic, the newest for each minute with readings. With
    ``servers`` the records come from the live topic and the messages are sent."""
    paths = device_streams.StreamPaths(root or new_work_dir(spark, "device-messages"))
    device_streams.start_minute_stats(_records(spark, folder, servers, trigger), paths,
                                      trigger=trigger, messages=True, servers=servers) \
        .awaitTermination()
    return device_streams.latest_messages(spark, paths)


def device_latest_status(spark: SparkSession, folder: str, root: str | None = None,
                         servers: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The latest reading of every device by measurement time, kept current while messages
    arrive; resumable."""
    root = root or new_work_dir(spark, "device-status")
    return reports.run_latest_status(spark, _records(spark, folder, servers, trigger), f"{root}/status",
                                     f"{root}/checkpoint", trigger)


def suggest_tags_for_new_posts(spark: SparkSession, folder: str, root: str | None = None,
                               model_path: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Up to ten further tags for tagged posts that arrive after the tag model was trained;
    resumable. Without ``model_path`` an implicit model is trained and saved under the root
    first, unless an earlier run did so."""
    root = root or new_work_dir(spark, "new-post-tags")
    if not model_path:
        model_path = f"{root}/model"
        if not is_folder(spark, vocabulary_path(model_path)):
            TagModel(spark, folder, implicit=True).saved(model_path)
    posts = stream_table(spark, folder, "post_archives", ARCHIVES_SCHEMA)
    return tag_streams.run_new_post_tags(spark, posts, ALSModel.load(model_path),
                                         spark.read.parquet(vocabulary_path(model_path)), root, trigger)


def device_minute_stats_event_time(spark: SparkSession, folder: str, root: str | None = None
                                   ) -> DataFrame:
    """Per-minute statistics by measurement time; no watermark, so a reading
    counts in its own minute however late it arrives."""
    paths = device_streams.StreamPaths(root or new_work_dir(spark, "device-stats-event"))
    return device_streams.run_minute_stats(spark, _records(spark, folder), paths,
                                           time_col=device_streams.EVENT_TIME)


def device_minute_stats_processing_time(spark: SparkSession, folder: str,
                                        root: str | None = None) -> DataFrame:
    """Statistics per minute of wall-clock processing time: each micro-batch counts in the
    minute it ran."""
    paths = device_streams.StreamPaths(root or new_work_dir(spark, "device-stats-wall"))
    return device_streams.processing_time_stats(spark, _records(spark, folder), paths)
