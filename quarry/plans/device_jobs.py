"""Device-reading jobs over a folder holding ``device_status_records``
(the stored message topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import devices
from quarry.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_status_records")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return devices.decode_readings(_records(spark, folder))


def decode_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings decoded from the topic records: partition, offset, arrival,
    measurement time, device and value."""
    return _readings(spark, folder).drop("has_timestamp")


def quarantine_device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be decoded, with the payload text and the first reason, set aside
    instead of failing."""
    return devices.quarantine(_records(spark, folder))


def validate_device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records per decode reason with the first (partition, offset) of each; a check to run
    before the statistics."""
    return devices.validation_summary(_records(spark, folder))


def device_stats_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Count, minimum, maximum and exact mean of every valid reading, with its two-decimal
    JSON message."""
    return devices.stats_overall(_readings(spark, folder))


def device_minute_stats_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Count, minimum, maximum and exact mean per device and minute of measurement time."""
    return devices.minute_stats_by_device(_readings(spark, folder))


def encode_reading_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading re-encoded as canonical JSON with a two-decimal value."""
    return devices.encode_messages(_readings(spark, folder))


def late_readings_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per measurement minute, the readings that arrived in a later minute and the worst
    delay."""
    return devices.late_readings_by_minute(_readings(spark, folder))


def approx_device_minute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median reading per arrival minute, next to the exact count."""
    return devices.approx_minute_median(_readings(spark, folder))


def device_minute_stats_batch(spark: SparkSession, folder: str,
                              time_col: str = "arrival") -> DataFrame:
    """Per-minute statistics computed in one batch pass (the stream's result
    on a finished topic)."""
    readings = _readings(spark, folder)
    if time_col == "event_time":
        readings = readings.where("has_timestamp")
    return devices.minute_stats(readings, time_col)


def device_topic_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of minutes in which no valid reading arrived."""
    return devices.outages(_readings(spark, folder))
