"""Device readings from a message topic: decoding, quarantine and window
statistics.

Input records have the message-queue layout (``partition``, ``offset``,
``timestamp`` = arrival time, ``key``, ``value`` = JSON bytes). The same
functions serve batch DataFrames and streaming ones. Statistics aggregate
(count, min, max, exact decimal sum) per key and power of ten, which merge map-side,
so a busy minute or device never gathers its raw readings in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.exact_means import SUM_TYPE, in_power, power_of, with_means
from quarry.functions.once import evaluate_once
from quarry.functions.readings import (
    OK, decoded_columns, payload_map, reading_message, stats_payload)

WINDOW = "1 minute"


def classify_records(records: DataFrame) -> DataFrame:
    """Every record with its decode reason (``ok`` when valid) and fields.
    The payload is parsed once per record, whatever filters follow."""
    parsed = evaluate_once(records, ["partition", "offset", "timestamp", "value"],
                           _m=payload_map(F.col("value")))
    cols = decoded_columns(F.col("value"), F.col("_m"))
    return parsed.select(
        "partition", "offset", F.col("timestamp").alias("arrival"), "value",
        F.coalesce(cols["reason"], F.lit(OK)).alias("reason"),
        cols["payload_ts"].alias("payload_ts"), cols["device"].alias("device"),
        cols["reading"].alias("reading"))


def decode_readings(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid readings; a missing payload timestamp reads as epoch 0.

    ``on_error='drop'`` leaves undecodable records out (see ``quarantine``
    for them); ``on_error='fail'`` makes the job fail on the first one.
    """
    c = classify_records(records)
    if on_error == "fail":
        c = c.withColumn("reason", F.when(F.col("reason") == OK, F.col("reason")).otherwise(
            F.raise_error(F.concat(F.lit("undecodable device record: "), F.col("reason"),
                                   F.lit(" at partition "), F.col("partition").cast("string"),
                                   F.lit(" offset "), F.col("offset").cast("string")))
            .cast("string")))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return readings_of(c)


def readings_of(classified: DataFrame) -> DataFrame:
    """The valid rows of ``classify_records`` as readings."""
    c = classified.where(F.col("reason") == OK)
    return c.select("partition", "offset", "arrival",
                    F.timestamp_millis(F.coalesce("payload_ts", F.lit(0).cast("long")))
                    .alias("event_time"),
                    "device", F.col("reading").alias("value"),
                    F.col("payload_ts").isNotNull().alias("has_timestamp"))


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the first reason that applies."""
    return quarantine_of(classify_records(records))


def quarantine_of(classified: DataFrame) -> DataFrame:
    """The invalid rows of ``classify_records`` with payload text and reason."""
    c = classified.where(F.col("reason") != OK)
    return c.select("partition", "offset", "arrival",
                    F.col("value").cast("string").alias("payload"), "reason")


def validation_summary(records: DataFrame, strict: bool = False) -> DataFrame:
    """Records per reason with the smallest (partition, offset) of each. In
    strict mode evaluating the summary fails if any record is invalid."""
    c = classify_records(records)
    summary = c.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct("partition", "offset")).alias("_first"))
    out = summary.select("reason", "records",
                         F.col("_first.partition").alias("first_offset_partition"),
                         F.col("_first.offset").alias("first_offset"))
    if strict:
        out = out.withColumn("records", F.when(
            F.col("reason") == OK, F.col("records")).otherwise(F.raise_error(F.concat(
                F.lit("invalid device records: "), F.col("reason"))).cast("long")))
    return out


def _partial_stats(readings: DataFrame, *keys: str | Column) -> DataFrame:
    """Partial statistics: a row for each key and power of ten of its readings."""
    return readings.withColumn("power", power_of(F.col("value"))).groupBy(*keys, "power").agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(in_power(F.col("value"), F.col("power"))).cast(SUM_TYPE).alias("total"))


def finish_stats(parts: DataFrame, *keys: str) -> DataFrame:
    """Statistics with mean and JSON payload, from one partial row for each key and power."""
    stats = with_means(parts.groupBy(*keys).agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.map_from_entries(F.collect_list(F.struct("power", "total"))).alias("totals")))
    return stats.select(
        *keys, "readings", "min_value", "max_value", F.col("mean").alias("avg_value"),
        stats_payload(F.col("min_value"), F.col("max_value"), F.col("mean_text")).alias("payload"))


def window_stats(readings: DataFrame, time_col: str, *keys: str, width: str = WINDOW
                 ) -> DataFrame:
    """Partial statistics per tumbling window (and keys): window bounds,
    readings, min, max, and the total of each power of ten."""
    stats = _partial_stats(readings, *keys, F.window(time_col, width).alias("w"))
    return stats.select(*keys, F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"),
                        "readings", "min_value", "max_value", "power", "total")


def minute_stats(readings: DataFrame, time_col: str = "arrival") -> DataFrame:
    return finish_stats(window_stats(readings, time_col), "window_start", "window_end")


def outages(readings: DataFrame) -> DataFrame:
    """Unbroken runs of minutes without a reading, between the first and the
    last reading's minute. Minutes are compared within their day, and days by
    their first minutes, so no task sees more than a day's minutes or the days."""
    minutes = readings.select(F.date_trunc("minute", "arrival").alias("minute")).distinct() \
        .withColumn("day", F.to_date("minute"))
    days = minutes.groupBy("day").agg(F.min("minute").alias("first")) \
        .select("day", F.lead("first").over(Window.orderBy("day")).alias("next_day"))
    following = F.lead("minute").over(Window.partitionBy("day").orderBy("minute"))
    ends = minutes.withColumn("following", following).join(days, "day") \
        .select((F.col("minute") + F.expr("interval 1 minute")).alias("outage_start"),
                F.coalesce("following", "next_day").alias("outage_end"))
    return ends.where("outage_end > outage_start").withColumn(
        "minutes", F.expr("timestampdiff(MINUTE, outage_start, outage_end)").cast("long"))


def latest_status(readings: DataFrame) -> DataFrame:
    """The latest reading of each device by measurement time; of equal ones, the
    later arrival and then the larger value. Readings without a payload timestamp or
    a device take no part."""
    newest = readings.where(F.col("has_timestamp") & F.col("device").isNotNull()).groupBy("device") \
        .agg(F.max(F.struct("event_time", "arrival", "value")).alias("newest"))
    return newest.select("device", "newest.*")


def stats_overall(readings: DataFrame) -> DataFrame:
    return finish_stats(_partial_stats(readings))


def minute_stats_by_device(readings: DataFrame) -> DataFrame:
    kept = readings.where(F.col("has_timestamp") & F.col("device").isNotNull())
    stats = window_stats(kept, "event_time", "device")
    return finish_stats(stats, "device", "window_start").drop("payload")


def encode_messages(readings: DataFrame) -> DataFrame:
    ts = F.when(F.col("has_timestamp"), F.unix_millis("event_time")) \
        .otherwise(F.lit(0).cast("long"))
    return readings.select("partition", "offset",
                           reading_message(ts, F.col("device"), F.col("value")).alias("message"))


def late_readings_by_minute(readings: DataFrame) -> DataFrame:
    kept = readings.where(F.col("has_timestamp"))
    event_minute = F.date_trunc("minute", F.col("event_time"))
    late = kept.where(F.date_trunc("minute", F.col("arrival")) > event_minute)
    delay = F.unix_millis("arrival") - F.unix_millis("event_time")
    return late.groupBy(event_minute.alias("window_start")).agg(
        F.count(F.lit(1)).alias("late_readings"), F.max(delay).alias("max_delay_ms"))


def approx_minute_median(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per arrival minute from a mergeable quantile sketch
    (rank error at most n/accuracy), next to the exact count."""
    grouped = readings.groupBy(F.window("arrival", WINDOW).alias("w"))
    return grouped.agg(F.count(F.lit(1)).alias("readings"),
                       F.percentile_approx("value", 0.5, accuracy).alias("median_value")) \
        .select(F.col("w.start").alias("window_start"), "readings", "median_value")


def merged_partials(parts: DataFrame, *keys: str) -> DataFrame:
    """One row of partial statistics for each key and power, from any number of them."""
    return parts.groupBy(*keys, "power").agg(
        F.sum("readings").alias("readings"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.sum("total").cast(SUM_TYPE).alias("total"))


def merge_partial_stats(parts: DataFrame, *keys: str) -> DataFrame:
    """Combine partial statistics rows of the same key (e.g. from several
    micro-batches) into final statistics."""
    return finish_stats(merged_partials(parts, *keys), *keys)


__all__ = ["classify_records", "decode_readings", "quarantine", "validation_summary",
           "window_stats", "minute_stats", "stats_overall", "minute_stats_by_device",
           "encode_messages", "late_readings_by_minute", "approx_minute_median", "latest_status",
           "merged_partials", "merge_partial_stats", "finish_stats", "readings_of", "quarantine_of"]
