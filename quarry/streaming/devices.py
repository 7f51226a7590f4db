"""Per-minute device statistics over a live topic.

One query reads the topic: each micro-batch is decoded once, its undecodable
records are set aside in a quarantine folder instead of failing the stream, and
its partial statistics per window (one-minute tumbling windows of arrival or
measurement time) are appended. Windows are merged from the partials of all
batches when read, so a record counts in its minute however late it is
consumed, and no state store is kept. Each batch has a folder of its own, which a
replay replaces; now and then the partials so far are merged into one table, so
that reading doesn't slow down as batches pile up. The messages for the statistics topic
come from the same partials: a batch sends a complete message for each window
that it changed, which replaces the window's earlier one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import devices
from quarry.sources import topic
from quarry.sources.tables import finished_parts, is_folder

ARRIVAL = "arrival"
EVENT_TIME = "event_time"

THROUGH = "through"  # a merged table is named for the last batch that it covers
COMPACT_EVERY = 100  # batches


@dataclass
class StreamPaths:
    """Folders of one streaming job under a shared root."""

    root: str

    @property
    def windows(self) -> str:
        return f"{self.root}/windows"

    @property
    def compacted(self) -> str:
        return f"{self.root}/compacted"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


# Partial statistics per window and batch, as the streams write them.
PARTIALS = ("window_start timestamp, window_end timestamp, readings long, min_value double, "
            "max_value double, power int, total decimal(38,10), batch_id long, day date")
MESSAGES = "window_start timestamp, topic string, key string, value string, batch_id long"


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything written to a folder so far; no rows if it doesn't exist yet."""
    return spark.read.schema(schema).parquet(folder) if is_folder(spark, folder) \
        else spark.createDataFrame([], schema)


def _partials(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Partials of all batches: the newest merged table, and what came after it."""
    since, done = _written(spark, paths.windows, PARTIALS), finished_parts(spark, paths.compacted, THROUGH)
    if not done:
        return since
    merged = spark.read.schema(PARTIALS).parquet(f"{paths.compacted}/{THROUGH}={done[-1]}")
    return merged.unionByName(since.where(F.col("batch_id") > done[-1]))


def compact(spark: SparkSession, paths: StreamPaths) -> None:
    """Merge the partials of all finished batches into a new table. It counts only
    once it is completely written, so a stop loses and repeats nothing."""
    batches = finished_parts(spark, paths.windows, "batch_id")
    if batches and batches[-1] not in finished_parts(spark, paths.compacted, THROUGH):
        merged = devices.merged_partials(_partials(spark, paths).where(F.col("batch_id") <= batches[-1]),
                                         "day", "window_start", "window_end")
        merged.withColumn("batch_id", F.lit(batches[-1]).cast("long")).repartition("day") \
            .write.mode("overwrite").partitionBy("day").parquet(f"{paths.compacted}/{THROUGH}={batches[-1]}")


def _changed_messages(spark: SparkSession, paths: StreamPaths, batch_id: int) -> DataFrame:
    """A message over all readings so far for each window that a batch changed.
    Only the partials of the changed days are read."""
    changed = _written(spark, paths.windows, PARTIALS).where(F.col("batch_id") == batch_id)
    days = [row.day for row in changed.select("day").distinct().collect()]  # those of one batch
    partials = _partials(spark, paths).where(F.col("day").isin(days))
    stats = devices.merge_partial_stats(
        partials.join(changed.select("window_start"), "window_start", "left_semi"), "window_start", "window_end")
    return stats.select("window_start", F.lit(topic.OUTPUT_TOPIC).alias("topic"),
                        F.lit(None).cast("string").alias("key"), F.col("payload").alias("value"))


def start_minute_stats(records: DataFrame, paths: StreamPaths, time_col: str = ARRIVAL,
                       trigger: dict | None = None, messages: bool = False,
                       servers: str | None = None) -> StreamingQuery:
    """Start the statistics query. With ``messages`` each batch also writes its
    messages, and with ``servers`` it sends them to the statistics topic; if
    that fails, the query fails, and the batch is sent again after a restart."""
    classified = devices.classify_records(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            devices.quarantine_of(batch).write.mode("overwrite") \
                .parquet(f"{paths.quarantine}/batch_id={batch_id}")
            readings = devices.readings_of(batch)
            if time_col == EVENT_TIME:
                readings = readings.where(F.col("has_timestamp"))
            devices.window_stats(readings, time_col) \
                .withColumn("day", F.to_date("window_start")) \
                .write.mode("overwrite").partitionBy("day").parquet(f"{paths.windows}/batch_id={batch_id}")
        finally:
            batch.unpersist()
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(batch.sparkSession, paths)
        if messages or servers:
            folder = f"{paths.messages}/batch_id={batch_id}"
            _changed_messages(batch.sparkSession, paths, batch_id) \
                .write.mode("overwrite").parquet(folder)
            if servers:
                topic.publish(batch.sparkSession.read.parquet(folder), servers)

    return classified.writeStream.option("checkpointLocation", paths.checkpoint("decoded")) \
        .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start()


def merged_stats_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Statistics of every window from the partials of all batches."""
    return devices.merge_partial_stats(_partials(spark, paths), "window_start", "window_end")


def latest_messages(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The last message sent for each window."""
    newest = _written(spark, paths.messages, MESSAGES).groupBy("window_start").agg(
        F.max_by(F.struct("topic", "key", "value"), "batch_id").alias("message"))
    return newest.select("window_start", "message.*")


def run_minute_stats(spark: SparkSession, records: DataFrame, paths: StreamPaths,
                     time_col: str = ARRIVAL, trigger: dict | None = None,
                     servers: str | None = None) -> DataFrame:
    """Run the statistics query from its checkpoint until it stops, then return
    the statistics of all windows. The default trigger processes what is
    available and stops; ``{"processingTime": "3 seconds"}`` runs continuously."""
    start_minute_stats(records, paths, time_col, trigger, servers=servers).awaitTermination()
    return merged_stats_result(spark, paths)


def processing_time_stats(spark: SparkSession, records: DataFrame, paths: StreamPaths,
                          trigger: dict | None = None) -> DataFrame:
    """Statistics per minute of wall-clock processing time: each micro-batch
    is labelled with the minute it ran in, whatever the records' times, and
    batches of the same minute are merged. A batch has a folder of its own, so
    one that is replayed, in whatever minute, replaces what it wrote before."""
    readings = devices.decode_readings(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        minute = F.date_trunc("minute", F.current_timestamp())
        stats = devices.window_stats(batch.withColumn("_now", minute), "_now")
        stats.withColumn("day", F.to_date("window_start")) \
            .write.mode("overwrite").parquet(f"{paths.windows}/batch_id={batch_id}")

    q = readings.writeStream.option("checkpointLocation", paths.checkpoint("processing")) \
        .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    return devices.merge_partial_stats(_written(spark, paths.windows, PARTIALS),
                                       "window_start", "window_end")
