"""Message-topic source and sink (Kafka through Spark's Kafka connector).

The stream's columns are those of the stored topic table, so every device
job accepts a live topic and a stored one alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TOPIC = "device-status"
OUTPUT_TOPIC = "statistics"


def read_topic_stream(spark: SparkSession, servers: str, topic: str = INPUT_TOPIC,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = 5_000_000) -> DataFrame:
    """Subscribe to a topic; the record key is carried but never used. A cap
    on offsets per micro-batch keeps a backlog from becoming one huge batch."""
    reader = spark.readStream.format("kafka") \
        .option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic) \
        .option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select("topic", "partition", "offset", "timestamp",
                      F.col("timestampType").alias("timestamp_type"), "key", "value")


def publish(df: DataFrame, servers: str, topic: str = OUTPUT_TOPIC,
            value_col: str = "value") -> None:
    """Send each row's text as one keyless message (acknowledged by all
    replicas)."""
    df.select(F.col(value_col).cast("string").alias("value")).write.format("kafka") \
        .option("kafka.bootstrap.servers", servers) \
        .option("kafka.acks", "all") \
        .option("topic", topic).save()
