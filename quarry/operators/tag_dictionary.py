"""A tag dictionary whose ids never change.

It lies in a folder of parts: the first holds the vocabulary that it began with,
and each later one only the tags that were new then. A part counts once it is
completely written, so a failed run leaves the dictionary as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import dense_index
from quarry.sources.tables import finished_parts

PART = "part"


def start(vocabulary: DataFrame, path: str) -> None:
    """Begin a dictionary with a vocabulary (tag, tag_id)."""
    vocabulary.select("tag", "tag_id", F.lit(None).cast("long").alias("archive_id")).write.parquet(f"{path}/{PART}=0")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every tag with its id and the archive that brought it (null for the first
    vocabulary)."""
    parts = [f"{path}/{PART}={number}" for number in finished_parts(spark, path, PART)]
    return spark.read.parquet(*parts)


def extend(spark: SparkSession, path: str, posts: DataFrame) -> None:
    """Append the tags that the dictionary lacks, from posts (archive_id, tags)
    with two or more tag entries.

    New tags are numbered after the highest id, by the first archive that holds
    them and then in code-point order, so adding archives in ascending order gives the same ids
    one by one or all at once.
    """
    known = read(spark, path)
    entries = posts.where(F.size("tags") >= 2).select("archive_id", F.explode("tags").alias("tag"))
    new = entries.groupBy("tag").agg(F.min("archive_id").alias("archive_id")).join(known, "tag", "left_anti")
    highest = known.agg(F.coalesce(F.max("tag_id"), F.lit(0))).first()[0]
    numbered = dense_index(new.withColumn("place", F.struct("archive_id", "tag")), "place", "number")
    part = max(finished_parts(spark, path, PART)) + 1
    numbered.select("tag", (F.col("number") + highest).cast("int").alias("tag_id"), "archive_id") \
        .write.mode("overwrite").parquet(f"{path}/{PART}={part}")
