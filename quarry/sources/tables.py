"""Named parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources import files

VISIT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

VACANCY_LINES_SCHEMA = VISIT_LINES_SCHEMA

POST_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ARCHIVES_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

# The record layout a message-queue source hands over (the Kafka source's
# columns, with the names used by the stored topic table).
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


# Session setting that points one table at another location, e.g.
# quarry.table.visit_log_lines = text:/logs/visits  (raw text files) or
# quarry.table.agent_rules = parquet:/conf/agent_rules.parquet
LOCATION_CONF = "quarry.table."


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, numbered: bool = True
               ) -> DataFrame:
    """Read one named table; Catalyst prunes columns and pushes filters.

    A ``quarry.table.<name>`` session setting overrides the location:
    ``text:<path>`` reads headerless text files as (file_name, line_no,
    line), ``lines:<path>`` the same without file_name (one-element-per-line
    XML dumps), ``parquet:<path>`` a parquet table anywhere.
    """
    override = spark.conf.get(LOCATION_CONF + name, None)
    if override:
        kind, _, path = override.partition(":")
        if kind == "text":
            return files.read_text_lines(spark, path, numbered)
        if kind == "lines":
            return files.read_post_dump_lines(spark, path, numbered)
        if kind == "parquet":
            return spark.read.parquet(path)
        raise ValueError(f"unknown table location {override!r} for {name}")
    return spark.read.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(target) and system.getFileStatus(target).isDirectory()


def finished_parts(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers of the sub-folders ``<name>=<number>`` whose write finished (they
    have a _SUCCESS marker), ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in system.listStatus(root)] if system.exists(root) else []
    return sorted(int(folder.getName().split("=", 1)[1]) for folder in folders
                  if folder.getName().startswith(f"{name}=")
                  and system.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")))


def stream_table(spark: SparkSession, folder: str, name: str,
                 schema: T.StructType, max_files_per_trigger: int | None = 1000
                 ) -> DataFrame:
    """Read a named table, or a folder of its part files, as a file stream.

    A table stored as a folder of part files is watched for new parts; a single
    file ``<name>.parquet`` is picked up when it arrives. A
    ``quarry.table.<name> = text:<folder>`` setting streams raw text files
    of a folder instead (``line_no`` is then null: a stream does not number
    lines).
    """
    override = spark.conf.get(LOCATION_CONF + name, None)
    if override and override.startswith("text:"):
        return files.stream_text_lines(spark, override[len("text:"):], max_files_per_trigger)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every parquet part file of a folder, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
