"""Running reports over lines that arrive as files: per-country visit counts,
the city x role salary report, and the listing of log files.

The first two are streaming aggregations with few keys: every micro-batch writes the
whole current result as a snapshot, exactly once (``quarry.streaming.upserts``);
the checkpoint holds the source progress and the running sums and counts, so
a restart resumes without counting a line twice or losing one. Files have no
such bound, so the listing appends each batch's counts and adds them up when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import dense_index
from quarry.functions.vacancies import int_div
from quarry.operators import devices, salaries, visits
from quarry.sources.tables import is_folder
from quarry.streaming.upserts import latest_snapshot, start_snapshots


def country_counts_updates(lines: DataFrame) -> DataFrame:
    return visits.count_by_country(visits.visit_fields(lines, "country_code"))


def salary_sum_updates(lines: DataFrame) -> DataFrame:
    """Running sum and count per (city, position); the mean is derived from
    them when read, never by averaging earlier means."""
    per_vacancy = salaries.vacancy_salaries_usd(lines)
    return per_vacancy.groupBy("city", "position").agg(
        F.sum(F.col("salary_usd").cast("decimal(20,0)")).alias("salary_sum"), F.count(F.lit(1)).alias("vacancies"))


def run_country_counts(spark: SparkSession, lines: DataFrame, folder: str, checkpoint: str,
                       trigger: dict | None = None) -> DataFrame:
    """Running counts; one key per country, so each batch writes the whole
    (small) table and the newest snapshot is the result."""
    start_snapshots(country_counts_updates(lines), folder, checkpoint, trigger) \
        .awaitTermination()
    return latest_snapshot(spark, folder).select("country_code", "visits")


def run_salary_report(spark: SparkSession, lines: DataFrame, folder: str, checkpoint: str,
                      trigger: dict | None = None) -> DataFrame:
    start_snapshots(salary_sum_updates(lines), folder, checkpoint, trigger).awaitTermination()
    latest = latest_snapshot(spark, folder)
    return latest.select("city", "position",
                         int_div(F.col("salary_sum"), F.col("vacancies"))
                         .alias("avg_salary_usd"), "vacancies")


def run_latest_status(spark: SparkSession, records: DataFrame, folder: str, checkpoint: str,
                      trigger: dict | None = None) -> DataFrame:
    """The latest reading of each device. The state holds one reading per device, so
    a late one never replaces a newer one, however the records are batched."""
    start_snapshots(devices.latest_status(devices.decode_readings(records)), folder, checkpoint, trigger) \
        .awaitTermination()
    return latest_snapshot(spark, folder)


def run_file_listing(spark: SparkSession, lines: DataFrame, folder: str, checkpoint: str,
                     trigger: dict | None = None) -> DataFrame:
    """Every log file with its place in key order and its number of lines. Each
    batch has a folder of its own, which a replay replaces."""
    def write(batch: DataFrame, batch_id: int) -> None:
        visits.file_line_counts(batch).write.mode("overwrite") \
            .parquet(f"{folder}/batch_id={batch_id}")

    lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write) \
        .trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    spark.catalog.refreshByPath(folder)  # an earlier run's listing may still be cached
    schema = "file_name string, lines long"
    counts = spark.read.schema(schema).parquet(folder) if is_folder(spark, folder) \
        else spark.createDataFrame([], schema)
    totals = counts.groupBy("file_name").agg(F.sum("lines").alias("lines"))
    return dense_index(totals, "file_name", "rank").select("file_name", "rank", "lines")
