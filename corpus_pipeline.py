"""Turns the table ``documents`` into packed training sequences.

Toxic documents, exact copies and near copies go, personal data is replaced,
and what is left is packed. Each stage's result is written before the next
reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import jobs
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.keep_harmless),
    ("exact duplicates", jobs.keep_distinct),
    ("near duplicates", jobs.keep_dissimilar),
    ("personal data", jobs.hide_personal_data),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
