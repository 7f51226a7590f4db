"""Tags for posts that arrive after the tag model was trained."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from quarry.operators import archives, tags
from quarry.sources.tables import is_folder

SUGGESTIONS = "archive_id long, position int, post_id int, rank int, tag string, score string"


def run_new_post_tags(spark: SparkSession, documents: DataFrame, model: ALSModel, vocabulary: DataFrame,
                      root: str, trigger: dict | None = None) -> DataFrame:
    """Suggestions for the tagged posts of all documents so far. Each batch has a
    folder of its own, which a replay replaces."""
    folder = f"{root}/suggestions"

    def write(batch: DataFrame, batch_id: int) -> None:
        tags.suggest_for_tagged(archives.archive_posts(batch), model, vocabulary) \
            .write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    documents.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write) \
        .trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    spark.catalog.refreshByPath(folder)  # an earlier run's listing may still be cached
    return spark.read.schema(SUGGESTIONS).parquet(folder).drop("batch_id") if is_folder(spark, folder) \
        else spark.createDataFrame([], SUGGESTIONS)
