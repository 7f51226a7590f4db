"""Jobs over ``post_archives``, whole XML documents with posts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import dense_index
from quarry.operators import archives
from quarry.session import new_work_dir
from quarry.sources.files import read_post_elements
from quarry.sources.tables import LOCATION_CONF, is_folder, read_table

SUGGESTIONS = "archive_id long, position int, post_id int, rank int, tag string"


def load_post_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and tags of XML documents whose elements may span lines or share one, written
    as a table and read back. XML files are read in splits and numbered by name."""
    out = new_work_dir(spark, "archive-posts")
    location = spark.conf.get(f"{LOCATION_CONF}post_archives", None) or ""
    if location.startswith("xml:"):
        elements = read_post_elements(spark, location.removeprefix("xml:"))
        files = dense_index(elements.select("file_name").distinct(), "file_name", "number")
        posts = archives.element_posts(elements.join(files, "file_name").withColumn(
            "archive_id", F.col("number").cast("long")))
    else:
        posts = archives.archive_posts(read_table(spark, folder, "post_archives"))
    posts.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def predict_tags_from_text(spark: SparkSession, folder: str, model_path: str | None = None
                           ) -> DataFrame:
    """Ten tags for each untagged or held-out question from its title and body. A model
    saved at ``model_path`` is used again; otherwise one is trained and saved there."""
    work = new_work_dir(spark, "text-tags")
    archives.archive_questions(read_table(spark, folder, "post_archives")) \
        .write.parquet(f"{work}/questions")
    questions = spark.read.parquet(f"{work}/questions")
    path = model_path or f"{work}/model"
    if not is_folder(spark, path):
        known = questions.where("not held_out")
        if known.isEmpty():
            return spark.createDataFrame([], SUGGESTIONS)
        archives.train_text_model(known).write().save(path)
    return archives.suggest_from_text(PipelineModel.load(path), questions.where("held_out"))
