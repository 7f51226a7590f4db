"""Posts from whole XML documents, and tags for questions from their text.

The text model is a complement naive Bayes classifier over hashed words, which
frequent tags and common words don't mislead. It learns by aggregation, so it
takes any number of questions; the driver holds one number per tag and word slot.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.once import evaluate_once
from quarry.functions.posts import attribute, post_id, row_elements, tag_list

WORD_SLOTS = 1 << 15
HELD_OUT_EVERY = 10  # questions whose id it divides are held out


def _elements(archives: DataFrame) -> DataFrame:
    return archives.select("archive_id", F.posexplode(row_elements(F.col("content")))
                           .alias("place", "element")) \
        .select("archive_id", (F.col("place") + 1).cast("int").alias("position"), "element")


def _identity() -> dict[str, Column]:
    place = F.format_string("archive %s, post %s", "archive_id", "position")
    return {"post_id": post_id(F.col("element"), place), "tags": tag_list(F.col("element"))}


def archive_posts(archives: DataFrame) -> DataFrame:
    """Id and tags of every complete post of each document, by its place there. A
    post without a numeric id fails the job."""
    return element_posts(_elements(archives))


def element_posts(elements: DataFrame) -> DataFrame:
    """The same for post elements (archive_id, position, element)."""
    return evaluate_once(elements, ["archive_id", "position"], **_identity())


def archive_questions(archives: DataFrame) -> DataFrame:
    """The questions with the text of their title and body; ``held_out`` marks
    those without tags and a tenth of the others."""
    element = F.col("element")
    text = F.concat_ws(" ", attribute(element, "Title"), attribute(element, "Body"))
    questions = evaluate_once(_elements(archives), ["archive_id", "position"], **_identity(),
                              kind=attribute(element, "PostTypeId"), text=text)
    return questions.where("kind = '1'").drop("kind").withColumn(
        "held_out", (F.size("tags") == 0) | (F.col("post_id") % HELD_OUT_EVERY == 0))


def train_text_model(questions: DataFrame) -> PipelineModel:
    """Learn which words go with which tag; a question counts for each of its tags."""
    labelled = questions.select("text", F.explode(F.array_distinct("tags")).alias("tag"))
    return Pipeline(stages=[
        StringIndexer(inputCol="tag", outputCol="label"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"<[^>]*>|[^\p{L}\p{N}+#]+"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_SLOTS),
        IDF(inputCol="counts", outputCol="features"),
        NaiveBayes(modelType="complement"),
    ]).fit(labelled)


def suggest_from_text(model: PipelineModel, questions: DataFrame, n: int = 10) -> DataFrame:
    """The n likeliest tags of each question, or all if the model knows fewer."""
    scores = vector_to_array("rawPrediction")
    best = F.slice(F.sort_array(F.transform(
        scores, lambda score, tag: F.struct(score.alias("score"), (-tag).alias("tag"))), False), 1, n)
    ranked = model.transform(questions).select(
        "archive_id", "position", "post_id", F.posexplode(best).alias("place", "best")) \
        .withColumn("label", (-F.col("best.tag")).cast("double"))
    named = IndexToString(inputCol="label", outputCol="tag", labels=model.stages[0].labels)
    return named.transform(ranked).select("archive_id", "position", "post_id",
                                          (F.col("place") + 1).cast("int").alias("rank"), "tag")
