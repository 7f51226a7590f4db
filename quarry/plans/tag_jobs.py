"""Tag recommendation jobs over a folder holding ``post_dump_lines`` and
``tag_requests``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import archives, tag_dictionary, tags
from quarry.session import new_work_dir, shared_dir
from quarry.sources.tables import is_folder, read_table


def _lines(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame:
    """The raw lines; ``numbered`` only for jobs that output line numbers."""
    return read_table(spark, folder, "post_dump_lines", numbered)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tag_requests")


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The training pairs, kept (memory, spilling to disk) because the
    vocabulary, the ratings and the scoring all reread them."""
    return tags.post_tag_pairs(_lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)


def parse_post_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Post id and tag list of every row element of the posts dump; a missing or bad id
    fails the job."""
    return tags.parse_post_rows(_lines(spark, folder, numbered=True))


def post_tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag entry of posts with two or more entries: the training pairs."""
    return tags.post_tag_pairs(_lines(spark, folder, numbered=True))


def tag_dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dump in parallel splits and write the pairs as a table;
    the result is read back from that table."""
    out = new_work_dir(spark, "post-tag-pairs")
    tags.post_tag_pairs(_lines(spark, folder, numbered=True)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def tag_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense tag ids in code-point order, with the number of posts per tag."""
    return tags.tag_vocabulary(_pairs(spark, folder))


def tag_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Training ratings: every pair encoded by tag id with rating 1.0."""
    pairs = _pairs(spark, folder)
    return tags.tag_ratings(pairs, tags.tag_vocabulary(pairs))


def tag_posts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tagged posts per creation year and tag: the tag-popularity trend."""
    return tags.tag_posts_by_year(_lines(spark, folder))


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Number of multi-tag posts carrying each unordered pair of different tags."""
    return tags.tag_cooccurrence(tags.post_tag_pairs(_lines(spark, folder)))


def tag_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct requested post with every vocabulary tag: the scoring input."""
    pairs = _pairs(spark, folder)
    return tags.candidate_pairs(tags.requested_posts(_requests(spark, folder)),
                                tags.tag_vocabulary(pairs))


def vocabulary_path(model_path: str) -> str:
    return f"{model_path.rstrip('/')}/vocabulary"


def save_model(model: ALSModel, vocabulary: DataFrame, path: str) -> None:
    """Save a model with the names of its tags."""
    model.write().save(path)
    vocabulary.write.parquet(vocabulary_path(path))


class TagModel:
    """Training inputs and a model, fitted once per job and reused for every
    request; with ``model_path`` a model saved by an earlier training job is
    loaded instead of fitting a new one."""

    def __init__(self, spark: SparkSession, folder: str, implicit: bool = False,
                 model_path: str | None = None):
        self.spark = spark
        shared_dir(spark)  # ALS checkpoints its iterations there
        self.pairs = _pairs(spark, folder)
        # A saved model's factors belong to the tag ids of its own vocabulary.
        self.vocabulary = spark.read.parquet(vocabulary_path(model_path)) if model_path else \
            tags.tag_vocabulary(self.pairs).persist(StorageLevel.MEMORY_AND_DISK)
        self.ratings = tags.tag_ratings(self.pairs, self.vocabulary)
        self.model = ALSModel.load(model_path) if model_path else \
            tags.train_tag_model(self.ratings, implicit=implicit)

    def saved(self, path: str) -> ALSModel:
        """Save the model with its tag vocabulary and load it back, so scoring
        reads durable factors instead of recomputing the training lineage."""
        save_model(self.model, self.vocabulary, path)
        return ALSModel.load(path)


def train_tag_model(spark: SparkSession, folder: str, model_path: str | None = None
                    ) -> DataFrame:
    """Explicit-feedback ALS factors (rank 30, 10 iterations, regularization 0.01), saved
    (to ``model_path`` or the shared folder) and read back."""
    path = model_path or new_work_dir(spark, "tag-model-explicit")
    return tags.model_factors(TagModel(spark, folder).saved(path))


def train_tag_model_implicit(spark: SparkSession, folder: str, model_path: str | None = None
                             ) -> DataFrame:
    """The same factorization with implicit feedback, so absent tags score low."""
    path = model_path or new_work_dir(spark, "tag-model-implicit")
    return tags.model_factors(TagModel(spark, folder, implicit=True).saved(path))


def score_tag_candidates(spark: SparkSession, folder: str, model_path: str | None = None
                         ) -> DataFrame:
    """Model score (dot product of factors) of every candidate pair of a post the model
    knows."""
    tm = TagModel(spark, folder, model_path=model_path)
    candidates = tags.candidate_pairs(tags.requested_posts(_requests(spark, folder)),
                                      tm.vocabulary)
    model = tm.model if model_path else tm.saved(new_work_dir(spark, "tag-model-explicit"))
    return tags.score_candidates(model, candidates)


def recommend_tags_for_post(spark: SparkSession, folder: str, model_path: str | None = None
                            ) -> DataFrame:
    """Ten best tags for the first requested post, no threshold."""
    tm = TagModel(spark, folder, model_path=model_path)
    post = tags.first_requested_post(_requests(spark, folder))
    return tags.recommend(tm.model, post, tm.vocabulary, n=10).select("rank", "tag", "score")


def recommend_tags_batch(spark: SparkSession, folder: str, model_path: str | None = None
                         ) -> DataFrame:
    """Up to ten tags scoring above 0.5 per requested post; one model."""
    tm = TagModel(spark, folder, model_path=model_path)
    return tags.recommend(tm.model, tags.requested_posts(_requests(spark, folder)),
                          tm.vocabulary, n=10, min_score=0.5)


def recommend_tags_implicit_batch(spark: SparkSession, folder: str,
                                  model_path: str | None = None) -> DataFrame:
    """Up to ten new tags per requested post from the implicit model, leaving out tags it
    has."""
    tm = TagModel(spark, folder, implicit=True, model_path=model_path)
    own = tags.tag_ratings(tm.pairs, tm.vocabulary).select("post_id", "tag_id")
    return tags.recommend(tm.model, tags.requested_posts(_requests(spark, folder)),
                          tm.vocabulary, n=10, exclude=own)


def serve_tag_orders(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The ordered number of tags for each ordered post, from a saved model (trained and
    saved first if no path is given)."""
    if not model_path:
        model_path = new_work_dir(spark, "tag-model-orders")
        TagModel(spark, folder).saved(model_path)
    return tags.serve_orders(ALSModel.load(model_path), read_table(spark, folder, "tag_orders"),
                             spark.read.parquet(vocabulary_path(model_path)))


def suggest_tags_for_single_tag_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten further tags for posts with one tag, from the tags that accompany it
    elsewhere."""
    posts = tags.parse_post_rows(_lines(spark, folder))
    return tags.companion_tags(posts, _pairs(spark, folder))


def tag_suggestion_lists(spark: SparkSession, folder: str, model_path: str | None = None
                         ) -> DataFrame:
    """One ordered list of (tag, score) suggestions per requested post."""
    return tags.suggestion_lists(recommend_tags_batch(spark, folder, model_path))


def tag_model_holdout_eval(spark: SparkSession, folder: str) -> DataFrame:
    """Leave-one-tag-out evaluation of both training modes: for each model,
    how many evaluated posts get their hidden tag among the top ten new
    suggestions."""
    pairs = _pairs(spark, folder)
    vocabulary = tags.tag_vocabulary(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    train, hidden = tags.holdout_split(pairs, vocabulary)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    hidden = hidden.persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    for mode, implicit in (("explicit", False), ("implicit", True)):
        model = tags.train_tag_model(train, implicit=implicit)
        results.append(tags.holdout_hits(model, train, hidden, vocabulary, n=10)
                       .select(F.lit(mode).alias("model"), "*"))
    return results[0].unionByName(results[1])


# Settings that are compared: (feedback, factors, regularization). The first two
# are those of the training jobs.
SETTINGS = [("explicit", tags.RANK, tags.REG_PARAM), ("implicit", tags.RANK, tags.REG_PARAM),
            ("implicit", 2, 0.1), ("implicit", 1, 0.1)]
TUNED = "place int, feedback string, factors int, regularization double, posts long, hits long, hit_rate double"


def tune_tag_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Compare settings of the tag model by how often a hidden tag is found again, then train
    the best on all ratings and save it (to ``model_path`` or the shared folder)."""
    shared_dir(spark)
    pairs = _pairs(spark, folder)
    vocabulary = tags.tag_vocabulary(pairs).persist(StorageLevel.MEMORY_AND_DISK)
    train, hidden = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in tags.holdout_split(pairs, vocabulary))
    if hidden.isEmpty():
        return spark.createDataFrame([], TUNED)
    measured = []
    for feedback, factors, reg in SETTINGS:
        model = tags.train_tag_model(train, implicit=feedback == "implicit", rank=factors, reg=reg)
        posts, hits, rate = tags.holdout_hits(model, train, hidden, vocabulary).first()
        measured.append((feedback, factors, reg, posts, hits, rate))
    measured.sort(key=lambda row: (-row[4], row[1], row[0], row[2]))
    feedback, factors, reg, *_ = measured[0]
    best = tags.train_tag_model(tags.tag_ratings(pairs, vocabulary), implicit=feedback == "implicit", rank=factors, reg=reg)
    save_model(best, vocabulary, model_path or new_work_dir(spark, "tag-model-tuned"))
    return spark.createDataFrame([(place, *row) for place, row in enumerate(measured, 1)], TUNED)


def extend_tag_dictionary(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tag ids that stay: the dictionary at ``path`` (or a new one, begun with the tag
    vocabulary) with the tags of further XML documents appended."""
    path = path or new_work_dir(spark, "tag-dictionary")
    if not is_folder(spark, path):
        tag_dictionary.start(tag_vocabulary(spark, folder), path)
    tag_dictionary.extend(spark, path, archives.archive_posts(read_table(spark, folder, "post_archives")))
    return tag_dictionary.read(spark, path)
