"""Raw input files: headerless text lines, file listings and XML dumps.

Line numbers are computed without gathering a file in one task: every split
of a file is read by one task in order, so a line's place inside its split
follows from ``monotonically_increasing_id``; each split's offset within its
file is the number of lines of the earlier splits (one small row per split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.posts import ROW_ELEMENT, ROW_START
from quarry.functions.vacancies import CORRUPT, PARSE_SCHEMA

FOLDER_MARKER = "$folder$"


def read_text_lines(spark: SparkSession, paths: str | list[str], numbered: bool = True
                    ) -> DataFrame:
    """Every line of every file: ``file_name`` (full path), 1-based
    ``line_no`` within the file, and ``line`` without its terminator.

    Numbering needs a second pass over the files (per-split counts), so
    jobs that never output ``line_no`` pass ``numbered=False`` and get it
    null from a single pass.
    """
    if not numbered:
        return spark.read.text(paths).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    raw = spark.read.text(paths).select(F.col("value").alias("line"), "_metadata")
    return _numbered(raw, "line_no").select("file_name", "line_no", "line")


def _numbered(rows: DataFrame, number: str) -> DataFrame:
    """Rows read from files, with ``file_name`` and their 1-based place in it."""
    raw = rows.select(
        *[name for name in rows.columns if name != "_metadata"],
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"))
    blocks = raw.groupBy("file_name", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))) \
        .select("file_name", "_block", "_first", "_before")
    return raw.join(offsets, ["file_name", "_block"]) \
        .withColumn(number, F.col("_before") + F.col("_mid") - F.col("_first") + 1) \
        .drop("_before", "_mid", "_first", "_block")


def read_post_elements(spark: SparkSession, path: str) -> DataFrame:
    """Every complete post element of XML files, wherever lines break: ``file_name``,
    ``position`` among the file's posts, and ``element``.

    A file is read in parallel splits, cut where a post begins; that text can't
    stand inside a value, so no element is ever cut. A post that the file's end
    cuts off is none.
    """
    pieces = spark.read.option("lineSep", ROW_START).text(path)
    element = F.regexp_extract(F.concat(F.lit(ROW_START), "value"), "^" + ROW_ELEMENT, 0)
    found = pieces.select(element.alias("element"), "_metadata").where("element <> ''")
    return _numbered(found, "position").withColumn("position", F.col("position").cast("int"))


def stream_text_lines(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    """New text files of a folder as a stream of (file_name, line_no, line);
    ``line_no`` is null because numbering would need the whole file."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"),
                                      F.lit(None).cast("long").alias("line_no"),
                                      F.col("value").alias("line"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """File paths under a prefix (the listing is distributed; contents are
    not read because only the path column is selected)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) \
        .select(F.col("path"))


def first_files(spark: SparkSession, path: str, n: int = 10) -> list[str]:
    """The first n paths in key order, skipping folder-marker objects. The
    names (at most n) come back to the driver to drive the read."""
    names = list_files(spark, path).where(~F.col("path").contains(FOLDER_MARKER)) \
        .orderBy("path").limit(n).collect()
    return [r.path for r in names]


def read_post_dump_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """A one-element-per-line XML dump as (line_no, line); the file is read
    in parallel splits and an element is never cut, since each is one line."""
    return read_text_lines(spark, path, numbered).select("line_no", "line")


def read_vacancy_documents(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines vacancy dump as nested documents with the declared schema
    (no inference pass); malformed lines keep their text in
    ``_corrupt_record``. The salary jobs read the dump as lines instead, to
    keep each line's identity."""
    return spark.read.schema(PARSE_SCHEMA).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", CORRUPT).json(path)
