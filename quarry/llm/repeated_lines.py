"""Removal of lines that repeat an earlier line, exactly or with one word
changed, added or left out. In a line of few words a word is too much of it, so
there it is one character.

Near repeats are found by deletion neighbourhoods over words: a line emits a
key for itself without each of its words, and for itself with a gap at each
place. Lines that meet under a key are equal but for one word there, so each
only has to be compared with the earliest of them, and no pairs are listed.

Lines of few words are written with a space between their characters, so that
each character counts as a word in all of this.

Only lines that share their first or last half with another line can have such a
partner; the others emit no neighbourhood. Every step is a DataFrame
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir

MIN_WORDS = 10  # lines of fewer words are compared by characters, of fewer characters exactly
MARK_ROWS = 1 << 18  # most rows that mark a set of keys, each with 64 marks


def _as_words(line: str) -> Column:
    """A line, or the characters of one of few words as words. Marks keep these
    apart from real words, and spaces from the new ones."""
    characters = f"rtrim(regexp_replace(replace({line}, ' ', '\\u0001'), '(?s)(.)', '\\u0002$1 '))"
    return F.expr(f"IF({_count(line)} >= {MIN_WORDS}, {line}, {characters})")


def _count(line: str) -> str:
    return f"length({line}) - length(replace({line}, ' ', '')) + 1"


def _line_keys() -> list[Column]:
    return [F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit("again"), "line").alias("line_b")]


def _half_keys(line: str, words: str) -> Column:
    """Keys of the first and last half of a line. Two lines that are one word
    apart have ``m`` words in common order, where m is the length of one or one
    less; the word lies in one half, so the other half is a common key."""
    keys = [f"xxhash64({m}, '{side}', substring_index({line}, ' ', {sign}floor(({m}) / 2)))"
            for m in (f"{words} - 1", words) for side, sign in (("first", ""), ("last", "-"))]
    return F.expr(f"CASE WHEN {words} >= {MIN_WORDS} THEN array({', '.join(keys)}) END")


def _around(line: str, before: str, after: str) -> str:
    """The first ``before`` and last ``after`` words of a line, apart."""
    return f"substring_index({line}, ' ', {before}), substring_index({line}, ' ', -({after}))"


def _neighbourhood() -> Column:
    """Positions and keys of the variants of ``line``: one word taken out at a
    place, or a gap there. A variant is named by the words before the place and
    those after it. A place counts only if another line shares the half without it;
    ``sides`` has a bit for each of the half keys that are shared."""
    def variants(taken: int, last_place: str, first: int) -> str:
        after = f"{last_place} - i"
        return (f"transform(filter(sequence(0, {last_place}), "
                f"i -> bit_get(sides, IF(i < floor(({last_place}) / 2), {first + 1}, {first})) = 1), "
                f"i -> struct(i AS place, {taken} AS taken, xxhash64(i, {after}, {_around('line', 'i', after)}) AS key))")
    return F.expr(f"concat({variants(1, 'words - 1', 0)}, {variants(0, 'words', 2)})")


def _may_be_in(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` without most of those whose ``columns`` aren't in ``keys``, before they
    are shuffled. Every key sets a mark, and rows without one go. The marks take a few
    megabytes at most, however many keys there are; more keys let more rows through."""
    key = F.xxhash64(*columns)
    place, mark = F.pmod(key, F.lit(MARK_ROWS)), F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 58).cast("int"))
    marks = keys.groupBy(place.alias("mark_row")).agg(F.bit_or(mark).alias("marks"))
    return rows.join(F.broadcast(marks), (place == F.col("mark_row")) & (F.col("marks").bitwiseAND(mark) != 0), "left_semi")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, line_no) of every line that repeats an earlier one.

    Lines are ordered by doc_id (null first), text and place; line_no counts from
    0. Words are separated by single spaces. Blank lines never repeat. Rows that
    repeat both doc_id and text are the same lines, not repeats of each other.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")) \
        .where("trim(line) <> ''") \
        .withColumn("spaced", _as_words("line")).withColumn("words", F.expr(_count("spaced"))) \
        .select("doc_id", "text_key", "line_no", *_line_keys(),
                _half_keys("spaced", "words").alias("halves")).checkpoint()

    place = F.struct("doc_id", "text_key", "line_no")
    same_line = ["line_a", "line_b"]
    halves = lines.select(*same_line, place.alias("first"), F.posexplode("halves").alias("side", "half"))
    shared = halves.groupBy("half").agg(F.min("line_a").alias("least"), F.max("line_a").alias("most")) \
        .where("least <> most").select("half").checkpoint()
    hopeful = _may_be_in(halves, shared, "half").join(shared, "half", "left_semi") \
        .groupBy(*same_line).agg(F.min("first").alias("first"), F.expr("bit_or(shiftleft(1, side))").alias("sides"))

    wanted = hopeful.groupBy("first.doc_id", "first.text_key") \
        .agg(F.collect_list(F.struct("first.line_no", "sides")).alias("places")).checkpoint()
    found = _may_be_in(texts, wanted, "doc_id", "text_key").alias("t").join(wanted.alias("w"), F.expr(
        "t.doc_id <=> w.doc_id and t.text_key = w.text_key")) \
        .select("w.doc_id", "w.text_key", F.inline(F.expr(
            "transform(array(split(text, '\\n')), lines -> "
            "transform(places, x -> struct(x.line_no, x.sides, lines[x.line_no] AS line)))[0]"))) \
        .select(place.alias("first"), "sides", *_line_keys(), _as_words("line").alias("line")).distinct() \
        .withColumn("words", F.expr(_count("line"))).checkpoint()
    neighbours = found.select("first", F.inline(_neighbourhood()))
    common = neighbours.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key").checkpoint()
    variants = _may_be_in(neighbours, common, "key").select("first", "place", "taken", "key").checkpoint()
    earliest = variants.groupBy("key").agg(F.min(F.struct("first", "taken")).alias("kept"))
    pairs = variants.join(earliest, "key").where("first > kept.first") \
        .select("first", F.col("kept.first").alias("kept_first"), "place", "taken",
                F.col("kept.taken").alias("kept_taken"))
    after, kept_after = "a.words - place - taken", "b.words - place - kept_taken"
    near = pairs.join(found.alias("a"), "first") \
        .join(found.withColumnRenamed("first", "kept_first").alias("b"), "kept_first") \
        .where(f"{after} = {kept_after} and taken + kept_taken > 0 "
               f"and struct({_around('a.line', 'place', after)}) = "
               f"struct({_around('b.line', 'place', kept_after)})") \
        .select("a.line_a", "a.line_b").distinct().withColumn("near", F.lit(True))

    marked = lines.groupBy(*same_line).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1") \
        .join(near, same_line, "full").select(*same_line, "first", "near").checkpoint()
    return _may_be_in(lines, marked, *same_line).join(marked, same_line) \
        .where(F.col("near").isNotNull() | (place != F.col("first"))) \
        .select("doc_id", "text_key", "line_no")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the column
    lines_removed. Other columns are kept. The earliest of the lines that repeat
    each other stays; null and empty texts stay as they are. A text whose every
    line repeats becomes empty."""
    removed = repeated_lines(docs).distinct().groupBy("doc_id", "text_key") \
        .agg(F.collect_list("line_no").alias("removed"))
    others = [F.col(f"d.`{c}`") for c in docs.columns if c not in ("text", "lines_removed")]
    rest = F.expr("array_join(transform(filter(transform(split(d.text, '\\n'), (l, i) -> struct(l, i)), "
                  "x -> NOT array_contains(r.removed, x.i)), x -> x.l), '\\n')")
    return docs.alias("d").join(removed.alias("r"), F.expr(
        "d.doc_id <=> r.doc_id and xxhash64(d.text) = r.text_key"), "left").select(
        *others, F.when(F.col("r.removed").isNull(), F.col("d.text")).otherwise(rest).alias("text"),
        F.coalesce(F.size("r.removed"), F.lit(0)).alias("lines_removed"))
