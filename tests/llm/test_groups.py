"""Duplicates, repeated lines and search against plain versions, on small rows
made up for the tests."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import components, exact_duplicates, near_duplicates, nearest, repeated_lines

SCHEMA = "doc_id long, text string, keep_id string"


def test_fingerprints_of_parts_combine():
    data = np.frombuffer(random.Random(1).randbytes(200_000), np.uint8)
    base = exact_duplicates.BASES[0]
    whole = np.frombuffer(exact_duplicates.fingerprint(data, (base,)), "<u8")[1]
    parts = [int(np.frombuffer(exact_duplicates.fingerprint(p, (base,)), "<u8")[1]) for p in (data[:70_001], data[70_001:])]
    assert exact_duplicates.combine(*parts, len(data) - 70_001, base) == whole


def exact_rows(spark, bases):
    long = "long text " * 9000
    rows = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, long), (7, long), (8, long[:-1] + "x"), (9, "a"),
            (None, "b"), (10, "ab"), (11, "ba")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"])
            for r in exact_duplicates.duplicate_texts(df, bases).collect()}


def test_exact_duplicates(spark):
    expected = {1: (9, 3, False), 2: (9, 3, False), 9: (9, 3, True), 3: (3, 2, True), None: (3, 2, False),
                4: (5, 2, False), 5: (5, 2, True), 6: (7, 2, False), 7: (7, 2, True), 8: (8, 1, True),
                10: (10, 1, True), 11: (11, 1, True)}
    assert exact_rows(spark, exact_duplicates.BASES) == expected
    # Base 1 makes fingerprints of reordered texts equal: comparing tells them apart.
    assert exact_rows(spark, (1,)) == expected
    assert exact_duplicates.duplicate_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        text = [rng.choice(words) for _ in range(120)]
        for _ in range(rng.choice([1, 2, 9])):
            copy = text[:]
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(120)] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += ["short one", "Short, one!", "", None, "?!", rows[0]]
    sets = []
    for text in rows:
        w = (text or "").lower().replace(",", " ").replace("!", " ").replace("?", " ").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a in range(len(rows)) for b in range(len(rows)) if a != b and sets[a]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]
    classes = list(range(len(rows)))
    for _ in rows:
        for a, b in links:
            classes[a] = classes[b] = min(classes[a], classes[b])
    counts = Counter(a for a, _ in links)
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)] + [(None, "x", None)], SCHEMA)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 4)  # so that groups span several blocks
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 4)
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(df).collect()}
    assert found.pop(None) == (None, 0)
    assert found == {i: (classes[i], counts[i]) for i in range(len(rows))}
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, components.connected_components(
        spark.createDataFrame(edges, "node long, other long")).collect()))
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"{line}\nOf.\n\nstays here"), (2, line.replace("six", "6")), (3, f"Of.\n{line} twelve\nIt."),
            (4, line.replace("two ", "") + "\n\nnew"), (5, line.replace("three four", "four three")), (6, None), (7, ""), (1, f"{line}\nOf.\n\nstays here")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = Counter((r["doc_id"], r["text"], r["lines_removed"]) for r in repeated_lines.drop_repeated_lines(df).collect())
    assert found == {(1, rows[0][1], 0): 2, (2, "", 1): 1, (3, "It.", 2): 1, (4, "\nnew", 1): 1,
                     (5, rows[4][1], 0): 1, (6, None, 0): 1, (7, "", 0): 1}
    assert repeated_lines.drop_repeated_lines(df.limit(0)).count() == 0


def test_short_lines_repeat_with_one_character_changed(spark):
    rows = ["Rivers, run down to the sea.", "Rivers run down to the sea.", "Rivers run down to the tea.", "Rivers run up to the sea.",
            "ivers, run down to the sea.", "Riversrun down to the sea", "Of it.", "Of is.", "a b c d e f g h i j", "abcdefghij", "abcdefghi"]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(rows)], SCHEMA)
    removed = {r["doc_id"] for r in repeated_lines.drop_repeated_lines(df).collect() if r["lines_removed"]}
    assert removed == {1, 2, 4}


def test_near_lines_equal_all_pairs(spark):
    draw = random.Random(7)
    lines = [" ".join(draw.choices("abcd", k=draw.randrange(10, 13))) for _ in range(12)]
    for line in draw.choices(lines, k=48):
        words = line.split(" ")
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(words))
            words[at:at + draw.randrange(2)] = draw.choices("abcd", k=draw.randrange(2))
        lines.append(" ".join(words))
    lines = [line for line in lines if line.count(" ") >= 9]

    def near(a, b):
        a, b = a.split(" "), b.split(" ")
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return any(a[same + i:] == b[same + j:] for i, j in ((0, 0), (1, 1), (0, 1), (1, 0)))

    expected = {i for i, line in enumerate(lines) if any(near(line, other) for other in lines[:i])}
    df = spark.createDataFrame([(i, line, None) for i, line in enumerate(lines)], SCHEMA)
    assert {r["doc_id"] for r in repeated_lines.repeated_lines(df).collect()} == expected
    assert 0 < len(expected) < len(lines)


def test_rows_without_a_key_go_before_the_shuffle(spark):
    rows = spark.range(10_000).selectExpr("nullif(id, 0) AS a", "id % 7 AS b")
    keys = rows.where("a IS NULL OR a % 100 = 0")
    left = repeated_lines._may_be_in(rows, keys, "a", "b")
    assert keys.exceptAll(left).count() == 0 and left.count() < 110
    assert repeated_lines._may_be_in(rows, keys.limit(0), "a", "b").count() == 0


def test_search_equals_scoring_all(spark):
    rng = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in rng.normal(0, 0.3, (300, 8))]
    vectors[10:20] = [vectors[0]] * 10
    rows = [*enumerate(vectors), (400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>") \
        .select("vec_id", nearest.scaled_components(F.col("embedding")).alias("vector"))
    found = nearest.top_scores(df, F.col("vec_id") % 50 == 0, n_pivots=4).collect()
    scaled = np.floor(256 * np.array(vectors))
    expected = []
    for q in range(0, 300, 50):
        scores = scaled @ scaled[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert nearest.top_scores(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
