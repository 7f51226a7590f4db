"""The stages that turn documents into training sequences, on small rows made up
for the tests: nulls, repeated rows and missing labels."""

import random

import pytest

from quarry.llm import jobs

LABELS = "doc_id long, quality int, toxic int"
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


@pytest.fixture()
def folder(spark, tmp_path):
    def with_labels(rows):
        spark.createDataFrame(rows, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return with_labels


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), None) for i, t in rows], DOCS)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_harmless_documents_stay(spark, folder):
    docs = documents(spark, [(1, "a fine day"), (2, None), (None, ""), (1, "a fine day")])
    assert kept(jobs.keep_harmless(spark, docs, folder([]))) == kept(docs)


def test_toxic_documents_go(spark, folder):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["sun", "tree", "road", "house"], k=9)) + (" nastyword" if i % 4 == 0 else ""))
            for i in range(200)]
    left = jobs.keep_harmless(spark, documents(spark, rows), folder([(i, 1, int(i % 4 == 0)) for i in range(200)]))
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i in range(200) if i % 4]


def test_one_row_of_equal_texts_stays(spark, folder):
    docs = documents(spark, [(1, "a"), (3, "a"), (3, "a"), (3, "b"), (4, "b"), (5, None), (None, ""), (6, "c"), (None, "d"),
                             (None, "d")])
    left = jobs.keep_distinct(spark, docs, "")
    assert left.columns == docs.columns
    assert kept(left) == sorted([(3, "a"), (4, "b"), (5, None), (6, "c"), (None, "d")], key=str)


def test_one_document_of_similar_texts_stays(spark):
    words = [f"w{i}" for i in range(100)]
    docs = documents(spark, [(4, " ".join(words)), (2, " ".join(words[:-1])), (7, " ".join(reversed(words))), (None, "x"), (9, None)])
    assert {r["doc_id"] for r in jobs.keep_dissimilar(spark, docs, "").collect()} == {2, 7, 9, None}


def test_personal_data_is_hidden(spark, monkeypatch):
    monkeypatch.delenv(jobs.SURROGATE_KEY, raising=False)
    text = "Write to jane.roe@example.com."  # an invented address
    hidden = jobs.hide_personal_data(spark, documents(spark, [(1, text), (2, text), (3, None)]), "")
    texts = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert texts[1] == texts[2] != text and "@" in texts[1] and not texts[3]
    assert jobs.surrogate_key() == jobs.surrogate_key() != ""


def test_all_documents_are_packed(spark):
    docs = documents(spark, [(1, "one two"), (1, "one two"), (None, None), (3, "word " * 9000)])
    packed = jobs.pack(spark, docs, "").collect()
    assert sum(r["length"] for r in packed) == 3 + 3 + 1 + 9001
    assert jobs.pack(spark, docs.limit(0), "").count() == 0
