"""Posts of whole XML documents, and tags suggested from text."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import archives, tags
from quarry.plans import archive_jobs
from quarry.sources import files
from tests.helpers import data_dir


def test_posts_of_documents(spark):
    documents = [
        (1, '<?xml version="1.0"?><posts><row Id="1" Title="what is Tags=&quot;x&quot;" '
            "Tags='&lt;c&#43;&#43;&gt;&lt;b&gt;'/><row\n Tags=\"\"\n\tId='2'\n/>"
            '<row Id="3" Tags="&lt;cut'),
        (2, ""), (3, None),
        (4, "<row Id='7' Title='a Tags=\"&lt;no&gt;\" b' Body='x > y /> z'/><row Id='7'/>"),
    ]
    df = spark.createDataFrame(documents, "archive_id long, content string")
    got = archives.archive_posts(df).orderBy("archive_id", "position").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, 1, ["c++", "b"]), (1, 2, 2, []), (4, 1, 7, []), (4, 2, 7, [])]


def test_files_are_read_in_splits(spark, tmp_path):
    documents = [
        '<?xml version="1.0"?>\n<posts>' + "".join(
            f"<row\n Id='{i}' Body='a /> b{' long' * (i % 7)}'\r\n Tags=\"&lt;t{i % 5}&gt;\"{' ' * (i % 3)}/>" for i in range(900))
        + "</posts>",
        "<row Id='1'/><row Id='2' Tags='&lt;cut", "<posts/>", "\n".join(f'<row Id="{i}" />' for i in range(300))]
    (tmp_path / "xml").mkdir()
    for number, text in enumerate(documents):
        (tmp_path / "xml" / f"site-{number}.xml").write_bytes(text.encode())
    df = spark.createDataFrame(list(enumerate(documents)), "archive_id long, content string")
    whole = [(r.archive_id, r.position, r.post_id, r.tags) for r in archives.archive_posts(df).collect()]
    assert len(whole) == 1201
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0",
                "quarry.table.post_archives": f"xml:{tmp_path}/xml"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert files.read_post_elements(spark, f"{tmp_path}/xml").select(F.spark_partition_id()).distinct().count() > 5
        found = archive_jobs.load_post_archives(spark, "").collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    names = dict(enumerate(sorted({a for a, *_ in whole}), 1))  # files without posts have no number
    assert sorted((names[r.archive_id], r.position, r.post_id, r.tags) for r in found) == sorted(whole)


def test_post_without_id_fails(spark):
    df = spark.createDataFrame([(1, "<row Tags='&lt;a&gt;'/>")], "archive_id long, content string")
    with pytest.raises(Exception, match="archive 1, post 1"):
        archives.archive_posts(df).collect()


def test_odd_post_lines(spark):
    lines = ['<row Id="1" Title="what is Tags=" Tags="&lt;a&gt;&lt;b&gt;" />',
             '<row Id="2" Tags="&lt;c&#43;&#43;&gt;" />', "<row Id='3' Tags='&lt;q&gt;' />",
             '<row Id="4" Tags="&lt;cut&gt;"']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.post_id: r.tags for r in tags.parse_post_rows(df).collect()}
    assert got == {1: ["a", "b"], 2: ["c++"], 3: ["q"]}


def test_suggestions_from_text(spark, tmp_path):
    folder, model = data_dir("sf0.01"), str(tmp_path / "model")
    first = archive_jobs.predict_tags_from_text(spark, folder, model).collect()
    again = archive_jobs.predict_tags_from_text(spark, folder, model).collect()
    assert sorted(first) == sorted(again)
    own = {(r.archive_id, r.position): r.tags
           for r in archive_jobs.load_post_archives(spark, folder).collect()}
    top = [(r.tag, own[r.archive_id, r.position]) for r in first if r.rank == 1]
    tagged = [tag in known for tag, known in top if known]
    assert tagged and sum(tagged) / len(tagged) >= 0.7
    assert len({(r.archive_id, r.position, r.tag) for r in first}) == len(first) == 10 * len(top)


def test_no_tagged_questions_give_no_suggestions(spark, tmp_path):
    df = spark.createDataFrame([(1, "<row Id='1' PostTypeId='1' Title='x'/>")],
                               "archive_id long, content string")
    df.write.parquet(str(tmp_path / "post_archives.parquet"))
    assert archive_jobs.predict_tags_from_text(spark, str(tmp_path)).collect() == []
