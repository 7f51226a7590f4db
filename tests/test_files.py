"""Raw file sources: line numbers across file splits, first-file listings and
the table-location setting."""

import os
import tempfile

from quarry.operators import salaries, tags
from quarry.plans import stream_jobs, visit_jobs
from quarry.sources import files
from quarry.sources.tables import LOCATION_CONF, read_table
from tests.helpers import assert_same_rows, data_dir


def write_files(folder, contents):
    for name, lines in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_line_numbers_survive_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    contents = {f"part-{i:05d}": [f"file {i} line {j} " + "x" * (j % 50) for j in range(1, 2001)]
                for i in range(3)}
    contents["part-00003"] = ["", "only", ""]
    write_files(folder, contents)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = files.read_text_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = {(name, i + 1): text for name, lines in contents.items()
                for i, text in enumerate(lines)}
    assert got == expected


def test_first_files_skip_markers(spark):
    folder = tempfile.mkdtemp(prefix="listing-")
    write_files(folder, {f"part-{i:05d}": ["a"] for i in range(12)})
    write_files(folder, {"logs_$folder$": [""]})
    names = [os.path.basename(p) for p in files.first_files(spark, folder, 10)]
    assert names == [f"part-{i:05d}" for i in range(10)]


def test_jobs_read_raw_text_through_the_location_setting(spark):
    folder = tempfile.mkdtemp(prefix="raw-logs-")
    write_files(folder, {"part-00000": ["1.2.3.4,u,2011-01-01,0.1,A,USA,en,w,1",
                                       "1.2.3.4,u,2011-01-01,0.1,A,DEU,en,w,1", "junk"],
                         "part-00001": ["1.2.3.4,u,2011-01-01,0.1,A,USA,en,w,1,,"]})
    spark.conf.set(LOCATION_CONF + "visit_log_lines", f"text:{folder}")
    try:
        top = [tuple(r) for r in visit_jobs.top_countries(spark, "/nonexistent").collect()]
        parsed = [(os.path.basename(r.file_name), r.line_no, r.country_code) for r in
                  visit_jobs.parse_visit_lines(spark, "/nonexistent").collect()]
        rejected = [(os.path.basename(r.file_name), r.line_no) for r in
                    visit_jobs.rejected_visit_lines(spark, "/nonexistent").collect()]
    finally:
        spark.conf.unset(LOCATION_CONF + "visit_log_lines")
    assert top == [("USA", 2), ("DEU", 1)]
    assert sorted(parsed) == [("part-00000", 1, "USA"), ("part-00000", 2, "DEU"),
                              ("part-00001", 1, "USA")]
    assert rejected == [("part-00000", 3)]


def test_vacancy_documents(spark):
    folder = tempfile.mkdtemp(prefix="vacancies-")
    write_files(folder, {"dump-0.json": [
        '{"name":"Dev","address":{"city":"X"},"salary":{"from":1,"to":2,"currency":"USD"}}',
        '{"name":"broken"']})
    rows = files.read_vacancy_documents(spark, folder).collect()
    assert len(rows) == 2
    good = [r for r in rows if r._corrupt_record is None][0]
    assert good.salary["from"] == 1 and good.address.city == "X"


def test_post_dump_pairs_do_not_depend_on_splits(spark):
    table = read_table(spark, data_dir("sf0.001"), "post_dump_lines")
    folder = tempfile.mkdtemp(prefix="dump-")
    texts = [r.line for r in table.orderBy("line_no").collect()]
    write_files(folder, {"Posts.xml": texts})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = files.read_post_dump_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
        split_pairs = tags.post_tag_pairs(lines).drop("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    # The stored table numbers lines by position, not 1, 2, 3, ...; compare the rest.
    assert_same_rows(split_pairs, tags.post_tag_pairs(table).drop("line_no").collect())


def test_salary_stream_over_raw_json_files(spark):
    folder = tempfile.mkdtemp(prefix="vacancy-files-")
    docs = ['{"name":"Developer","address":{"city":"X"},"salary":{"from":100,"to":300,'
            '"currency":"USD"}}', '{"name":"Designer","address":{"city":"X"},'
            '"salary":{"from":64000,"currency":"RUR"}}', "{broken"]
    write_files(folder, {"dump-0.json": docs, "dump-1.json": docs[:1]})
    spark.conf.set(LOCATION_CONF + "vacancy_feed", f"text:{folder}")
    try:
        streamed = stream_jobs.salary_report_stream(spark, "/nonexistent").collect()
        batch = salaries.salary_by_city_position(files.read_text_lines(spark, folder)).collect()
    finally:
        spark.conf.unset(LOCATION_CONF + "vacancy_feed")
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, batch)) == [
        ("X", "designer", 1000, 1), ("X", "developer", 200, 2)]


def test_first_files_job_reads_only_listed_raw_files(spark):
    folder = tempfile.mkdtemp(prefix="raw-first-")
    good = "1.2.3.4,u,2011-01-05,0.1,Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 5.1),USA,en,w,1"
    write_files(folder, {f"part-{i:05d}": [good] for i in range(11)})
    write_files(folder, {"logs_$folder$": [good]})
    spark.conf.set(LOCATION_CONF + "visit_log_lines", f"text:{folder}")
    try:
        usage = visit_jobs.browser_usage_first_files(spark, data_dir("sf0.001")).collect()
    finally:
        spark.conf.unset(LOCATION_CONF + "visit_log_lines")
    assert [(r.month, r.browser, r.os, r.usage) for r in usage] == [(1, "IE", "Windows XP", 10)]
    spark.conf.set(LOCATION_CONF + "visit_log_lines", f"text:{folder}")
    try:
        listed = visit_jobs.first_log_files(spark, data_dir("sf0.001")).collect()
    finally:
        spark.conf.unset(LOCATION_CONF + "visit_log_lines")
    assert [(os.path.basename(r.file_name), r.rank, r.lines) for r in listed] == [
        (f"part-{i:05d}", i + 1, 1) for i in range(10)]
