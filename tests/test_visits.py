"""Visit-log parsing, agent labelling and country rankings on small inputs."""

import pytest
from pyspark.sql import functions as F
from quarry.functions.visits import month_of_year
from quarry.operators import visits

# Hand-labelled agents: (agent, type, browser, os).
CATALOGUE = [
    ("Mozilla/4.0 (compatible; MSIE 8.0; Windows NT 5.1; Trident/4.0)", "browser", "IE",
     "Windows XP"),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "browser", "IE",
     "Windows 7"),
    ("Mozilla/4.0 (compatible; MSIE 6.0; Windows 98; Win 9x 4.90)", "browser", "IE",
     "Windows ME"),
    ("Mozilla/5.0 (Windows NT 6.0; rv:12.0) Gecko/20100101 Firefox/12.0", "browser", "Firefox",
     "Windows Vista"),
    ("Mozilla/5.0 (X11; Linux i686; rv:10.0) Gecko/20100101 Firefox/10.0", "browser", "Firefox",
     "Linux"),
    ("Mozilla/5.0 (Windows NT 5.2) AppleWebKit/535.1 Chrome/14.0 Safari/535.1", "browser",
     "Chrome", "Windows 2003 Server"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_7) Version/5.1 Safari/534.48", "browser",
     "Safari", "Mac OS X"),
    ("Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.0; de) Opera 8.54", "browser", "Opera",
     "Windows 2000"),
    ("Mozilla/5.0 (Windows; U; Win98; de-DE) Netscape/7.2", "browser", "Netscape Navigator",
     "Windows 98"),
    ("Navigator/9.0", "browser", "Netscape Navigator", "unknown"),
    ("ExampleBot/2.1", "robot", "unknown", "unknown"),
    ("Qwxzvk/4.2", "unknown", "unknown", "unknown"),
    ("", "unknown", "unknown", "unknown"),
]


def line(country="USA", date="2011-01-05", agent="Navigator/9.0", tail="5"):
    return f"1.2.3.4,http://x,{date},0.5,{agent},{country},en,word,{tail}"


def lines_df(spark, texts):
    rows = [("visits/part-00000", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_well_formed_rules(spark):
    texts = [
        line(),                      # nine fields
        line() + ",,",               # trailing empty fields do not count
        line(tail=""),               # empty ninth field: eight fields
        line() + ",extra",           # ten fields
        "",                          # blank
        ",,,,",                      # only commas
        "just junk text",
        line(country=""),            # empty country is kept
        line(agent="Mozilla, with comma"),
    ]
    df = lines_df(spark, texts)
    parsed = visits.parse_visits(df).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [1, 2, 8]
    assert parsed[1].duration == "5"
    assert parsed[2].country_code == ""
    rejected = {r.line_no: r.fields for r in visits.rejected_lines(df).collect()}
    assert rejected == {3: 8, 4: 10, 5: 0, 6: 0, 7: 1, 9: 10}


def test_strict_month(spark):
    cases = {"2011-01-05": 1, "1995-12-31": 12, "2011-02-30": None, "0000-01-01": None,
             "2011-3-5": None, " 2011-03-05": None, "2011-03-05 10:00": None, "not-a-date": None,
             "": None, "9999-12-31": 12}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.m for r in df.select("d", month_of_year(F.col("d")).alias("m")).collect()}
    assert got == cases


def test_top_countries_ties_and_cut(spark):
    texts = [line("BBB")] * 3 + [line("AAA")] * 3 + [line("usa"), line(" USA"), line("")] \
        + [line(f"C{i:02d}") for i in range(12)]
    top = visits.top_countries(lines_df(spark, texts), n=10).collect()
    assert [(r.country_code, r.visits) for r in top[:2]] == [("AAA", 3), ("BBB", 3)]
    assert len(top) == 10
    assert [r.country_code for r in top[2:]] == sorted(
        ["usa", " USA", ""] + [f"C{i:02d}" for i in range(12)])[:8]


def test_first_files_skip_folder_markers(spark):
    rows = [(f"visits/part-{i:05d}", 1, line()) for i in range(12)] + \
        [("visits/$folder$", 1, line()), ("visits/part-00000", 2, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    first = visits.first_log_files(df, n=10).collect()
    assert [r.file_name for r in first] == [f"visits/part-{i:05d}" for i in range(10)]
    assert [r.rank for r in first] == list(range(1, 11))
    assert first[0].lines == 2
    assert visits.first_file_names(df, 3) == [f"visits/part-{i:05d}" for i in range(3)]


def test_distinct_visitors_exact_when_small_and_close_when_large(spark):
    rows = [f"10.0.{i // 250}.{i % 250},u,2011-01-01,0.1,A,BIG,en,w,1" for i in range(6000)]
    rows += [f"10.9.9.{i % 7},u,2011-01-01,0.1,A,SML,en,w,1" for i in range(50)]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(rows)],
                               "file_name string, line_no long, line string")
    got = {r.country_code: r for r in visits.approx_distinct_visitors_by_country(df).collect()}
    assert (got["SML"].visits, got["SML"].visitors) == (50, 7)
    assert got["BIG"].visits == 6000 and abs(got["BIG"].visitors - 6000) <= 300
