"""Property tests: column expressions against plain Python statements of the
same rules, on generated inputs (including empty fields, runs of commas,
entities and half-way decimals)."""

import datetime
import json
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quarry.functions.posts import attribute, split_tags
from quarry.operators import salaries
from quarry.functions.exact_means import mean_two_decimals
from quarry.functions.readings import two_decimals
from quarry.functions.visits import line_fields, month_of_year, well_formed_line

FIELD = st.text(alphabet="ab ,", max_size=4)
LINES = st.lists(st.text(alphabet="ab,é ", max_size=30), min_size=1, max_size=60)


def python_field_count(line: str) -> int:
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return len(parts)


@settings(max_examples=5, deadline=None)
@given(LINES)
def test_well_formed_regex_equals_field_count(spark, lines):
    lines = lines + [",".join(["x"] * 9), ",".join(["x"] * 9) + ",,", ",".join([""] * 8 + ["y"])]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = df.select("line", well_formed_line(F.col("line")).alias("ok"),
                    F.size(line_fields(F.col("line"))).alias("n")).collect()
    for row in got:
        assert row.n == python_field_count(row.line)
        assert row.ok == (row.n == 9)


def python_tags(text: str) -> list[str]:
    if text == "":
        return []
    parts = text.split(">")
    while parts and parts[-1] == "":
        parts.pop()
    return [p[1:] if p.startswith("<") else p for p in parts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="<>ab&;", max_size=12), min_size=1, max_size=40))
def test_tag_split_equals_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", split_tags(F.col("t")).alias("tags")).collect():
        assert row.tags == python_tags(row.t)


def test_references_are_decoded_once(spark):
    df = spark.createDataFrame([("<row A='&amp;lt;x&gt;&quot;&apos;&#43;&#x2B; & &nbsp;'/>",)], "t string")
    assert df.select(attribute(F.col("t"), "A")).first()[0] == "&lt;x>\"'++ & &nbsp;"


def half_up(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**7, max_value=10**7), min_size=1, max_size=40))
def test_two_decimals_and_exact_mean(spark, thousandths):
    values = [Decimal(k) / 1000 for k in thousandths] + [Decimal("1.005"), Decimal("-1.005")]
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    rounded = [r[0] for r in df.select(two_decimals(F.col("v"))).collect()]
    assert rounded == [str(half_up(v) + 0) for v in values]
    total = df.agg(F.sum(F.col("v").cast("decimal(38,10)")).alias("t"),
                   F.count(F.lit(1)).alias("n"))
    mean = total.select(mean_two_decimals(F.col("t"), F.col("n"))).first()[0]
    assert mean == half_up(sum(values) / len(values))


ROLE_WORDS = [("developer", ["developer", "программист", "разработчик"]),
              ("designer", ["designer", "дизайнер"]),
              ("admin", ["system administrator", "системный администратор"])]


def python_salary(low, high, currency):
    low, high = low or 0, high or 0
    mid = max((low + high) // 2 if low > 0 and high > 0 else max(low, high), 0)
    return mid if currency == "USD" else mid // 64 if currency == "RUR" else 0


def python_role(name):
    lowered = name.lower()
    for role, words in ROLE_WORDS:
        if any(w in lowered for w in words):
            return role
    return "other"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(
    st.one_of(st.none(), st.integers(min_value=-100, max_value=10**9)),
    st.one_of(st.none(), st.integers(min_value=-100, max_value=10**9)),
    st.sampled_from(["USD", "RUR", "EUR", "usd", "KZT"]),
    st.sampled_from(["Senior Developer", "ПРОГРАММИСТ 1С", "UX designer", "Дизайнер",
                     "System Administrator", "Системный администратор", "Sysadmin",
                     "Accountant", "Web-разработчик "])), min_size=1, max_size=30))
def test_salary_rules_equal_python(spark, vacancies):
    texts = [json.dumps({"name": n, "address": {"city": "C"},
                         "salary": {"from": lo, "to": hi, "currency": c}}, ensure_ascii=False)
             for lo, hi, c, n in vacancies]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)],
                               "file_name string, line_no long, line string")
    got = {r.line_no: (r.position, r.salary_usd)
           for r in salaries.vacancy_salaries_usd(df).collect()}
    for i, (lo, hi, c, n) in enumerate(vacancies):
        usd, role = python_salary(lo, hi, c), python_role(n)
        expected = (role, usd) if role != "other" and usd > 0 else None
        assert got.get(i) == expected, vacancies[i]


def python_month(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[5:7]), int(text[8:])).month
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.dates().map(lambda d: d.isoformat()),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.text(alphabet="0123-: T", max_size=12)), min_size=1, max_size=40))
def test_strict_month_equals_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    for row in df.select("d", month_of_year(F.col("d")).alias("m")).collect():
        assert row.m == python_month(row.d), row.d


AGENT_PIECES = ["Mozilla/5.0 ", "(Windows NT 6.1; ", "Trident/7.0", "MSIE 8.0; ", "Opera ",
                "Chrome/14.0 ", "Safari/535.1", "Firefox/12.0", "iPhone; ", "Googlebot",
                "Linux i686", "Mac OS X 10_7", "Win 9x 4.90", "Windows 98", "Navigator/9.0",
                "SPIDER", "x", " "]


def python_labels(agent, rules):
    found = {}
    for rule in sorted(rules, key=lambda r: r.rule_no):
        if rule.field not in found and re.search(rule.pattern, agent):
            found[rule.field] = rule.label
    browser = found.get("browser", "unknown")
    agent_type = found.get("type", "browser" if "browser" in found else "unknown")
    return agent_type, browser, found.get("os", "unknown")
