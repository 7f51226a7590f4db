"""Vacancy parsing, salary rules and the report on small inputs."""

import json

from quarry.operators import salaries


def vacancy(name="Senior Java Developer", city="Казань", low=None, high=None, cur="USD",
            drop=()):
    doc = {"id": "1", "name": name, "address": {"city": city, "street": "x"},
           "salary": {"from": low, "to": high, "currency": cur, "gross": True},
           "employer": {"id": "9"}}
    for key in drop:
        doc.pop(key)
    return json.dumps(doc, ensure_ascii=False)


def lines_df(spark, texts):
    rows = [("vacancies/dump-0.json", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_usd_salary_rules(spark):
    cases = [  # (from, to, currency, expected USD salary or None when dropped)
        (1000, 2001, "USD", 1500), (2000, 1000, "USD", 1500), (None, 900, "USD", 900),
        (-5, 900, "USD", 900), (64000, None, "RUR", 1000), (127, None, "RUR", 1),
        (63, None, "RUR", None), (None, None, "USD", None), (1000, 2000, "EUR", None),
        (1000, 2000, "usd", None),
    ]
    df = lines_df(spark, [vacancy(low=a, high=b, cur=c) for a, b, c, _ in cases])
    got = {r.line_no: r.salary_usd for r in salaries.vacancy_salaries_usd(df).collect()}
    for i, (_, _, _, expected) in enumerate(cases):
        assert got.get(i + 1) == expected, cases[i]


def test_roles_and_mean_truncation(spark):
    texts = [vacancy("ВЕДУЩИЙ ПРОГРАММИСТ", low=1, high=None),
             vacancy("  Designer / Developer ", low=2, high=None),
             vacancy("UX Designer", low=10, high=None), vacancy("Дизайнер интерфейсов", low=11),
             vacancy("System Administrator", low=5), vacancy("Sysadmin", low=5),
             vacancy("Accountant", low=5), vacancy("Developer", city=" ", low=7),
             vacancy("Developer", city="", low=7)]
    report = {(r.city, r.position): (r.avg_salary_usd, r.vacancies)
              for r in salaries.salary_by_city_position(lines_df(spark, texts)).collect()}
    assert report == {("Казань", "developer"): (1, 2), ("Казань", "designer"): (10, 2),
                      ("Казань", "admin"): (5, 1), (" ", "developer"): (7, 1)}


def test_rejection_reasons_partition_input(spark):
    texts = [vacancy(low=100), "", '{"name": "x", "address": {"city"', "null",
             vacancy(drop=("salary",)), vacancy(city=None, low=100), vacancy(cur=None, low=100),
             vacancy(city="", low=100), vacancy("Accountant", low=100), vacancy(low=0, high=0),
             vacancy(low=100), vacancy(low=100) + " trailing text"]
    df = lines_df(spark, texts)
    reasons = {r.line_no: r.reason for r in salaries.rejected_vacancies(df).collect()}
    kept = {r.line_no for r in salaries.vacancy_salaries_usd(df).collect()}
    assert kept == {1, 11}
    assert reasons == {2: "unparsable", 3: "unparsable", 4: "unparsable", 5: "missing_field",
                       6: "missing_city_or_currency", 7: "missing_city_or_currency",
                       8: "empty_city", 9: "other_position", 10: "no_salary",
                       12: "unparsable"}
    parsed = {r.line_no: r.parsed for r in salaries.parse_vacancy_lines(df).collect()}
    assert parsed[2] is False and parsed[3] is False and parsed[1] is True


def test_titles_are_counted_verbatim(spark):
    texts = [vacancy("Developer "), vacancy("Developer "), vacancy("developer"),
             vacancy(drop=("name",)), vacancy(name=None)]
    got = {(r.name, r.position, r.vacancies)
           for r in salaries.classify_vacancy_titles(lines_df(spark, texts)).collect()}
    assert got == {("Developer ", "developer", 2), ("developer", "developer", 1)}


def test_quantiles_within_rank_error(spark):
    texts = [vacancy(low=v) for v in range(1, 1001)]
    row = salaries.approx_salary_quantiles_by_position(lines_df(spark, texts)).collect()[0]
    assert row.vacancies == 1000
    assert abs(row.p50 - 500) <= 10 and abs(row.p90 - 900) <= 10


def test_means_truncate_and_hold_large_sums(spark):
    salary = spark.createDataFrame([("a", 9_000_000_000_000_000_000)] * 2, "city string, salary_usd long")
    assert salaries.mean_salary(salary, "city").first()["avg_salary_usd"] == 9_000_000_000_000_000_000
    from quarry.functions.vacancies import int_div
    from pyspark.sql import functions as F
    one = spark.range(1).select(int_div(F.lit(2_999_999_999).cast("decimal(30,0)"), F.lit(3_000_000)).alias("q"))
    assert one.first()["q"] == 999


def test_only_one_complete_object_is_parsed(spark):
    good = vacancy(low=1)
    texts = [good + good, good + " x}", "{'id': '1'}", good[:-4], "", "[1]", None,
             '{"id":"7","address":"Казань","salary":{"from":1000.0,"to":null,"currency":"USD"}}']
    rows = {r["line_no"]: r for r in salaries.parse_vacancy_lines(lines_df(spark, texts)).collect()}
    assert [rows[i]["parsed"] for i in range(1, 9)] == [False] * 7 + [True]
    assert (rows[8]["vacancy_id"], rows[8]["city"], rows[8]["salary_from"]) == ("7", None, 1000)
