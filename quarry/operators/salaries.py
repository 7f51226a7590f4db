"""Salary report: integer mean US-dollar salary per city and role.

Input is a DataFrame of JSON lines (``file_name``, ``line_no``, ``line``),
as read from the vacancy dump. Parsing, cleaning, role matching and currency
conversion are one narrow stage; the report is one aggregation whose partial
aggregation carries a (sum, count) pair per key per task, so the city that
holds half the vacancies never gathers raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.once import evaluate_once
from quarry.functions.vacancies import (
    OTHER_ROLE, int_div, is_parsed, monthly_salary, parse_document, role, to_usd)

def parse_vacancy_lines(lines: DataFrame) -> DataFrame:
    """One typed row per line; ``parsed`` is false for non-JSON-object lines,
    whose fields are then all null."""
    doc = lines.withColumn("_doc", parse_document(F.col("line")))
    ok = is_parsed(F.col("_doc"))

    def field(path: str):
        return F.when(ok, F.col("_doc." + path))

    return doc.select(
        "file_name", "line_no", ok.alias("parsed"),
        field("id").alias("vacancy_id"), field("name").alias("name"),
        field("address.city").alias("city"), field("salary.from").alias("salary_from"),
        field("salary.to").alias("salary_to"), field("salary.currency").alias("currency"))


def _staged(lines: DataFrame) -> DataFrame:
    """Every line with the values and flags the report's rules need."""
    doc = evaluate_once(lines, ["file_name", "line_no"], _doc=parse_document(F.col("line")))
    ok = is_parsed(F.col("_doc"))
    d = F.col("_doc")
    low = F.coalesce(d["salary"]["from"], F.lit(0).cast("long"))
    high = F.coalesce(d["salary"]["to"], F.lit(0).cast("long"))
    return doc.select(
        "file_name", "line_no", ok.alias("parsed"),
        (d["name"].isNotNull() & d["address"].isNotNull() & d["salary"].isNotNull())
        .alias("has_fields"),
        d["address"]["city"].alias("city"), d["name"].alias("name"),
        low.alias("salary_from"), high.alias("salary_to"),
        d["salary"]["currency"].alias("currency"))


def complete_vacancies(lines: DataFrame) -> DataFrame:
    s = _staged(lines)
    kept = s.where(F.col("parsed") & F.col("has_fields") & F.col("city").isNotNull()
                   & F.col("currency").isNotNull())
    return kept.select("file_name", "line_no", "city", "name", "salary_from", "salary_to",
                       "currency")


def _classified(lines: DataFrame) -> DataFrame:
    s = _staged(lines)
    usd = to_usd(monthly_salary(F.col("salary_from"), F.col("salary_to")), F.col("currency"))
    reason = F.when(~F.col("parsed"), "unparsable") \
        .when(~F.col("has_fields"), "missing_field") \
        .when(F.col("city").isNull() | F.col("currency").isNull(), "missing_city_or_currency") \
        .when(F.col("city") == "", "empty_city") \
        .when(F.col("position") == OTHER_ROLE, "other_position") \
        .when(F.col("salary_usd") <= 0, "no_salary")
    return s.withColumn("position", role(F.col("name"))) \
        .withColumn("salary_usd", usd) \
        .withColumn("reason", reason)


def vacancy_salaries_usd(lines: DataFrame) -> DataFrame:
    """Per-vacancy USD salary of every line that enters the report."""
    return _classified(lines).where(F.col("reason").isNull()) \
        .select("file_name", "line_no", "city", "position", "salary_usd")


def rejected_vacancies(lines: DataFrame) -> DataFrame:
    """Lines left out of the report, with the first rule they fail."""
    return _classified(lines).where(F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "reason")


def mean_salary(salaries: DataFrame, *keys: str) -> DataFrame:
    """Sum and count per key; the mean is a truncating integer division."""
    agg = salaries.groupBy(*keys).agg(F.sum(F.col("salary_usd").cast("decimal(20,0)")).alias("_sum"),
                                      F.count(F.lit(1)).alias("vacancies"))
    return agg.select(*keys, int_div(F.col("_sum"), F.col("vacancies")).alias("avg_salary_usd"),
                      "vacancies")


def salary_by_city_position(lines: DataFrame) -> DataFrame:
    return mean_salary(vacancy_salaries_usd(lines), "city", "position")


def salary_by_city(lines: DataFrame) -> DataFrame:
    return mean_salary(vacancy_salaries_usd(lines), "city")


def salary_by_position(lines: DataFrame) -> DataFrame:
    return mean_salary(vacancy_salaries_usd(lines), "position")


def sort_salary_report(report: DataFrame) -> DataFrame:
    return report.orderBy("city", "position")


def classify_vacancy_titles(lines: DataFrame) -> DataFrame:
    """Each distinct title with its role and the number of lines bearing it;
    titles are counted first, then matched once each."""
    doc = evaluate_once(lines, [], _doc=parse_document(F.col("line")))
    names = doc.where(is_parsed(F.col("_doc")) & F.col("_doc.name").isNotNull()) \
        .select(F.col("_doc.name").alias("name"))
    counted = names.groupBy("name").agg(F.count(F.lit(1)).alias("vacancies"))
    return counted.select("name", role(F.col("name")).alias("position"), "vacancies")


def top_cities_per_position(report: DataFrame, n: int = 10) -> DataFrame:
    w = Window.partitionBy("position").orderBy(F.col("vacancies").desc(), F.col("city").asc())
    ranked = report.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n) \
        .select("position", "rank", "city", "vacancies", "avg_salary_usd")


def approx_salary_quantiles_by_position(lines: DataFrame, accuracy: int = 10_000
                                        ) -> DataFrame:
    """Median and 90th percentile per role from mergeable quantile sketches
    (relative rank error 1/accuracy), with the exact count."""
    salaries = vacancy_salaries_usd(lines)
    q = F.percentile_approx("salary_usd", [0.5, 0.9], accuracy)
    agg = salaries.groupBy("position").agg(F.count(F.lit(1)).alias("vacancies"),
                                           q.alias("_q"))
    return agg.select("position", "vacancies", F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p90"))
