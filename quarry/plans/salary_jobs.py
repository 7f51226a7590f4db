"""Vacancy salary jobs over a folder holding the ``vacancy_feed`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import salaries
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame:
    """The raw lines; ``numbered`` only for jobs that output line numbers."""
    return read_table(spark, folder, "vacancy_feed", numbered)


def salary_by_city_position(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean USD salary and count per city and role, in that order."""
    return salaries.sort_salary_report(salaries.salary_by_city_position(_lines(spark, folder)))


def salary_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean USD salary and count per city over the three roles together."""
    return salaries.salary_by_city(_lines(spark, folder))


def salary_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Integer mean USD salary and count per role over all cities."""
    return salaries.salary_by_position(_lines(spark, folder))


def parse_vacancy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per vacancy line, flagging lines that are not JSON objects."""
    return salaries.parse_vacancy_lines(_lines(spark, folder, numbered=True))


def complete_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancies with title, address, salary, city and currency, flattened; missing bounds
    are zero."""
    return salaries.complete_vacancies(_lines(spark, folder, numbered=True))


def classify_vacancy_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct title with its role by keyword and the number of vacancies bearing it."""
    return salaries.classify_vacancy_titles(_lines(spark, folder))


def vacancy_salaries_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vacancy monthly USD salary of every vacancy that enters the salary report."""
    return salaries.vacancy_salaries_usd(_lines(spark, folder, numbered=True))


def rejected_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancy lines left out of the report, each with the first rule that excluded it."""
    return salaries.rejected_vacancies(_lines(spark, folder, numbered=True))


def top_cities_per_position(spark: SparkSession, folder: str) -> DataFrame:
    """Ten cities with the most eligible vacancies per role, with their mean salary."""
    return salaries.top_cities_per_position(salary_by_city_position(spark, folder), n=10)


def approx_salary_quantiles_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of USD salary per role."""
    return salaries.approx_salary_quantiles_by_position(_lines(spark, folder))
