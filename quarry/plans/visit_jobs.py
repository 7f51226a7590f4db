"""Visit-log and browser-usage jobs over a folder of tables.

Each function takes a session and the folder holding ``visit_log_lines`` and
``agent_rules`` and returns the job's result DataFrame, unevaluated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.agents import load_rules
from quarry.operators import browsers, visits
from quarry.sources import files
from quarry.sources.tables import LOCATION_CONF, VISIT_LINES_SCHEMA, read_table


def _lines(spark: SparkSession, folder: str, numbered: bool = False) -> DataFrame:
    """The raw lines; ``numbered`` only for jobs that output line numbers."""
    return read_table(spark, folder, "visit_log_lines", numbered)


def _rules(spark: SparkSession, folder: str):
    return load_rules(read_table(spark, folder, "agent_rules"))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Ten country codes with the most well-formed visit lines."""
    return visits.top_countries(_lines(spark, folder), n=10)


def visit_counts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed visit lines per country code, every code."""
    return visits.visit_counts_by_country(_lines(spark, folder))


def parse_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed visit lines as nine text fields, verbatim."""
    return visits.parse_visits(_lines(spark, folder, numbered=True))


def rejected_visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Visit lines that are not well-formed, with their field count."""
    return visits.rejected_lines(_lines(spark, folder, numbered=True))


def _raw_log_folder(spark: SparkSession) -> str | None:
    raw = spark.conf.get(LOCATION_CONF + "visit_log_lines", None)
    return raw[len("text:"):] if raw and raw.startswith("text:") else None


def _first_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the first ten files of a raw log folder; none if it holds only
    folder markers."""
    names = files.first_files(spark, folder, n=10)
    return files.read_text_lines(spark, names, numbered=False) if names else \
        spark.createDataFrame([], VISIT_LINES_SCHEMA)


def first_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """First ten log files in key order with their line counts. A raw log
    folder is listed through the file system and only those files are read."""
    raw = _raw_log_folder(spark)
    if raw:
        lines = _first_raw_lines(spark, raw)
        return visits.first_log_files(lines, n=10)
    return visits.first_log_files(_lines(spark, folder), n=10)


def visit_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed visits per month of year; undated visits under a null month."""
    return visits.visit_month_counts(_lines(spark, folder))


def top_countries_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Three most frequent country codes in each month of year."""
    return visits.top_countries_per_month(_lines(spark, folder), n=3)


def top_countries_without_robots(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent country codes once robot agents are left out."""
    return visits.top_countries_without_robots(_lines(spark, folder), _rules(spark, folder))


def approx_distinct_visitors_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and estimated distinct source IPs per country (exact for small countries)."""
    return visits.approx_distinct_visitors_by_country(_lines(spark, folder))


def ad_revenue_by_source_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and summed ad revenue per eight-character source-IP prefix."""
    return visits.ad_revenue_by_source_prefix(_lines(spark, folder), prefix=8)


def user_agent_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct agent with its type, browser and OS by the ordered rules, and its
    visits."""
    return visits.user_agent_labels(_lines(spark, folder), _rules(spark, folder))


def agent_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed visits per agent type: browser, mobile, robot or unknown."""
    return visits.agent_type_counts(_lines(spark, folder), _rules(spark, folder))


def browser_usage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Desktop-browser visits per month of year, browser and OS."""
    return browsers.browser_usage_by_month(_lines(spark, folder), _rules(spark, folder))


def browser_usage_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Desktop-browser visits per calendar year and month, browser and OS."""
    return browsers.browser_usage_by_year_month(_lines(spark, folder), _rules(spark, folder))


def browser_usage_first_files(spark: SparkSession, folder: str) -> DataFrame:
    """Browser usage from only the first ten log files in key order: list the
    names first, then read just those files' lines. Raw log folders are
    listed through the file system; a stored line table is filtered by name
    at the scan."""
    raw = _raw_log_folder(spark)
    if raw:
        lines = _first_raw_lines(spark, raw)
    else:
        table = _lines(spark, folder)
        lines = visits.lines_of_files(table, visits.first_file_names(table, n=10))
    return browsers.browser_usage_by_month(lines, _rules(spark, folder))


def top_browsers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Three most used desktop browsers per month with their share of the month."""
    return browsers.top_browsers_per_month(browser_usage_by_month(spark, folder), n=3)


def browser_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Browser usage with month/browser, month and grand-total subtotals."""
    return browsers.browser_usage_rollup(_lines(spark, folder), _rules(spark, folder))
