"""Visit-log jobs: parsing, country rankings and log-file listings.

Input is a DataFrame of raw lines (``file_name``, ``line_no``, ``line``), as
``spark.read.text`` or the stored line table provides it. Every job is one
narrow parse followed by aggregations whose partial (map-side) step shrinks
the data to one row per key per task before the shuffle, so a hot country
does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.agents import AgentRule, label_columns, type_column
from quarry.functions.once import evaluate_once
from quarry.functions.visits import (
    VISIT_FIELDS, field_of, line_fields, month_of_year, well_formed_line)
from quarry.sources.files import FOLDER_MARKER


def parse_visits(lines: DataFrame) -> DataFrame:
    """Well-formed lines (exactly nine fields) as nine text columns, verbatim."""
    kept = lines.where(well_formed_line(F.col("line")))
    return kept.select("file_name", "line_no",
                       *[field_of(F.col("line"), name).alias(name) for name in VISIT_FIELDS])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not well-formed, with their field count."""
    counted = evaluate_once(lines, ["file_name", "line_no", "line"],
                            fields=F.size(line_fields(F.col("line"))).cast("int"))
    return counted.where(F.col("fields") != len(VISIT_FIELDS))


def visit_fields(lines: DataFrame, *names: str) -> DataFrame:
    """Only the named fields of well-formed lines (no file columns), so the
    scan reads just the line text."""
    kept = lines.where(well_formed_line(F.col("line")))
    return kept.select(*[field_of(F.col("line"), n).alias(n) for n in names])


def count_by_country(visits: DataFrame) -> DataFrame:
    return visits.groupBy("country_code").agg(F.count(F.lit(1)).alias("visits"))


def top_counts(counts: DataFrame, n: int = 10, key: str = "country_code",
               value: str = "visits") -> DataFrame:
    """The n largest counts, ties by key ascending (a global top-k, planned as
    TakeOrderedAndProject: each task keeps n rows, the driver merges them)."""
    return counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    return top_counts(count_by_country(visit_fields(lines, "country_code")), n)


def visit_counts_by_country(lines: DataFrame) -> DataFrame:
    return count_by_country(visit_fields(lines, "country_code"))


def top_countries_without_robots(lines: DataFrame, rules: list[AgentRule],
                                 n: int = 10) -> DataFrame:
    """Counts per (country, agent) first, so the agent rules run once per
    distinct pair; robot visits are left out inside the final sum (a filter
    on the derived type would be pushed down to every line)."""
    visits = visit_fields(lines, "user_agent", "country_code")
    pairs = visits.groupBy("country_code", "user_agent").agg(F.count(F.lit(1)).alias("visits"))
    human = type_column(F.col("user_agent"), rules) != "robot"
    counts = pairs.groupBy("country_code").agg(F.sum(F.when(human, F.col("visits")))
                                               .alias("visits"))
    return top_counts(counts.where(F.col("visits").isNotNull()), n)


def visit_month_counts(lines: DataFrame) -> DataFrame:
    visits = visit_fields(lines, "visit_date")
    return visits.groupBy(month_of_year(F.col("visit_date")).alias("month")) \
        .agg(F.count(F.lit(1)).alias("visits"))


def top_countries_per_month(lines: DataFrame, n: int = 3) -> DataFrame:
    """Top-n countries within each month of year. The ranking window is
    planned with a group limit, so each task ranks only its local top n per
    month before the shuffle."""
    visits = evaluate_once(visit_fields(lines, "visit_date", "country_code"), ["country_code"],
                           month=month_of_year(F.col("visit_date")))
    counts = visits.where(F.col("month").isNotNull()) \
        .groupBy("month", "country_code").agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("month").orderBy(F.col("visits").desc(), F.col("country_code").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select("month", F.col("rank").cast("int"), "country_code", "visits")


def approx_distinct_visitors_by_country(lines: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact visits and estimated distinct source IPs per country, in one scan.

    Sketches merge map-side, so the shuffle carries one sketch per country and
    task however many IPs there are. With 14 bits small sets are counted exactly
    and large ones within about one percent.
    """
    visits = visit_fields(lines, "source_ip", "country_code")
    return visits.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("visits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("source_ip", sketch_bits)).alias("visitors"))


def ad_revenue_by_source_prefix(lines: DataFrame, prefix: int = 8) -> DataFrame:
    """Ad revenue per source-IP prefix (the first ``prefix`` characters), the
    classic aggregation over visit logs: visits, visits whose revenue parses
    as a number, and the revenue sum (exponent forms such as 1.5E-4 parse)."""
    visits = visit_fields(lines, "source_ip", "ad_revenue")
    number = F.col("ad_revenue").try_cast("double")
    revenue = F.when(~F.isnan(number), number)
    return visits.groupBy(F.substring("source_ip", 1, prefix).alias("source_prefix")).agg(
        F.count(F.lit(1)).alias("visits"), F.count(revenue).alias("priced_visits"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("ad_revenue"))


def user_agent_labels(lines: DataFrame, rules: list[AgentRule]) -> DataFrame:
    """Counts per distinct agent first (partial aggregation collapses repeats
    before the shuffle), then classify each distinct agent once."""
    agents = visit_fields(lines, "user_agent").groupBy("user_agent") \
        .agg(F.count(F.lit(1)).alias("visits"))
    labels = label_columns(F.col("user_agent"), rules)
    return agents.select("user_agent", labels["agent_type"].alias("agent_type"),
                         labels["browser"].alias("browser"), labels["os"].alias("os"),
                         "visits")


def agent_type_counts(lines: DataFrame, rules: list[AgentRule]) -> DataFrame:
    """Well-formed visits per agent type, classifying each distinct agent once."""
    agents = visit_fields(lines, "user_agent").groupBy("user_agent") \
        .agg(F.count(F.lit(1)).alias("visits"))
    return agents.groupBy(type_column(F.col("user_agent"), rules).alias("agent_type")) \
        .agg(F.sum("visits").alias("visits"))


def file_line_counts(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("file_name").contains(FOLDER_MARKER)) \
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def first_log_files(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first n file names in key order with their line counts."""
    first = file_line_counts(lines).orderBy("file_name").limit(n)
    w = Window.orderBy("file_name")  # at most n rows after the limit
    return first.select("file_name", F.row_number().over(w).cast("int").alias("rank"), "lines")


def first_file_names(lines: DataFrame, n: int = 10) -> list[str]:
    """List the first n names (a listing, bounded by n, read on the driver)."""
    names = lines.select("file_name").where(~F.col("file_name").contains(FOLDER_MARKER)) \
        .distinct().orderBy("file_name").limit(n).collect()
    return [r.file_name for r in names]


def lines_of_files(lines: DataFrame, names: list[str]) -> DataFrame:
    """Only the lines of the named files; the IN filter reaches the scan."""
    return lines.where(F.col("file_name").isin(names))
