"""Column logic for comma-separated visit-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine positional fields of a visit-log line, in file order.
VISIT_FIELDS = [
    "source_ip", "dest_url", "visit_date", "ad_revenue", "user_agent",
    "country_code", "language_code", "search_word", "duration",
]


def line_fields(line: Column) -> Column:
    """Split a raw line on every comma, with no quoting, dropping trailing
    empty fields. A blank line, or one of only commas, has no fields."""
    trimmed = F.regexp_replace(line, r",+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, ",", -1))


# A line is well-formed when, trailing commas aside, it holds exactly eight
# commas and a non-empty ninth field: the same test as splitting and counting,
# done by one regular-expression scan with no array built.
WELL_FORMED = r"^[^,]*(?:,[^,]*){7},[^,]+,*\z"


def well_formed_line(line: Column) -> Column:
    return line.rlike(WELL_FORMED)


def field_of(line: Column, name: str) -> Column:
    """One field of a well-formed line, by name."""
    return F.split_part(line, F.lit(","), F.lit(VISIT_FIELDS.index(name) + 1))


def strict_date(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text naming a real calendar day in years
    0001 to 9999, else null (spaces, time parts or one-digit parts fail)."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.length(text) == 10) \
        & (F.substring(text, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def month_of_year(text: Column) -> Column:
    """Month number 1-12 of a strict date text; the year is discarded."""
    return F.month(strict_date(text))
