"""Column logic for job-vacancy JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Only the fields the salary jobs read; every other field of a document is
# ignored by the JSON reader.
VACANCY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StructType([T.StructField("city", T.StringType())])),
    T.StructField("salary", T.StructType([
        T.StructField("from", T.LongType()),
        T.StructField("to", T.LongType()),
        T.StructField("currency", T.StringType()),
    ])),
])

PARSE_SCHEMA = T.StructType(VACANCY_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])

# Role keywords, tested in this order on the lower-cased title; the first
# role with a matching substring wins, anything else is "other".
ROLE_KEYWORDS = [
    ("developer", ["developer", "программист", "разработчик"]),
    ("designer", ["designer", "дизайнер"]),
    ("admin", ["system administrator", "системный администратор"]),
]
OTHER_ROLE = "other"

# Conversion to US dollars: USD as is, RUR divided by 64 (truncating); any
# other currency text, compared case-sensitively, is worth nothing.
RUR_PER_USD = 64


def _whole_number(text: Column) -> Column:
    """A JSON number's whole part; ``1000.0`` counts as 1000."""
    return text.try_cast("decimal(38,6)").try_cast("long")


def parse_document(line: Column) -> Column:
    """Parse one JSON line into the vacancy struct; null unless the line is
    exactly one complete JSON object.

    The reader stops after a first value, so the line is read as the content of
    an array, which must then have one element. Nested parts are kept as text
    first, so an unexpected type there leaves its fields null and no more.
    """
    whole = F.from_json(F.concat(F.lit("["), line, F.lit("]")),
                        "array<struct<id:string,name:string,address:string,salary:string>>",
                        {"allowSingleQuotes": "false"})
    only = F.transform(F.array(whole), lambda found: F.when(F.size(found) == 1, found[0]))

    def typed(doc: Column) -> Column:
        salary = F.from_json(doc["salary"], "`from` string, `to` string, currency string")
        bounds = F.transform(F.array(salary), lambda s: F.when(s.isNotNull(), F.struct(
            _whole_number(s["from"]).alias("from"), _whole_number(s["to"]).alias("to"),
            s["currency"].alias("currency"))))[0]
        return F.when(doc.isNotNull(), F.struct(
            doc["id"].alias("id"), doc["name"].alias("name"),
            F.from_json(doc["address"], "city string").alias("address"), bounds.alias("salary")))

    return F.transform(only, typed)[0]


def is_parsed(doc: Column) -> Column:
    return doc.isNotNull()


def role(name: Column) -> Column:
    lowered = F.lower(name)
    chain = None
    for label, words in ROLE_KEYWORDS:
        hit = None
        for word in words:
            cond = lowered.contains(word)
            hit = cond if hit is None else (hit | cond)
        chain = F.when(hit, F.lit(label)) if chain is None else chain.when(hit, F.lit(label))
    return chain.otherwise(F.lit(OTHER_ROLE))


def monthly_salary(low: Column, high: Column) -> Column:
    """Midpoint when both bounds are positive, else the larger bound, never
    below zero. Integer division truncates; the sum is widened so that huge
    bounds cannot overflow."""
    both = (low > 0) & (high > 0)
    mid = ((low.cast("decimal(20,0)") + high.cast("decimal(20,0)")) / 2).cast("long")
    return F.greatest(F.when(both, mid).otherwise(F.greatest(low, high)), F.lit(0).cast("long"))


def to_usd(amount: Column, currency: Column) -> Column:
    return F.when(currency == "USD", amount) \
        .when(currency == "RUR", int_div(amount, RUR_PER_USD)) \
        .otherwise(F.lit(0).cast("long"))


def int_div(numerator: Column, denominator) -> Column:
    """Integer division truncating toward zero, exact for any whole number."""
    den = denominator if isinstance(denominator, Column) else F.lit(denominator)
    return F.call_function("div", numerator, den.cast("long"))
