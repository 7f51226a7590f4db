"""Column logic for device-reading messages: decoding, validation reasons
and two-decimal JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only keys a reading message may carry.
READING_KEYS = ["timestamp", "device", "value"]

# Why a record cannot be decoded, in the order the checks apply.
REASONS = ["no_payload", "bad_json", "unknown_field", "no_value", "bad_value"]
OK = "ok"

# Decimal number text (optional sign, digits with an optional fraction, or a
# bare fraction, optional exponent).
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def payload_map(value: Column) -> Column:
    """Parse the message bytes once into a key -> raw text map; null when the
    text is not exactly one complete JSON object (bare NaN and Infinity, single
    quotes or anything after the object count as broken). The text is read as the
    content of an array, since the reader stops after a first value."""
    found = F.from_json(
        F.concat(F.lit("["), value.cast("string"), F.lit("]")), "array<map<string,string>>",
        {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    return F.transform(F.array(found), lambda objects: F.when(F.size(objects) == 1, objects[0]))[0]


def decoded_columns(value: Column, m: Column | None = None) -> dict[str, Column]:
    """Reason (null when valid), reading value, payload timestamp and device.
    ``m`` is the already parsed ``payload_map(value)``, if at hand."""
    m = payload_map(value) if m is None else m
    raw_value = F.try_element_at(m, F.lit("value"))
    number = raw_value.try_cast("double")
    unknown = F.size(F.array_except(F.map_keys(m), F.array(*map(F.lit, READING_KEYS)))) > 0
    bad_value = ~raw_value.rlike(NUMBER_TEXT) | number.isNull() | F.isnan(number) \
        | (F.abs(number) == float("inf"))
    reason = F.when(value.isNull(), F.lit("no_payload")) \
        .when(m.isNull(), F.lit("bad_json")) \
        .when(unknown, F.lit("unknown_field")) \
        .when(raw_value.isNull(), F.lit("no_value")) \
        .when(bad_value, F.lit("bad_value"))
    return {
        "reason": reason,
        "reading": number,
        "payload_ts": F.try_element_at(m, F.lit("timestamp")).try_cast("long"),
        "device": F.try_element_at(m, F.lit("device")),
    }


def two_decimals(value: Column) -> Column:
    """Text with two decimals, rounded half-up (away from zero) from the
    shortest text; no exponent and no negative zero."""
    return F.regexp_replace(F.format_string("%.2f", value), r"^-0\.00$", "0.00")


def stats_payload(min_value: Column, max_value: Column, mean_text: Column) -> Column:
    return F.concat(F.lit('{"min":'), two_decimals(min_value), F.lit(',"max":'),
                    two_decimals(max_value), F.lit(',"avg":'), mean_text, F.lit("}"))


def reading_message(ts: Column, device: Column, value: Column) -> Column:
    named = F.to_json(F.struct(ts.alias("timestamp"), device.alias("device")),
                      {"ignoreNullFields": "false"})
    return F.concat(F.regexp_replace(named, r"\}\z", ',"value":'), two_decimals(value), F.lit("}"))
