"""Column logic for the ``<row .../>`` elements of XML post dumps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME = r"[^\s=<>/\"']+"
_VALUE = r"(?:\"[^\"]*\"|'[^']*')"

# One complete post element; what looks like an attribute inside a value is none.
ROW_START = "<row"
ROW_ELEMENT = rf"{ROW_START}(?:\s+{_NAME}\s*=\s*{_VALUE})*+\s*/>"

# An ampersand that begins no character reference is plain text.
BARE_AMPERSAND = r"&(?!(?:lt|gt|quot|apos|amp|#[0-9]+|#x[0-9a-fA-F]+);)"


def is_row_element(line: Column) -> Column:
    return line.rlike(r"^\s*" + ROW_ELEMENT)


def row_elements(document: Column) -> Column:
    """All complete post elements of a document, wherever its lines break."""
    return F.regexp_extract_all(document, F.lit(ROW_ELEMENT), F.lit(0))


def attribute(element: Column, name: str) -> Column:
    """Value of an attribute as XML reads it, or null when it is absent."""
    quoted = F.regexp_extract(
        element, rf"^\s*<row(?:\s+(?!{name}\s*=){_NAME}\s*=\s*{_VALUE})*+\s+{name}\s*=\s*({_VALUE})", 1)
    return F.transform(F.array(quoted), _attribute_text)[0]


def _attribute_text(quoted: Column) -> Column:
    """The text of a quoted value. Only values with references or line breaks
    need the XML parser."""
    safe = F.replace(F.regexp_replace(quoted, BARE_AMPERSAND, "&amp;"), F.lit("<"), F.lit("&lt;"))
    parsed = F.from_xml(F.concat(F.lit("<row value="), safe, F.lit("/>")), "_value string",
                        {"ignoreSurroundingSpaces": "false"})
    return F.when(quoted == "", F.lit(None)) \
        .when(quoted.rlike(r"[&\n\r\t]"), parsed["_value"]) \
        .otherwise(F.substring(quoted, F.lit(2), F.length(quoted) - 2))


def post_id(element: Column, place: Column) -> Column:
    """The integer ``Id`` attribute; a missing or non-numeric id fails the job,
    naming the element's place."""
    value = attribute(element, "Id").try_cast("int")
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("post element without a numeric Id at "),
                               place.cast("string"))).cast("int"))


def tag_list(element: Column) -> Column:
    """Tags attribute of a post element, split (``split_tags``)."""
    return split_tags(attribute(element, "Tags"))


def split_tags(text: Column) -> Column:
    """'<a><b>' -> [a, b]: split on '>' without trailing empty pieces, one
    leading '<' removed from each piece. Null or empty text gives []."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r">+\z", "")
    pieces = F.split(trimmed, ">", -1)
    return F.when(trimmed == "", F.array().cast("array<string>")) \
        .otherwise(F.transform(pieces, lambda p: F.regexp_replace(p, "^<", "")))


def creation_year(element: Column) -> Column:
    """Year of the ``CreationDate`` attribute (``yyyy-...``), or null."""
    created = attribute(element, "CreationDate")
    return F.when(created.rlike(r"^[0-9]{4}-"), F.substring(created, 1, 4).cast("int"))
