"""Evaluate costly expressions exactly once per row.

Catalyst pushes a filter below the projection that defines its columns and
substitutes their definitions, so a filter on a value derived from, say, a
parsed JSON document re-parses the document inside the filter and again in
the projection. Passing the values through a one-element ``inline``
generator makes them real columns of the generator's output: a filter on
them stays above it, and each costly expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` columns of ``df`` plus the named expressions, each computed
    once per input row; the row count is unchanged."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
