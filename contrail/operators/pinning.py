"""Compute expensive column expressions exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pin(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated once per row.

    A one-element ``inline`` (a Generate node) holds the values, so the
    optimizer cannot copy their expressions into later filters and
    projections; without it a filter on a derived flag re-evaluates a parse
    once per reference and the plan grows with every reuse.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
