"""Column helpers about evaluation, not meaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, keep, **exprs: Column) -> DataFrame:
    """Select ``keep`` plus ``exprs`` evaluated exactly once per row.

    The optimizer merges adjacent projections and would substitute an expression into every place a
    later step refers to it -- including each call of a lambda in ``transform``.  For costly arrays
    (token lists, MinHash signatures) that repeats the work per element.  Producing the values through
    a one-element generator makes them plain input columns of the next step.
    """
    struct = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(struct)))
