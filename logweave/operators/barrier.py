"""Keep an expensive projection evaluated once per row.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the predicate.  For a parse of regular expressions and JSON
that means the parse runs again inside the filter.  Passing the rows through
a generator (``inline`` of a one-element array) stops that: a predicate on
generated columns cannot move below the generator, and the parse stays a
single projection.

Only what the filters and later columns share goes through the generator: a
generator makes all its columns, so whatever is derived above it can still be
left out when nothing reads it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, parsed: Iterable[str]) -> DataFrame:
    """``df`` with its columns ``parsed`` behind a generator that filters cannot cross."""
    parsed = list(parsed)
    return df.select(*[c for c in df.columns if c not in parsed], F.inline(F.array(F.struct(*parsed))))


def carried(columns, error):
    """Columns to carry past a parse: ``value`` only on rows with an ``error``.

    Accepted rows no longer need the raw record text, which is the largest
    column; rejected rows keep it unchanged for the reject table.
    """
    return [F.when(error.isNotNull(), F.col(c)).alias(c) if c == "value" else F.col(c)
            for c in columns]
