"""Parsing of metrics-sink lines: ``<epoch ms> <record name>: k=v, k=v, ...``.

The message is cut at its first colon into a head and the pair text.  Pairs
are read after removing every space, so ``GcCountPS Scavenge=2`` becomes
``GcCountPSScavenge=2``; a pair's value is everything after its first ``=``,
further ``=`` and ``:`` included.  Numbers are recognised by pattern before
casting, so a corrupt value is never mistaken for a plausible one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_METRIC_HEADER = "bad_metric_header"
BAD_METRIC_VALUE = "bad_metric_value"

# Head: optional blanks, epoch digits, blanks, a record name without blanks.
HEAD_PATTERN = r"^[ \t]*([0-9]+)[ \t]+([^ \t]+)[ \t]*$"
# A decimal or scientific number, or NaN / Infinity, with an optional sign.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# A whole number with an optional sign.
LONG_PATTERN = r"^[+-]?[0-9]+\z"


def metric_head_fields(message: Column) -> dict[str, Column]:
    """``timestamp``, ``record_name``, ``data`` and ``error`` of a metric line."""
    colon = F.instr(message, ":")
    head = F.substring_index(message, ":", 1)
    timestamp = F.regexp_extract(head, HEAD_PATTERN, 1).try_cast("bigint")
    name = F.regexp_extract(head, HEAD_PATTERN, 2)
    ok = (colon > F.lit(0)) & timestamp.isNotNull() & (name != F.lit(""))
    return {
        "timestamp": timestamp,
        "record_name": name,
        "data": F.substring(message, colon + F.lit(1), F.lit(2147483647)),
        "error": F.when(~F.coalesce(ok, F.lit(False)), F.lit(BAD_METRIC_HEADER)),
    }


def pair_array(data: Column) -> Column:
    """The pair elements: spaces removed, split at every comma (empty ones kept)."""
    return F.split(F.replace(data, F.lit(" "), F.lit("")), ",")


def pair_name(element: Column) -> Column:
    """Text before the first ``=`` (the whole element when there is none)."""
    return F.substring_index(element, "=", 1)


def pair_text(element: Column) -> Column:
    """Text after the first ``=``; NULL when the element has none."""
    eq = F.instr(element, "=")
    return F.when(eq > F.lit(0), F.substring(element, eq + F.lit(1), F.lit(2147483647)))


def last_pair_text(pairs: Column, name: str) -> dict[str, Column]:
    """``present`` and ``text`` of the last pair called ``name`` in ``pairs``."""
    prefix = name + "="
    matching = F.filter(pairs, lambda p: (p == F.lit(name)) | p.startswith(F.lit(prefix)))
    last = F.try_element_at(matching, F.lit(-1))
    return {"present": last.isNotNull(), "text": pair_text(last)}


def double_text(text: Column) -> Column:
    """``text`` read as a double when it looks like a number, else NULL."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def long_text(text: Column) -> Column:
    """``text`` read as a 64-bit integer when it is a whole number in range, else NULL."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("bigint"))
