"""Parsing of log4j-style lines shared by service logs and audit logs.

A line starts with a header::

    yyyy-MM-dd HH:mm:ss,S [start] - LEVEL [thread:class@line] - first line
    continuation lines (stack traces, "Caused by: ...")

The header is searched for anywhere in the message, so junk before it (a
byte-order mark, ``[stdout] ``, escape codes) is skipped.  Blanks are spaces
or tabs.  The dash after the year is optional; a ``T`` may replace the blanks
between date and time; every date and time field is range-checked on its
own, so 30 February passes that check and is caught by the calendar.
Milliseconds have one to three digits and are kept as logged.  The bracket
ends at its first ``@line]`` followed by blanks, a dash and blanks; the class
is the text after the last colon before it.

A long message is scanned once, and only up to the end of its header, unless
that header's date or time is impossible; ``parse_header`` projects each step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[ \t]+"

# One header; groups: year, month, day, hour, minute, second, millis, start
# time, level, bracket text, line number.  Ranges are checked on the found text.
HEADER_PATTERN = (
    r"([0-9]{4})-?([0-9]{2})-([0-9]{2})(?:[ \t]+|T)([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{1,3})"
    + BLANKS + r"\[([0-9]+)\]" + BLANKS + "-" + BLANKS + r"(\w+)" + BLANKS
    + r"\[([^:\r\n]*:[^\r\n]*?)@(\w*|\?)\]" + BLANKS + "-" + BLANKS
)

# The fields are rebuilt from the header in one regex pass, joined by a
# control character.  The bracket text is the only free text among them, so
# it goes last and the split is limited to 11 parts.
_SEP = "\u0001"
_REBUILD = _SEP.join(f"${g}" for g in (1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 10))

BAD_HEADER = "bad_header"
BAD_TIMESTAMP = "bad_timestamp"


def in_range(header: Column) -> Column:
    """Are month, day, hour, minute and second of a header possible numbers?"""
    day = F.translate(F.substring(header, 1, 10), "-", "")
    clock = F.substring_index(header, ",", 1)
    return (F.substring(day, 5, 2).between("01", "12") & F.substring(day, 7, 2).between("01", "31")
            & (F.substring(clock, -8, 2) <= "23") & (F.substring(clock, -5, 2) <= "59")
            & (F.substring(clock, -2, 2) <= "59"))


def valid_header(first: Column, message: Column) -> Column:
    """The first header with a possible date and time; '' when there is none.

    ``first`` is the projected first match; only when its numbers are out of
    range are all others looked at, also those that begin inside it.
    """
    others = F.filter(F.regexp_extract_all(message, F.lit(f"(?=({HEADER_PATTERN}))"), F.lit(1)), in_range)
    return F.when((first == F.lit("")) | in_range(first), first).otherwise(
        F.coalesce(F.get(others, F.lit(0)), F.lit("")))


def header_split(header: Column) -> Column:
    """The fields of a projected ``valid_header`` as an array of 11 strings."""
    return F.split(F.regexp_replace(header, f"^{HEADER_PATTERN}$", _REBUILD), _SEP, 11)


def header_wall(parts: Column, tz: str) -> Column:
    """Logged wall time read in ``tz`` (seconds precision); NULL for an impossible date."""
    year, month, day, hour, minute, second = (F.get(parts, i).try_cast("int") for i in range(6))
    return F.try_make_timestamp(year, month, day, hour, minute, second, F.lit(tz))


def header_parts(header: Column, parts: Column, wall: Column, message: Column) -> dict[str, Column]:
    """Typed header fields from projected ``valid_header``, ``header_split`` and ``header_wall``.

    ``date`` is the normalised ``yyyy-MM-dd HH:mm:ss,S`` text with the
    milliseconds as logged; ``event_time`` is the wall time plus the
    milliseconds as an integer (``,5`` is 5 ms); ``body`` is the message
    after the header.  ``error`` is ``bad_header`` without a header,
    ``bad_timestamp`` for an impossible date, else NULL.
    """
    year, month, day, hour, minute, second, millis, start, level, line, bracket = (
        F.get(parts, i) for i in range(11)
    )
    class_name = F.substring_index(bracket, ":", -1)
    thread_name = F.substring(bracket, F.lit(1), F.length(bracket) - F.length(class_name) - F.lit(1))
    has_header = header != F.lit("")
    return {
        "date": F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "),
                         hour, F.lit(":"), minute, F.lit(":"), second, F.lit(","), millis),
        "start_time": start.try_cast("bigint"),
        "level": level,
        "thread_name": thread_name,
        "class_name": class_name,
        "line_number": line,
        "event_time": F.timestamp_micros(F.unix_micros(wall) + millis.try_cast("bigint") * F.lit(1000)),
        "body": F.when(has_header, F.substring(message, F.instr(message, header) + F.length(header), F.lit(2147483647)))
        .otherwise(message),
        "error": F.when(~has_header, F.lit(BAD_HEADER)).when(wall.isNull(), F.lit(BAD_TIMESTAMP)),
    }


def parse_header(df, message_col: str, tz: str):
    """``df`` with the header stage projected: ``__header``, ``__parts``, ``__wall``.

    Each step is its own projection so the optimizer keeps one evaluation of
    every regex per row; ``header_parts`` then reads the three columns.
    """
    found = df.select("*", F.regexp_extract(F.col(message_col), HEADER_PATTERN, 0).alias("__first"))
    checked = found.select("*", valid_header(F.col("__first"), F.col(message_col)).alias("__header"))
    parts = checked.select("*", header_split(F.col("__header")).alias("__parts"))
    return parts.select("*", header_wall(F.col("__parts"), tz).alias("__wall"))


# What ``header_columns`` reads besides the message.
HEADER_STAGE = ("__header", "__parts", "__wall")


def header_columns(message_col: str) -> dict[str, Column]:
    """``header_parts`` over the columns made by ``parse_header``."""
    return header_parts(F.col("__header"), F.col("__parts"), F.col("__wall"), F.col(message_col))


def split_first_line(body: Column) -> dict[str, Column]:
    """``information``: text up to the first CR or LF; ``extra_information``: the rest, break included."""
    first = F.regexp_extract(body, r"^[^\r\n]*", 0)
    return {
        "information": first,
        "extra_information": F.substring(body, F.length(first) + F.lit(1), F.lit(2147483647)),
    }


# Audit body: the eight fields in order, separated by runs of blanks.  A value
# runs to the blank run before the next field name, so values keep inner
# spaces; proto ends at the next blank.  Groups 1..8 in field order.  A blank run
# is tried once, from its start, so that long ones take no more than their length.
AUDIT_FIELDS = ("allowed", "ugi", "ip", "cmd", "src", "dst", "perm", "proto")
_TO_NEXT = r"(.*?)(?<![ \t])[ \t]++"
_AUDIT_CORE = "".join(f"{name}={'/' if name == 'ip' else ''}{_TO_NEXT}" for name in AUDIT_FIELDS[:-1]) + r"proto=([^ \t]*)"
AUDIT_BODY_PATTERN = "(?s)" + _AUDIT_CORE
# The whole first line rewritten to its eight values joined by NUL, in one pass.
_AUDIT_WHOLE = "(?s)^.*?" + _AUDIT_CORE + ".*$"
_NUL = "\u0000"
_AUDIT_REBUILD = _NUL.join(f"${g}" for g in range(1, 9))
BAD_AUDIT_BODY = "bad_audit_body"


def audit_body_joined(information: Column) -> Column:
    """The eight audit values of the first line joined by NUL; the line itself when absent."""
    return F.regexp_replace(information, _AUDIT_WHOLE, _AUDIT_REBUILD)


def audit_body_values(information: Column, joined: Column) -> Column:
    """The eight audit values of the first line after the header, as an array; all '' when absent.

    ``joined`` is the projected ``audit_body_joined`` of ``information``.
    Values are read from it in one pass; a line whose values themselves
    contain NUL falls back to one extraction per field.
    """
    fields = range(1, len(AUDIT_FIELDS) + 1)
    return (F.when(joined == information, F.array(*[F.lit("") for _ in fields]))
            .when(F.size(F.split(joined, _NUL)) == F.lit(len(AUDIT_FIELDS)), F.split(joined, _NUL))
            .otherwise(F.array(*[F.regexp_extract(information, AUDIT_BODY_PATTERN, i) for i in fields])))


def audit_body_fields(values: Column) -> dict[str, Column]:
    """The audit fields from projected ``audit_body_values``.

    ``allowed`` is a boolean from ``true``/``false`` in any case; ``error`` is
    ``bad_audit_body`` when the fields are absent or ``allowed`` is another
    word.  ``ip`` loses its required leading slash; the text ``null`` stays.
    """
    out = {name: F.get(values, F.lit(i)) for i, name in enumerate(AUDIT_FIELDS)}
    allowed_text = F.lower(out["allowed"])
    out["allowed"] = (F.when(allowed_text == F.lit("true"), F.lit(True))
                      .when(allowed_text == F.lit("false"), F.lit(False)))
    # Without a match every value is '', so a NULL allowed covers both faults.
    out["error"] = F.when(out["allowed"].isNull(), F.lit(BAD_AUDIT_BODY))
    return out
