"""Decoding of the JSON envelope that log shippers wrap around each line.

An envelope is a JSON object whose ``message``, ``host`` and ``path`` are all
present as JSON strings.  Other fields (``@timestamp``, ``beat``, ...) are
ignored.  ``from_json`` would quietly turn numbers and objects into strings,
so the value is parsed into a VARIANT and each field's JSON type is checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENVELOPE_FIELDS = ("message", "host", "path")

BAD_JSON = "bad_json"
BAD_ENVELOPE = "bad_envelope"


def parse_document(value: Column) -> Column:
    """The value parsed as JSON into a VARIANT; NULL when NULL, empty or not JSON.

    The parser stops after the first JSON value, so the text is wrapped in an
    array with an end mark: ``envelope_fields`` refuses whatever follows.  The
    mark is a hash of the text, which no text can hold.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def envelope_fields(doc: Column, value: Column) -> dict[str, Column]:
    """Envelope columns computed from the parsed document of ``value``.

    Returns ``message``, ``host``, ``path`` and ``error``: ``bad_json`` when
    the document is NULL or more text follows it, ``bad_envelope`` when it is JSON but a field is
    missing, null or not a string, else NULL.  Project the document once
    (``parse_document``) and pass the projected column here, so each row is
    parsed a single time.
    """
    out: dict[str, Column] = {}
    checks = []
    for name in ENVELOPE_FIELDS:
        field = F.try_variant_get(doc, f"$[0].{name}", "variant")
        checks.append(F.schema_of_variant(field) == F.lit("STRING"))
        out[name] = F.try_variant_get(doc, f"$[0].{name}", "string")
    alone = F.try_variant_get(doc, "$[1]", "bigint") == F.xxhash64(value)
    is_envelope = checks[0] & checks[1] & checks[2]
    out["error"] = (
        F.when(~F.coalesce(alone, F.lit(False)), F.lit(BAD_JSON))
        .when(F.coalesce(is_envelope, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit(BAD_ENVELOPE))
    )
    return out
