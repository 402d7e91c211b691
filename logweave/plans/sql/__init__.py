"""DuckDB SQL that states what each query returns, as an independent check.

Each ``<query>.sql`` file holds the query over the record tables registered as
views under their own names.  A first line ``-- uses: a, b`` names shared
fragments in ``base/`` (common table expressions); ``oracle_queries`` joins
them into one self-contained statement per query.
"""

from __future__ import annotations

from importlib import resources

_BASE_ORDER = ("envelopes", "audit_events", "service_logs", "metric_records", "datanode_flush",
               "rejects")


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def compose(text: str) -> str:
    """One statement: the fragments named in the ``-- uses:`` line, then the query."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- uses:"):
        return text
    wanted = {w.strip() for w in first[len("-- uses:"):].split(",") if w.strip()}
    fragments = [_read(f"base/{name}.sql").strip() for name in _BASE_ORDER if name in wanted]
    body = rest.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(fragments) + ",\n" + body[5:]
    return "WITH " + ",\n".join(fragments) + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Query name to composed DuckDB SQL, for every ``.sql`` file beside this module."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = compose(entry.read_text(encoding="utf-8"))
    return dict(sorted(out.items()))
