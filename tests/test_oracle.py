"""Every query with reference SQL equals it as a multiset, on two archives."""

import importlib

import pytest

from compare import diff, duck_connection
from logweave.plans.sql import oracle_queries

PLAN_MODULES = ["records", "audit", "service", "metrics", "delivery", "streams", "resume", "investigations"]


def query_function(name):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"logweave.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and fn.__module__ == mod.__name__:  # operators of the same name may be imported there
            return fn
    raise LookupError(name)


ORACLES = oracle_queries()


@pytest.mark.parametrize("archive", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_dir, archive, name):
    base = f"{data_dir}/{archive}"
    con = duck_connection(base)
    assert diff(query_function(name)(spark, base), con, ORACLES[name]) == ""
