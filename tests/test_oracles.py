"""Every query that has reference SQL agrees with DuckDB on the shared and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys in every column that allows them.
"""

from __future__ import annotations

import importlib

import pytest

from oracle import assert_same, duck

MODULES = ["clicks", "actions", "sequences", "comments", "posts", "kv", "rosters", "trends",
           "visits", "erasure"]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"clicktrail.plans.{m}")
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(mod, attr[:-4].lower(), attr, id=f"{m}.{attr[:-4].lower()}")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, tables_root):
    path = f"{tables_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("mod,name,sql_attr", list(_pairs()))
def test_matches_reference_sql(spark, tables, mod, name, sql_attr):
    path, con = tables
    assert_same(getattr(mod, name)(spark, path), con, getattr(mod, sql_attr))
