"""Every job that has a ``<NAME>_SQL`` constant beside it must equal that SQL in DuckDB.

Run over the smallest table set and over the odd set (nulls, repeated rows and keys).
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tillroll.jobs
from compare import assert_same


def _cases():
    out = []
    for mod in pkgutil.iter_modules(tillroll.jobs.__path__):
        if mod.name.startswith("_"):
            continue
        m = importlib.import_module(f"tillroll.jobs.{mod.name}")
        for name in dir(m):
            fn = getattr(m, name)
            sql = getattr(m, f"{name.upper()}_SQL", None)
            if callable(fn) and isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=f"{mod.name}.{name}"))
    return out


CASES = _cases()


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql_tiny(spark, tiny_dir, job, sql):
    assert_same(job(spark, tiny_dir), tiny_dir, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_matches_reference_sql_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
