"""Each query that has reference SQL beside its code returns what the SQL returns (DuckDB)."""

from __future__ import annotations

import glob
import importlib
import os

import pytest

import effectlab.plans as plans
from tests.conftest import duck_tables, same_rows

PLAN_MODULES = ["effectlab.plans.experiment", "effectlab.plans.etl", "effectlab.plans.targeting",
                "effectlab.plans.events", "effectlab.plans.monitoring"]
SQL_FILES = sorted(glob.glob(os.path.join(os.path.dirname(plans.__file__), "*.sql")))


def query_function(name: str):
    for mod in PLAN_MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("sql_path", SQL_FILES, ids=lambda p: os.path.basename(p)[:-4])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, sql_path, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    name = os.path.basename(sql_path)[:-4]
    with open(sql_path) as fh:
        expected = duck_tables(base).execute(fh.read()).fetchall()
    got = [tuple(r) for r in query_function(name)(spark, base).collect()]
    assert len(got) == len(expected)
    assert same_rows(expected, got)
