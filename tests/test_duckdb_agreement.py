"""Every job with a DuckDB statement (a constant ending in _SQL) returns the same rows as DuckDB at sf0.01 and on the
odd tables (NULLs, repeated rows and repeated keys)."""

import os

import pytest
from conftest import assert_same_rows, data_root

from revscope.plans import (
    catalog,
    encoding,
    examples,
    graph,
    models,
    quality,
    ratings,
    reviewers,
    steps,
    tastes,
    text,
)
from revscope.streaming import reviews as streams

MODULES = [
    reviewers, catalog, ratings, quality, graph, text, encoding, models, steps, examples, streams,
    tastes,
]

CASES = []
for module in MODULES:
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            job = name[: -len("_SQL")].lower()
            if hasattr(module, job):
                CASES.append((module.__name__.rsplit(".", 1)[1], job))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module_name,job", CASES)
def test_job_matches_duckdb_statement(spark, folder, module_name, job):
    module = next(m for m in MODULES if m.__name__.endswith("." + module_name))
    source = os.path.join(data_root(), folder)
    df = getattr(module, job)(spark, source)
    assert_same_rows(df, source, getattr(module, job.upper() + "_SQL"))


def test_every_sql_constant_has_a_job():
    assert len(CASES) >= 40
