"""Physical plans: no Python row UDFs, no cartesian products, filters and columns pushed into
the Parquet scan, partial aggregation before the shuffle."""

import pytest

from revscope.plans import catalog, graph, quality, ratings, reviewers

def _batch_jobs():
    """Every public ``(spark, source_dir)`` job of the batch modules.

    Text search (NumPy in Arrow batches) and model training are excluded: they use Python and
    ``pyspark.ml`` by design.
    """
    import inspect

    from revscope.plans import encoding, steps

    jobs = []
    for module in (reviewers, catalog, ratings, quality, graph, steps, encoding):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                jobs.append(fn)
    return jobs


JOBS = _batch_jobs()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: f"{j.__module__.rsplit('.', 1)[1]}.{j.__name__}")
def test_no_python_udfs_or_cartesian_products(spark, sf01, job):
    text = _plan(job(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(reviewers.epoch_year_drift(spark, sf01))
    assert "ReadSchema: struct<unixReviewTime:bigint,reviewTime:string>" in plan


def test_lookup_list_is_pushed_into_the_scan(spark, sf01):
    from revscope.sources.tables import read_products

    df = catalog.lookup_products(read_products(spark, sf01), ["0516005759", "B0G0SHIFOS"])
    plan = _plan(df)
    assert "PushedFilters: [In(asin" in plan or "PushedFilters: [IsNotNull(asin), In(asin" in plan


def test_reviewer_grouping_aggregates_before_the_shuffle(spark, sf01):
    plan = _plan(reviewers.top_reviewers(spark, sf01))
    assert "partial_count" in plan or "partial_avg" in plan
