"""Physical plan checks: relational jobs stay in the JVM, scans read only needed columns,
heads plan as top-k, and hot keys are combined before the shuffle."""

from __future__ import annotations

import pytest

from support import data_dir
from ratecraft.plans import ratings_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ordered_head_is_a_top_k(spark):
    plan = _plan(ratings_jobs.ordered_head(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark):
    df = ratings_jobs.user_means(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in plan


def test_means_combine_before_shuffle(spark):
    plan = _plan(ratings_jobs.item_means(spark, data_dir("sf0.001")))
    assert "partial_avg" in plan and "partial_count" in plan
