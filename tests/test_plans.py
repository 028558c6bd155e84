"""Physical plans: no Python in built-in jobs, no single-task or all-pairs operators, pruned scans."""

from __future__ import annotations

import pytest

from keyledger.plans import bank, words
from tests.conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def unbounded_single_partition(plan: str) -> bool:
    """A single-partition exchange is fine only above a keyless partial aggregate (one row per task)."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate(keys=[]" not in below and "ObjectHashAggregate(keys=[]" not in below:
                return True
    return False


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    df = bank.record_ids(spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
