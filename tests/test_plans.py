"""Physical plans of the batch jobs stay on the JVM and never pair all rows."""

import contextlib
import inspect
import io

import pytest

from currant import jobs

BATCH_JOBS = sorted(name for name, f in inspect.getmembers(jobs, inspect.isfunction)
                    if f.__module__ == jobs.__name__ and name != "prerequisite_closure")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_rows_or_pairings(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert not [op for op in FORBIDDEN if op in plan]
