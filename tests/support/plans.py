"""Capture the physical plans of all queries run by a block of code, including those for intermediate tables."""

import re
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated with the executed physical plans when the block exits."""

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    baseline_id = get_latest_execution_id()
    yield plans
    new_executions = (
        status_store.execution(execution_id)
        for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1)
    )
    plans += (
        execution.get().physicalPlanDescription()
        for execution in new_executions
        if execution.isDefined()
    )


def uses_python(plan: str) -> bool:
    return bool(re.search(r"EvalPython|InArrow|InPandas", plan))


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes the session has written so far."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()
