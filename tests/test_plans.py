import json

import pytest

from dunlin.plans import sql_checks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
# Jobs that rank rows already reduced to a bounded set (aggregated ages or features, a
# top-n cut) with a window that has no partition key.
RANKED_SMALL = {"class_share_ranking", "target_correlation_ranking", "head_tail"}


def _unpartitioned_windows(df) -> int:
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n["class"].endswith(".WindowExec") and not n.get("partitionSpec"))


@pytest.mark.parametrize("name", sorted(sql_checks.JOBS))
def test_batch_plans_stay_in_the_jvm_and_never_pair_rows(spark, sf_small, name):
    df = sql_checks.JOBS[name](spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(n in plan for n in PYTHON_NODES), name
    assert not any(n in plan for n in PAIR_NODES), name
    if name in RANKED_SMALL:
        assert _unpartitioned_windows(df) > 0
    else:
        assert _unpartitioned_windows(df) == 0, name
