"""Plan checks over every job: native jobs run no Python, no job pairs every row with every row,
and no window sorts the whole table in one task."""

import os
import re

import pytest

from eventflow.plans import cells, feed, pairs, service, text, topic

#: jobs whose rule is a caller's own Python function or a sequential per-bucket scan
PYTHON_STEPS = {"custom_row_map", "custom_flat_map",
                "size_rolled_parts", "archive_bucket_sizes", "cell_value_history", "watched_code_silence"}
#: jobs that write and read back files, or run actions, when called
SIDE_EFFECTS = {"key_value_files", "code_files", "feed_daily_archive", "watched_code_alerts", "custom_sink_writer", "feed_row_count_metric"}
#: the only unpartitioned window allowed is over at most 100 rows (the ranked top words)
BOUNDED_GLOBAL_WINDOWS = {"top_words"}

JOBS = {}
for module in (feed, pairs, text, topic, cells, service):
    for name, fn in vars(module).items():
        if (callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")
                and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2 and fn.__code__.co_varnames[:2] == ("spark", "base")):
            JOBS[name] = fn


def window_specs(plan: str):
    return re.findall(r"windowspecdefinition\(([^)]*)", plan)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SIDE_EFFECTS))
def test_plan_shape(spark, data_dir, name):
    df = JOBS[name](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    python = re.search(r"MapInPandas|MapInArrow|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|PythonUDF", plan)
    assert bool(python) == (name in PYTHON_STEPS)
    for spec in window_specs(plan):
        first = spec.split(",")[0]
        unpartitioned = " ASC " in f" {first} " or " DESC " in f" {first} "
        if unpartitioned:
            # ordering right away: only the per-block carry table (bounded) or a bounded top-k
            assert first.startswith("_blk") or name in BOUNDED_GLOBAL_WINDOWS, (name, spec)
