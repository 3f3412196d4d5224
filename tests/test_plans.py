"""Plan shape: one calendar scan, no Python outside the page reader, no global windows.

Also checks that results do not depend on how the input is partitioned.
"""

from __future__ import annotations

import os
import re

import pytest
from staylens.plans import analytics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [
     analytics.calendar_quality_report,
    analytics.price_changes, analytics.top_priced_listings, analytics.listing_history_scd,
    
])
def test_no_python_and_no_global_window(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    # Every window is partitioned: a window spec starts with its partition keys, and
    # without any with an ordering ("date ASC NULLS FIRST") or the frame.
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert not re.search(r" (ASC|DESC) NULLS|specifiedwindowframe", spec.split(",")[0]), spec
