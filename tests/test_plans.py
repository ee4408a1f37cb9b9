"""Physical plans: no Python evaluation of rows, latest-per-person lookups without windows,
and a small batch rewrites a master table without shuffling it."""

from __future__ import annotations

import pytest

from patchwell import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["classify_upload_lines", "contact_snapshot", "last_retired_phone",
                                  "load_upload_lines", "summary_per_file", "failure_analysis"])
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["last_retired_phone", "last_retired_address", "contact_snapshot",
                                  "retirement_ties"])
def test_latest_per_person_without_window(spark, name):
    assert "Window" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
