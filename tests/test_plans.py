"""Physical plans of the read-only jobs: built-in expressions only, no accidental products, filters pushed down."""

from __future__ import annotations

import inspect
import os

import pytest

from clinicspark.plans import reports

JOBS = [name for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_row_udfs_or_cartesian_products(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_search_filters_reach_the_scan(spark, data_dir):
    plan = _plan(reports.search_doctors(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters" in plan and "EqualTo(department" in plan and "EqualTo(status" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(reports.first_doctor_per_account(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("name" not in line.split("ReadSchema")[1] for line in scans)


def test_admins_share_one_ranking(spark, data_dir):
    """Visits are ranked before they are paired with the admins, so the pairs are never sorted or shuffled."""
    plan = reports.list_registrations(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    above, seen = [], 0
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth] + [(depth, line.strip(" :+-"))]
        if above[-1][1].startswith("Join Inner, (_part"):
            seen += 1
            assert not [node for _, node in above if node.startswith("Window")]
    assert seen == 1


def test_requests_meet_all_their_targets_in_one_join(spark, data_dir):
    plan = reports.authorize_requests(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    above, joins = [], 0
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth] + [(depth, line.strip(" :+-"))]
        if "Relation" in line and "request_time" in line:  # the request log
            joins = sum(node.startswith("Join") for _, node in above)
    assert joins == 2  # targets and accounts
