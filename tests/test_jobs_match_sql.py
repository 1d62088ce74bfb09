"""Check that every job with reference SQL matches the DuckDB result and has a scalable physical plan."""

import importlib
import importlib.util
import re

import pytest

from haulcast.__main__ import discover_jobs
from tests.support import assert_matches_sql, get_physical_plan


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


def test_most_jobs_have_reference_sql():
    assert len(JOBS) >= 100


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, rough_data, stored_plans, name):
    result = JOBS[name](spark, rough_data)
    plan = "".join([*stored_plans, get_physical_plan(result)])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert_matches_sql(result, get_reference_sql(JOBS[name]), rough_data)


@pytest.mark.parametrize("other", ["2, 0.5", "1, 0.50001", "1, NULL", "1, 'NaN'"])
def test_assert_matches_sql_detects_mismatch(table, rough_data, other):
    sql = (
        f"SELECT id::INTEGER AS id, x::DOUBLE AS x FROM (VALUES ({other})) AS t(id, x)"
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(table([(1, 0.5)], "id int, x double"), sql, rough_data)
