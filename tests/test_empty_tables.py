"""Every job must handle empty input tables."""

from __future__ import annotations

import pytest

from senseweave.plans import stages
from senseweave.plans.catalog import JOBS
from tests.building import write_tables

NON_STAGE_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != stages.__name__
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", NON_STAGE_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, side_by_side, name):
    def assert_empty_result(name):
        assert JOBS[name](spark, empty_dir).collect() == []

    side_by_side(assert_empty_result)
