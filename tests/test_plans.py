"""Test that each plan with reference SQL returns the same rows as that SQL on realistic, edge-case and empty tables."""

from importlib import resources

import pytest

from fleetgauge.cli import discover_plans
from tests.support import assert_matches_sql

PLANS = discover_plans()
PLANS_WITH_SQL = {
    path.name.removesuffix(".sql")
    for path in (resources.files("fleetgauge.plans") / "sql").iterdir()
}


def test_every_sql_file_belongs_to_a_plan():
    assert PLANS_WITH_SQL - PLANS.keys() == {"shared_terms"}


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in PLANS if name in PLANS_WITH_SQL])
def test_plan_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(PLANS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
