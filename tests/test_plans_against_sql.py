"""Tests that every plan with a SQL equivalent matches its reference query."""

from pathlib import Path

import pytest

from rosterflow.plans import build_catalog, sql
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql

PLANS = build_catalog()
STATEMENTS = sql.load_statements()
# These plans use different code paths for large inputs, so those paths are tested on every run.
SIZE_DEPENDENT_PLANS = ("linked_accounts", "dense_areas", "profile_history")


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(PLANS[name](spark, str(data_dir)), STATEMENTS[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in SIZE_DEPENDENT_PLANS
            else pytest.param(name, marks=pytest.mark.exhaustive)
        )
        for name in STATEMENTS
    ],
)
def test_large_input_code_path_matches_sql_on_edge_case_tables(
    spark, as_if_large, odd_dir, name
):
    assert_matches_sql(PLANS[name](spark, str(odd_dir)), STATEMENTS[name], odd_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, str(empty_dir))
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], empty_dir)
    else:
        assert len(result_df.collect()) == {
            "approx_source_overlap": 3,
            "forecast_hourly_volume": 168,
        }.get(name, 0)
