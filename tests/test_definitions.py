"""Test that every analysis with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fleetlife.queries.catalog import discover_analyses
from fleetlife.queries.definitions import list_sql_analyses, load_analysis_sql
from tests.comparing import assert_same_rows, run_sql
from tests.settings import LIMIT_OVERRIDES, override_spark_conf


@pytest.fixture(scope="module", params=LIMIT_OVERRIDES)
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    names = sorted({test.callspec.params["name"] for test in selected_tests})

    def compare(name: str) -> None:
        assert_same_rows(
            discover_analyses()[name](spark, data_dir),
            run_sql(load_analysis_sql(name), data_dir),
        )

    with override_spark_conf(spark, LIMIT_OVERRIDES[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", list_sql_analyses())
def test_analysis_matches_reference_sql(comparisons, name):
    comparisons[name].result()
