"""Test every deterministic job against its DuckDB reference query on realistic, edge-case and empty input."""

from contextlib import nullcontext

import pyarrow as pa
import pytest

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.jobs import REFERENCE_SQL, planned_as_for_a_cluster, started_ahead
from tillroll.jobs import JOBS


@pytest.fixture(scope="module", params=["sample_shop", "awkward_shop", "empty_shop"])
def comparisons(request, spark):
    shop = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, shop), shop, REFERENCE_SQL[name])

    planner_context = (
        planned_as_for_a_cluster(spark)
        if request.param == "awkward_shop"
        else nullcontext()
    )
    with planner_context, started_ahead(request, compare) as futures:
        yield futures


@pytest.fixture(scope="module")
def counts_without_input(request, spark, empty_shop):
    with started_ahead(
        request, lambda name: len(JOBS[name](spark, empty_shop).collect())
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("values", [[1.0], [1.0, 2.0, 2.0], [1.0, 2.001], [1.0, None]])
def test_assert_same_rows_detects_mismatch(values):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"value": values}), pa.table({"value": [1.0, 2.0]}))
