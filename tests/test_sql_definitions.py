"""Check each query that has a SQL definition against that definition, on typical and edge-case datasets."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from claimrisk.queries.catalog import all_queries
from tests.support import assert_matches_sql, large_data_paths

QUERIES = all_queries()
SQL_DEFINITIONS = {
    name: definition
    for name, query in QUERIES.items()
    if (
        definition := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# Maps each dataset to the fixture that provides it.
DATASET_FIXTURES = {
    "sample": "medium_data",
    "awkward": "awkward_data",
    "awkward_as_if_large": "awkward_data",
    "single_claim": "single_claim_data",
    "empty": "empty_data",
}


@pytest.fixture(scope="module", params=DATASET_FIXTURES)
def comparisons(request, spark) -> dict[str, Future]:
    """Return a comparison future per selected query. They run concurrently because query planning dominates."""
    data_dir = request.getfixturevalue(DATASET_FIXTURES[request.param])
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_DEFINITIONS[name], data_dir
        )

    code_path_context = (
        large_data_paths(spark)
        if request.param.endswith("as_if_large")
        else nullcontext()
    )
    with code_path_context, ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare_with_sql, name) for name in sorted(query_names)
        }


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
