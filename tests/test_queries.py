"""Compare every exact query with its SQL or brute-force reference on three datasets.

The edge-case dataset (``awkward_tables``) runs with broadcasts disabled to exercise the salted
code paths used for large tables.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from readdress import schema
from readdress.queries import all_queries
from tests import brute_force, brute_force_history
from tests.support import assert_results_equal, to_row_multiset, records, run_duckdb_sql

QUERIES = all_queries()

SESSION_FIXTURE_BY_DATASET = {
    "generated_tables": "spark",
    "awkward_tables": "shuffling",
    "empty_tables": "spark",
}

BRUTE_FORCE = {
    "read_address_feed": lambda read: brute_force.file_rows(
        read(schema.FEED_FILES), schema.FEED_HEADERS, ";"
    ),
    "validate_feed_files": lambda read: brute_force.file_report(
        read(schema.FEED_FILES), schema.FEED_HEADERS, ";"
    ),
    "read_customer_export": lambda read: [
        (id_, *row)
        for id_, row in brute_force.exported_customers(
            read(schema.EXPORT_FILES)
        ).items()
    ],
    "migrate_from_files": lambda read: brute_force.addresses_from_files(
        read(schema.FEED_FILES),
        read(schema.EXPORT_FILES),
        max((row["entity_id"] for row in read(schema.ADDRESSES)), default=0),
    ),
    "near_duplicate_addresses": lambda read: brute_force.near_duplicates(
        read(schema.ADDRESSES)
    ),
    "scope_closure": lambda read: brute_force.scope_closure(
        read(schema.CUSTOMERS), read(schema.ADDRESSES), read(schema.SCOPE)
    ),
    "linked_customer_groups": lambda read: brute_force.linked_groups(
        read(schema.CUSTOMERS), read(schema.ADDRESSES)
    ),
}

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
INEXACT_QUERIES = sorted(set(QUERIES) - set(WITH_SQL) - set(BRUTE_FORCE))


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected queries, run concurrently as small ones are latency-bound."""
    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )

    def run_query(name, session, data_dir):
        return QUERIES[name].run(session, data_dir).toArrow()

    get_fixture = request.getfixturevalue
    inputs = {
        dataset: (
            get_fixture(SESSION_FIXTURE_BY_DATASET[dataset]),
            get_fixture(dataset),
        )
        for _, dataset in cases
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(run_query, name, *inputs[dataset])
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_matches_sql_reference(request, results, name, tables):
    expected = run_duckdb_sql(QUERIES[name].sql, request.getfixturevalue(tables))
    assert_results_equal(results[name, tables].result(), expected)


@pytest.mark.parametrize("name", BRUTE_FORCE)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_matches_brute_force_reference(request, results, name, tables):
    expected = BRUTE_FORCE[name](
        lambda table: records(request.getfixturevalue(tables), table)
    )
    assert to_row_multiset(results[name, tables].result()) == Counter(expected)
    assert bool(expected) == (tables != "empty_tables")


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(brute_force_history, name)]
)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_history_query_matches_python_reference(request, results, name, tables):
    read = partial(records, request.getfixturevalue(tables))
    assert to_row_multiset(results[name, tables].result()) == Counter(
        getattr(brute_force_history, name)(read)
    )


@pytest.mark.parametrize("name", INEXACT_QUERIES)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_approximate_and_ml_queries_handle_empty_input(results, name, tables):
    expected = (
        [("export", 0, 0, 0), ("scope", 0, 0, 0)]
        if name == "approx_scope_overlap"
        else []
    )
    assert to_row_multiset(results[name, tables].result()) == Counter(expected)
