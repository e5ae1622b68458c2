"""Closures and connected components match brute force on chains, cycles, hubs and random graphs."""

import random
from itertools import pairwise

import pytest

from readdress.operators import graph
from readdress.sources.scratch import materialize
from tests import brute_force
from tests.support import frame, ids, rows

EDGES_SCHEMA = "source bigint, target bigint"


@pytest.fixture
def stored_passes(monkeypatch):
    materialized = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    return materialized


@pytest.fixture
def open_nodes(monkeypatch):
    """Record the input node count for each iteration of ``find_nearest_seed``."""
    counts, follow_links = [], graph._follow_links
    monkeypatch.setattr(
        graph, "_follow_links", lambda df: counts.append(df.count()) or follow_links(df)
    )
    return counts


def session_with_batch_size(spark, rows_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    return session


@pytest.mark.parametrize(("chunk_nodes", "passes"), [(1000, 2), (100, 9)])
def test_nearest_seed_advances_half_a_chunk_per_iteration_on_ladder_graph(
    spark, open_nodes, chunk_nodes, passes
):
    session = session_with_batch_size(spark, 10)
    ladder = [(node, max(0, node - step)) for node in range(1, 400) for step in (1, 2)]
    leaves = [(node, 0) for node in range(1000, 2000)]
    edges = frame(session, EDGES_SCHEMA, ladder + leaves)
    result_df = graph.find_nearest_seed(edges, ids(session, 0), chunk_nodes)
    assert rows(result_df) == sorted(brute_force.nearest_seeds(ladder + leaves, [0]))
    assert len(open_nodes) <= passes
    assert open_nodes[0] > 1000 and max(open_nodes[1:]) < 400


def test_nearest_seed_converges_quickly_on_long_chain_and_unreachable_cycle(
    spark, open_nodes
):
    spark = session_with_batch_size(spark, 1)
    chain = [(node + 1, node) for node in range(500)]
    cycle = list(pairwise([*range(1000, 1007), 1000]))
    result_df = graph.find_nearest_seed(
        frame(spark, EDGES_SCHEMA, chain + cycle), ids(spark, 0), chunk_nodes=1
    )
    assert rows(result_df) == [(node, node, 0) for node in range(501)]
    assert len(open_nodes) <= 10


@pytest.mark.parametrize("chunk_nodes", [20, 2000])
def test_selects_nearest_seed_and_breaks_ties_by_lowest_id(spark, chunk_nodes):
    spark = session_with_batch_size(spark, chunk_nodes)
    rng = random.Random(2)
    edges = [
        (node, rng.choice([rng.randrange(1500), node - 1, node - 1]))
        for node in range(1500)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 2]))
    ]
    seeds = rng.sample(range(1500), 120)
    result_df = graph.find_nearest_seed(
        frame(spark, EDGES_SCHEMA, edges), ids(spark, *seeds), chunk_nodes
    )
    assert rows(result_df) == sorted(brute_force.nearest_seeds(edges, seeds))


def test_connected_components_merge_across_small_chunks(spark, stored_passes):
    rng = random.Random(4)
    chain = list(pairwise(range(-200, 0)))
    hub = [(1000, node) for node in range(1001, 1300)]
    sparse = [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    edges = chain + hub + sparse
    session = session_with_batch_size(spark, 25)

    result_df = graph.connected_components(
        frame(session, EDGES_SCHEMA, edges), chunk_edges=50
    )
    expected = brute_force.components(edges)
    assert rows(result_df) == sorted(
        (node, min(component), len(component)) for node, component in expected.items()
    )
    assert 3 < len(stored_passes) <= 24
