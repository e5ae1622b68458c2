"""Graph algorithms for customers linked by shared addresses or phone numbers.

Both algorithms iterate a few joins until convergence, with no depth limit. Long chains shrink by a
constant factor per iteration. Each iteration is materialized, so losing an executor recomputes at
most one.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.functions import ascii_digits
from readdress.operators.dedupe import distinct_keys
from readdress.operators.skew import lookup_join
from readdress.schema import DEFAULT_ADDRESS_COLUMNS, MIN_PHONE_DIGITS
from readdress.sources.scratch import release_materialized, materialize

# Every shortest path length fits in the int ``hops`` column; a longer link can only be a cycle.
_MAX_HOPS = 2**31 - 1


def scope_closure(
    customers: DataFrame, addresses: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return ``scope`` plus all customers who transitively depend on it via default addresses.

    ``hops`` is the shortest distance to a scope id, and ``root_id`` is the lowest scope id at that
    distance.
    """
    address_refs = customers.select(
        "entity_id", F.explode(F.array(*DEFAULT_ADDRESS_COLUMNS)).alias("address_id")
    )
    owners = addresses.select(F.col("entity_id").alias("address_id"), "parent_id")
    dependencies = (
        lookup_join(address_refs.dropna(), owners, "address_id")
        .filter(F.col("entity_id") != F.col("parent_id"))
        .select("entity_id", "parent_id")
    )
    closure = find_nearest_seed(dependencies, distinct_keys(scope, "entity_id"))
    return closure.toDF("entity_id", "hops", "root_id")


def linked_customer_groups(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Group customers who are transitively linked by shared phone numbers.

    Every customer gets a ``group_id`` (the group's lowest id) and a ``group_size``. Customers who
    share a phone are each linked to the lowest id among them, rather than pairwise.
    """
    customer_ids = customers.select(F.col("entity_id").alias("parent_id"))
    recipients = addresses.select("entity_id", "parent_id", "telephone")
    address_phones = lookup_join(
        recipients, customer_ids, "parent_id", "left_semi"
    ).select("parent_id", "telephone")
    phones = materialize(
        customers.select("entity_id", "phone_number")
        .union(address_phones)
        .select("entity_id", ascii_digits("phone_number").alias("phone"))
        .distinct()
    )
    shared_phones = (
        phones.filter(
            (F.length("phone") >= MIN_PHONE_DIGITS) & F.col("phone").rlike("[1-9]")
        )
        .groupBy("phone")
        .agg(F.min("entity_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(phones, shared_phones, "phone").select(
        "entity_id", "first_holder"
    )
    groups = connected_components(edges).toDF("entity_id", "group_id", "group_size")
    return customers.join(groups, "entity_id", "left").select(
        "entity_id",
        F.coalesce("group_id", "entity_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_nearest_seed(
    edges: DataFrame, seeds: DataFrame, chunk_nodes: int = 200_000
) -> DataFrame:
    """Return ``node``, ``hops`` and ``root`` for the seeds and every node with a path to a seed.

    ``edges`` are directed from the first column to the second, and out-degree is assumed to be low.
    Each node tracks its best known route and its unresolved links. In each iteration it updates
    its route from its targets' routes and bypasses any target with a single remaining link (pointer
    jumping), which halves every chain. Routes then propagate any number of hops within chunks of
    about ``chunk_nodes`` adjacent ids. A node is settled once it has no incoming or outgoing links.
    """
    seeds = seeds.toDF("node")
    edges = edges.toDF("node", "target").join(seeds, "node", "left_anti")
    seed_flags = seeds.select(
        F.col("node").alias("target"), F.lit(True).alias("is_seed")
    )
    state = materialize(
        lookup_join(edges, seed_flags, "target", "left", spread_by="node")
        .groupBy("node")
        .agg(
            F.expr(
                "min(struct(1L AS hops, target AS root)) FILTER (WHERE is_seed) AS route"
            ),
            F.expr(
                "collect_set(struct(target, 1L AS steps)) FILTER (WHERE is_seed IS NULL) AS links"
            ),
        )
        .withColumn("improved", F.isnotnull("route"))
    )
    settled_routes = []
    while state.selectExpr("any(improved) AND any(size(links) > 0)").first()[0]:
        updated = materialize(_follow_links(state))
        settled_routes.append(
            materialize(updated.filter("settled").select("node", "route"))
        )
        unsettled = updated.filter("NOT settled").drop("settled")
        # Shift chunk boundaries each iteration so that none blocks a route twice in a row.
        first_chunk_size = chunk_nodes // (1 + len(settled_routes) % 2)
        state, previous = (
            materialize(
                _propagate_shortest_paths(unsettled, first_chunk_size, chunk_nodes)
            ),
            state,
        )
        release_materialized(previous, updated)

    routes = reduce(DataFrame.union, settled_routes, state.select("node", "route"))
    routes = routes.filter("route IS NOT NULL").selectExpr(
        "node", "int(route.hops)", "route.root"
    )
    return seeds.selectExpr("node", "0 AS hops", "node AS root").union(routes)


def _follow_links(state: DataFrame) -> DataFrame:
    """Run one iteration of edge relaxation and pointer jumping.

    A link is pruned once its target has no links left or it cannot improve on the best route.
    """
    links = state.select("node", "route", F.inline_outer("links"))
    targets = state.selectExpr(
        "node AS target", "route AS onward", "links AS onward_links"
    )
    candidates = lookup_join(
        links, targets, "target", "left", spread_by="node"
    ).selectExpr(
        "node",
        "route",
        "if(onward IS NULL, NULL, struct(steps + onward.hops AS hops, onward.root)) AS offer",
        """CASE WHEN size(onward_links) > 1 THEN struct(target, steps)
                WHEN size(onward_links) = 1 THEN struct(
                    onward_links[0].target AS target, steps + onward_links[0].steps AS steps)
           END AS link""",
    )
    link_filter = f"""l.target != node AND l.steps < coalesce(best.hops, {_MAX_HOPS})
        AND NOT exists(links, other -> other.target = l.target AND other.steps < l.steps)"""
    # Emit a marker row for each link's target to detect incoming links in the same shuffle.
    with_markers = candidates.selectExpr(
        "stack(2, node, route, offer, link, false, link.target, NULL, NULL, NULL, true)"
        " AS (node, route, offer, link, linked_to)"
    )
    return (
        with_markers.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("route").alias("route"),
            F.least(F.min("route"), F.min("offer")).alias("best"),
            F.collect_set("link").alias("links"),
            F.bool_or("linked_to").alias("linked_to"),
        )
        .withColumn("links", F.expr(f"filter(links, l -> {link_filter})"))
        .filter("best IS NOT NULL OR size(links) > 0")
        .selectExpr(
            "node",
            "best AS route",
            "links",
            "NOT best <=> route AS improved",
            "size(links) = 0 AND NOT linked_to AS settled",
        )
    )


def _propagate_shortest_paths(
    state: DataFrame, first_chunk_size: int, chunk_nodes: int
) -> DataFrame:
    """Propagate routes along the links within each chunk of nodes, using Dijkstra's algorithm."""

    def run_dijkstra(chunk: pa.Table) -> pa.RecordBatch:
        nodes = chunk.to_pylist()
        predecessors = defaultdict(list)
        queue = []
        for node in nodes:
            for link in node["links"]:
                predecessors[link["target"]].append((node, link["steps"]))
            if node["route"]:
                queue.append((*node["route"].values(), node["node"]))
        heapq.heapify(queue)
        while queue:
            hops, root, current_id = heapq.heappop(queue)
            for node, steps in predecessors.pop(current_id, ()):
                if not node["route"] or (hops + steps, root) < tuple(
                    node["route"].values()
                ):
                    node.update(
                        route={"hops": hops + steps, "root": root}, improved=True
                    )
                    heapq.heappush(queue, (hops + steps, root, node["node"]))
        return pa.RecordBatch.from_pylist(nodes, chunk.schema)

    sorted_state = state.repartitionByRange("node").sortWithinPartitions("node")
    return sorted_state.mapInArrow(
        lambda batches: map(
            run_dijkstra, _buffer_batches(batches, chunk_nodes, first_chunk_size)
        ),
        state.schema.toNullable(),
    )


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return ``node``, ``component`` (its lowest node id) and ``size`` for each non-isolated node.

    Uses randomised contraction (Bögeholz et al., "In-database connected component analysis",
    ICDE 2020): every node merges into the known reachable node with the lowest hash, until no edges
    remain. The merge mappings are then composed in reverse order, starting from the smallest.
    Each task processes about ``chunk_edges`` edges at a time, which only affects performance.
    """
    edges = materialize(_canonicalize_edges(edges))
    mappings = []
    for seed in count():
        leader = F.min_by("candidate", F.xxhash64("candidate", F.lit(seed))).alias(
            "leader"
        )
        mapping = materialize(
            _local_component_roots(edges, seed, chunk_edges).groupBy("node").agg(leader)
        )
        mappings.append(mapping)
        remapped = lookup_join(edges, mapping.toDF("a", "new_a"), "a", spread_by="b")
        remapped = lookup_join(remapped, mapping.toDF("b", "new_b"), "b", spread_by="a")
        edges, previous = (
            materialize(_canonicalize_edges(remapped.select("new_a", "new_b"))),
            edges,
        )
        release_materialized(previous)
        if edges.isEmpty():
            break

    leaders = mappings.pop()
    for mapping in reversed(mappings):
        final_leaders = leaders.toDF("leader", "final")
        leaders = materialize(
            lookup_join(
                mapping, final_leaders, "leader", "left", spread_by="node"
            ).select("node", F.coalesce("final", "leader").alias("leader"))
        )
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(leaders, components, "leader", spread_by="node").drop("leader")


def _local_component_roots(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Per edge chunk, map each ``node`` to the reachable ``candidate`` with the lowest hash."""

    def find_roots(chunk: pa.Table) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (column.to_numpy() for column in chunk.columns)
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[hash_a, hash_b][first_indices])
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        # Nodes are now in hash order. Attach each root to its lowest neighbour and compress paths.
        parent = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
        return pa.record_batch({"node": nodes, "candidate": nodes[parent]})

    hashes = (F.xxhash64(col, F.lit(seed)).alias(f"hash_{col}") for col in ("a", "b"))
    return edges.select("a", "b", *hashes).mapInArrow(
        lambda batches: map(find_roots, _buffer_batches(batches, chunk_edges)),
        "node long, candidate long",
    )


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], rows: int, first: int = 0
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of at least ``rows`` rows; the last may be smaller.

    If non-zero, ``first`` overrides the threshold for the first table.
    """
    chunk, min_rows = [], first or rows
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= min_rows:
            yield pa.Table.from_batches(chunk)
            chunk, min_rows = [], rows
    if chunk:
        yield pa.Table.from_batches(chunk)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints so that ``a < b``, dropping self-loops and duplicates."""
    endpoint_cols = edges.columns
    ordered = edges.select(
        F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
    )
    return ordered.filter("a < b").distinct()
