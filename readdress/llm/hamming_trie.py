"""Task-local Hamming distance self-join over buckets of 64-bit fingerprints, using binary tries."""

from typing import NamedTuple

import numpy as np

# Node pairs processed per batch. Depth-first traversal keeps the number of pending batches small.
_PAIR_BATCH_SIZE = 1 << 15


class _Tries(NamedTuple):
    """Path-compressed binary tries, stored as one array per node attribute."""

    first: np.ndarray
    size: np.ndarray
    # Masks of the bits that are set, and those that are clear, in every fingerprint of the subtree.
    ones: np.ndarray
    zeros: np.ndarray
    # Index of an internal node's left child. The right child is at the next index.
    child: np.ndarray


def cluster_fingerprints(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    Fingerprints are connected if they share a bucket and differ by at most ``max_distance`` bits.
    The input must be sorted by bucket and fingerprint.

    Any two leaves diverge at one internal node, so traversal starts from all sibling pairs. A
    pair's differing bits only increase with depth, so it is pruned once they exceed the limit. It
    is also pruned once all its leaves are known to be in one component, which avoids comparing all
    pairs in a dense cluster.
    """
    tries = _build_tries(buckets, fingerprints)
    leaders = np.arange(len(fingerprints))
    node_leaders = _get_node_leaders(tries, leaders)
    left_children = tries.child[tries.size > 1]
    stack = [(left_children, left_children + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIR_BATCH_SIZE:
            stack.append((a[:-_PAIR_BATCH_SIZE], b[:-_PAIR_BATCH_SIZE]))
            a = a[-_PAIR_BATCH_SIZE:]
            b = b[-_PAIR_BATCH_SIZE:]
        diff_bits = tries.ones[a] & tries.zeros[b] | tries.zeros[a] & tries.ones[b]
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            node_leaders[a] != node_leaders[b]
        )
        a, b = a[is_candidate], b[is_candidate]

        larger = np.where(tries.size[a] >= tries.size[b], a, b)
        smaller = a + b - larger
        is_leaf = tries.size[larger] == 1
        if is_leaf.any():
            leaders = _union_groups(
                leaders, tries.first[np.stack([a[is_leaf], b[is_leaf]])]
            )
            node_leaders = _get_node_leaders(tries, leaders)
        if not is_leaf.all():
            children = tries.child[larger[~is_leaf]]
            smaller = smaller[~is_leaf]
            stack.append(
                (np.concatenate([children, children + 1]), np.tile(smaller, 2))
            )
    return leaders


def _build_tries(buckets: np.ndarray, fingerprints: np.ndarray) -> _Tries:
    """Build one trie per bucket, level by level, splitting nodes at their highest differing bit."""
    padded = np.append(fingerprints, np.uint64(0))
    xor_order = np.argsort(padded ^ np.roll(padded, 1))
    xor_rank = np.argsort(xor_order)

    def reduce_ranges(
        ufunc: np.ufunc, values: np.ndarray, lo: np.ndarray, hi: np.ndarray
    ) -> np.ndarray:
        return ufunc.reduceat(values, np.column_stack([lo, hi]).ravel())[::2]

    lo = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    hi, levels, n_nodes = np.r_[lo[1:], len(fingerprints)], [], 0
    while len(lo):
        is_internal = hi - lo > 1
        n_nodes = n_nodes + len(lo)
        ones = reduce_ranges(np.bitwise_and, padded, lo, hi)
        zeros = ~reduce_ranges(np.bitwise_or, padded, lo, hi)
        levels.append(
            (lo, hi - lo, ones, zeros, n_nodes + 2 * (np.cumsum(is_internal) - 1))
        )
        lo, hi = lo[is_internal], hi[is_internal]
        split = xor_order[reduce_ranges(np.maximum, xor_rank, lo + 1, hi)]
        lo, hi = (
            np.column_stack([lo, split]).ravel(),
            np.column_stack([split, hi]).ravel(),
        )
    return _Tries(*map(np.concatenate, zip(*levels, strict=True)))


def _get_node_leaders(tries: _Tries, leaders: np.ndarray) -> np.ndarray:
    """Return the leader shared by each node's leaves, or a unique negative value if they differ."""
    run_ids = np.cumsum(np.r_[False, leaders[1:] != leaders[:-1]])
    has_one_leader = run_ids[tries.first] == run_ids[tries.first + tries.size - 1]
    return np.where(
        has_one_leader, leaders[tries.first], ~np.arange(len(has_one_leader))
    )


def _union_groups(leaders: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (edges := leaders[edges[:, leaders[edges[0]] != leaders[edges[1]]]]).size:
        np.minimum.at(leaders, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(leaders, grandparents := leaders[leaders]):
            leaders = grandparents
    return leaders
