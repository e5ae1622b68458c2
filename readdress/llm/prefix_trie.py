"""Build a trie of conversation prefixes and compute the tokens saved by sharing each prefix.

Subtree aggregates use the Euler tour technique (Tarjan and Vishkin, 1985). Every node has an entry
arc and an exit arc. Each arc references only its predecessor, and ``rank_list`` converts these
links into tour positions. A subtree is then the range between its root's two arcs, and its totals
are differences of prefix sums. No step depends on the trie's depth or fan-out.

A node is identified by its minimum conversation id and its depth. Texts are hashed during the scan
and never shuffled. Members are counted with partial aggregation, and siblings and the tour are
scanned in slices, so no single task holds all the rows of a skewed node.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.llm.conversations import select_turns, with_depth
from readdress.llm.corpus import stage
from readdress.llm.list_ranking import rank_list
from readdress.operators.running import Fold, add_running_aggregates
from readdress.operators.skew import lookup_join
from readdress.sources.scratch import release_materialized

NODE_KEY = ["conv_id", "depth"]

# The two halves of a prefix's 128-bit key: the XOR of its turns' hashes, each salted by its depth.
_HASH_HALVES = ("high", "low")

# Sort order within a family (a node and its children): parent entry, children, parent exit.
_OPENING, _CHILD, _CLOSING = 0, 1, 2

# A conversation's arcs are mostly adjacent, so the first ranking pass co-locates this many turns.
_LOCALITY_TURNS = 512


@dataclass(frozen=True)
class PrefixTrie:
    """The nodes of a prefix trie and the terminal node of each conversation."""

    nodes: DataFrame
    """One row per node, keyed by ``conv_id`` (the minimum among its members) and ``depth``:

    - ``parent_conv_id``, null for the root; ``n_convs``, the member count; ``n_children``;
    - ``tokens``, the length of its last turn;
    - subtree totals, including the node itself: ``n_nodes``, ``n_leaves``, and ``saved_tokens``,
      the tokens saved by processing each node once instead of once per member;
    - ``tour_enter`` and ``tour_exit``, which enclose the tour positions of all its descendants.
    """

    endings: DataFrame
    """Each conversation's id as ``member``, with its terminal node's ``conv_id`` and ``depth``."""


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, including the empty one at depth 0.

    Turns are compared by role and text. ``tokens`` is an expression over ``role`` and ``text`` for
    a turn's length, and defaults to the text's length in code points. A ``conv_id`` that appears
    only in ``conv_ids`` is a conversation with no turns, which ends at the root.

    Null roles and texts are treated as empty, and long texts are hashed in full. A null ``turn``
    sorts first, a duplicate row counts as an additional turn, and ties on turn number are broken by
    digest, so the result is deterministic. Rows with a null ``conv_id`` are dropped, and other
    columns are ignored. Empty input produces no nodes, not even a root.
    """
    prefixes = _hash_prefixes(
        select_turns(conversations), F.length("text") if tokens is None else tokens
    )
    prefix_keys = prefixes.select(
        *NODE_KEY, *(F.col(f"key.{half}") for half in _HASH_HALVES)
    )
    if conv_ids is not None:
        valid_ids = conv_ids.select(F.col("conv_id").cast("long")).filter(
            F.isnotnull("conv_id")
        )
        prefix_keys = prefix_keys.union(valid_ids.select("conv_id", *[F.lit(0)] * 3))
    terminal_keys = stage(
        prefix_keys.groupBy(F.col("conv_id").alias("member"))
        .agg(*(F.max_by(half, "depth").alias(half) for half in _HASH_HALVES))
        .select("member", F.struct(*_HASH_HALVES).alias("key"))
    )
    nodes = stage(_build_nodes(prefixes, terminal_keys))
    release_materialized(prefixes)

    node_lookup = nodes.select("key", *NODE_KEY)
    endings = lookup_join(terminal_keys, node_lookup, "key", spread_by="member").drop(
        "key"
    )
    return PrefixTrie(_aggregate_subtrees(stage(_build_euler_tour(nodes))), endings)


def _hash_prefixes(turns: DataFrame, tokens: Column) -> DataFrame:
    """Return each turn's ``NODE_KEY``, ``tokens``, prefix ``key`` and ``parent`` prefix key."""
    serialized = F.concat_ws(":", F.length("role"), "role", "text")
    digest = F.unhex(F.sha2(serialized, 256)).alias("digest")
    length = F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens")
    hashed = stage(turns.select("conv_id", "turn", digest, length))

    salted = (
        F.xxhash64(F.lit(half), "depth", "digest").alias(half) for half in _HASH_HALVES
    )
    turn_hash = F.struct(*salted).alias("own")
    numbered = stage(
        with_depth(hashed, ties=["digest"]).select(*NODE_KEY, "tokens", turn_hash)
    )
    aggregations = {half: Fold(F.bit_xor, F.col("own")[half]) for half in _HASH_HALVES}
    parent_halves = (
        F.col(half).bitwiseXOR(F.col("own")[half]).alias(half) for half in _HASH_HALVES
    )
    prefixes = stage(
        add_running_aggregates(numbered, ["conv_id"], ["depth"], aggregations).select(
            *NODE_KEY,
            "tokens",
            F.struct(*_HASH_HALVES).alias("key"),
            F.struct(*parent_halves).alias("parent"),
        )
    )
    release_materialized(hashed, numbered)
    return prefixes


def _build_nodes(prefixes: DataFrame, terminal_keys: DataFrame) -> DataFrame:
    """Return each node's ``key``, ``parent``, ``NODE_KEY``, ``tokens`` and ``n_convs``."""
    zero = F.lit(0).cast("long")
    root_rows = terminal_keys.select(
        F.col("member").alias("conv_id"),
        zero.alias("depth"),
        zero.alias("tokens"),
        F.struct(*(zero.alias(half) for half in _HASH_HALVES)).alias("key"),
    )
    return (
        prefixes.unionByName(root_rows, allowMissingColumns=True)
        .groupBy("key", "parent", "depth", "tokens")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return every node's two arcs as ``element`` and ``previous`` links, with node attributes.

    The arcs are linked in one scan of each family (a node and its children). A child's entry arc
    follows its previous sibling's exit arc, or the parent's entry arc if it is the first child.
    Likewise, the parent's exit arc follows that of its last child.
    """

    def make_family_row(key_col: str, row_type: int) -> Column:
        return F.struct(F.col(key_col).alias("family"), F.lit(row_type).alias("place"))

    def when_row_type(row_type: int, value: Column) -> Column:
        return F.when(F.col("place") == row_type, value)

    family_rows = F.array(
        make_family_row("key", _OPENING),
        make_family_row("parent", _CHILD),
        make_family_row("key", _CLOSING),
    )
    families = nodes.select(*NODE_KEY, "tokens", "n_convs", F.inline(family_rows))
    aggregations = {
        "head": Fold(F.max, when_row_type(_OPENING, F.col("conv_id"))),
        "elder": Fold(F.max, when_row_type(_CHILD, F.col("conv_id"))),
        "elders": Fold(F.sum, when_row_type(_CHILD, F.lit(1))),
    }
    scanned = add_running_aggregates(
        families.filter(F.isnotnull("family")),
        ["family"],
        ["place", "conv_id"],
        aggregations,
        inclusive=False,
    )
    root_entry = families.filter(F.isnull("family"))
    arcs = scanned.filter(F.col("place") != _OPENING).unionByName(root_entry, True)

    is_exit = F.col("place") == _CLOSING
    head_depth = F.col("depth") - (~is_exit).cast("long")
    previous = F.coalesce(
        _arc_id(F.lit(True), F.col("elder"), head_depth + 1),
        _arc_id(F.lit(False), F.col("head"), head_depth),
    )
    return arcs.select(
        _arc_id(is_exit, *map(F.col, NODE_KEY)).alias("element"),
        previous.alias("previous"),
        *NODE_KEY,
        "tokens",
        "n_convs",
        F.when(~is_exit, F.col("head")).alias("parent_conv_id"),
        F.when(is_exit, F.zeroifnull("elders")).alias("n_children"),
    )


def _arc_id(is_exit: Column, conv_id: Column, depth: Column) -> Column:
    """Return an arc's string id, or null if ``conv_id`` is null."""
    direction = F.when(is_exit, "<").otherwise(">")
    return F.concat(conv_id.cast("string"), direction, depth.cast("string"))


def _aggregate_subtrees(arcs: DataFrame) -> DataFrame:
    """Rank the tour and compute subtree totals as each node's exit minus entry prefix sum."""
    locality_key = F.xxhash64("conv_id", F.floor(F.col("depth") / _LOCALITY_TURNS))
    tour = stage(
        arcs.join(rank_list(arcs, locality_key), "element").drop("element", "previous")
    )
    release_materialized(arcs)

    saved_tokens = F.when(
        F.isnotnull("n_children"), (F.col("n_convs") - 1) * F.col("tokens")
    )
    metrics = {
        "n_leaves": (F.col("n_children") == 0).cast("long"),
        "saved_tokens": saved_tokens,
    }
    aggregations = {
        name: Fold(F.sum, F.zeroifnull(metric)) for name, metric in metrics.items()
    }
    sign = F.when(F.isnull("n_children"), -1).otherwise(1)
    node_cols = ("parent_conv_id", "n_convs", "n_children", "tokens")
    return (
        add_running_aggregates(tour, [], ["position"], aggregations)
        .groupBy(NODE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in node_cols),
            *(F.sum(sign * F.col(name)).alias(name) for name in metrics),
            F.min("position").alias("tour_enter"),
            F.max("position").alias("tour_exit"),
        )
        .withColumn("n_nodes", F.expr("(tour_exit - tour_enter + 1) div 2"))
    )
