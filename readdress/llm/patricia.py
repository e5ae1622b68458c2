"""A compressed radix trie for grouping duplicate byte strings within a task."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

# Estimated memory overhead in bytes per distinct key, and per row stored in a terminal node.
_NODE_BYTES = 600
_ROW_BYTES = 250


@dataclass
class DuplicateGroup:
    """A terminal node's payload: the minimum id, the row count and the member rows."""

    owner: int
    size: int
    members: list


@dataclass
class _Node:
    edge: bytes
    children: dict = field(default_factory=dict)
    weight: int = 0
    copies: DuplicateGroup | None = None


class PatriciaTrie:
    """A map from byte strings to ``DuplicateGroup`` values, limited to about ``max_bytes``.

    When the trie exceeds its memory limit, it spills its rightmost subtree. Any later key that
    sorts at or after that subtree is spilled immediately, so a key's rows are either all in memory
    or all spilled.
    """

    def __init__(self, max_bytes: int):
        self._root = _Node(b"")
        self._max_bytes = max_bytes
        self._spilled_from: bytes | None = None

    def insert(
        self, key: bytes, group: DuplicateGroup
    ) -> Iterator[tuple[bytes, DuplicateGroup]]:
        """Insert or merge ``group`` under ``key``, and yield any spilled entries."""
        if self._spilled_from is not None and key >= self._spilled_from:
            yield key, group
            return

        path = self._path_to(key)
        added_bytes = _ROW_BYTES * len(group.members)
        terminal = path[-1]
        if terminal.copies is None:
            terminal.copies = group
            added_bytes += _NODE_BYTES + len(key)
        else:
            terminal.copies.owner = min(terminal.copies.owner, group.owner)
            terminal.copies.size += group.size
            terminal.copies.members += group.members
        for node in path:
            node.weight += added_bytes

        while self._root.weight > self._max_bytes and (
            subtree := self._cut_last_subtree()
        ):
            yield from _iter_terminals(self._spilled_from, subtree)

    def __iter__(self) -> Iterator[tuple[bytes, DuplicateGroup]]:
        return _iter_terminals(b"", self._root)

    def _path_to(self, key: bytes) -> list[_Node]:
        """Return the path from the root to ``key``, adding nodes and splitting edges as needed."""
        path, depth = [self._root], 0
        while depth < len(key):
            children, byte = path[-1].children, key[depth]
            if byte not in children:
                children[byte] = _Node(key[depth:])
            elif not key.startswith((child := children[byte]).edge, depth):
                shared_prefix = commonprefix(
                    [child.edge, key[depth : depth + len(child.edge)]]
                )
                child.edge = child.edge[len(shared_prefix) :]
                children[byte] = _Node(
                    shared_prefix, {child.edge[0]: child}, child.weight
                )
            path.append(children[byte])
            depth += len(path[-1].edge)
        return path

    def _cut_last_subtree(self) -> _Node | None:
        """Detach and return the rightmost subtree holding at most half the total weight.

        The only remaining key is never evicted; ``None`` is returned instead.
        """
        path = [self._root]
        while (node := path[-1]).children and 2 * node.weight > self._root.weight:
            path.append(node.children[max(node.children)])
        if node.weight == self._root.weight:
            return None
        del path[-2].children[node.edge[0]]
        for ancestor in path[:-1]:
            ancestor.weight -= node.weight
        self._spilled_from = b"".join(path_node.edge for path_node in path)
        return node


def _iter_terminals(
    prefix: bytes, root: _Node
) -> Iterator[tuple[bytes, DuplicateGroup]]:
    stack = [(prefix, root)]
    while stack:
        key, node = stack.pop()
        if node.copies is not None:
            yield key, node.copies
        stack.extend((key + child.edge, child) for child in node.children.values())
