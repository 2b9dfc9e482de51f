"""Compressed radix trie used by each ``exact_dedup`` task to find duplicate byte strings."""

from collections.abc import Iterator

import numpy as np

# Estimated memory overhead per node and per stored row, excluding the edge label.
NODE_BYTES = 400
ROW_BYTES = 100

# The id of an inserted row and the number of rows it represents.
Entry = tuple[int | None, int]


class Node:
    """A node reached by ``edge``. Terminals have ``entries``; ``owner`` is their smallest id."""

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, Node] = {}
        self.spilled: frozenset[int] = frozenset()
        self.entries: list[Entry] = []
        self.owner: int | None = None
        self.n_bytes = self.n_strings = 0


class PatriciaTrie:
    """A trie of byte strings that stores shared prefixes once and tracks subtree sizes."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, entry: Entry) -> bool:
        """Insert ``entry`` under ``key``. Return False if the key belongs to a spilled subtree."""
        node = self.root
        path = [self.root]
        depth = 0
        added_bytes = ROW_BYTES
        while depth < len(key):
            branch = key[depth]
            if branch in node.spilled:
                return False
            child = node.children.get(branch)
            if child is None:
                child = node.children[branch] = Node(key[depth:])
                added_bytes += len(child.edge) + 2 * NODE_BYTES
            elif not key.startswith(child.edge, depth):
                child = node.children[branch] = _split_edge(child, key, depth)
            node, depth = child, depth + len(child.edge)
            path.append(node)
        for ancestor in path:
            ancestor.n_bytes += added_bytes
            ancestor.n_strings += not node.entries
        node.entries.append(entry)
        if node.owner is None or entry[0] is not None and entry[0] < node.owner:
            node.owner = entry[0]
        return True

    def spill(self) -> Iterator[tuple[bytes, Node]]:
        """Detach a large subtree and return an iterator over its terminals.

        If the trie holds two or more keys, at least one remains.
        """
        parent, prefix = self.root, b""
        while True:
            node = max(parent.children.values(), key=lambda child: child.n_bytes)
            too_big = (
                node.n_strings == self.root.n_strings
                or 2 * node.n_bytes > self.root.n_bytes
            )
            if not too_big or not any(
                child.n_strings for child in node.children.values()
            ):
                break
            parent, prefix = node, prefix + node.edge
        for ancestor in self._path(prefix):
            ancestor.n_bytes -= node.n_bytes
            ancestor.n_strings -= node.n_strings
        del parent.children[node.edge[0]]
        parent.spilled |= {node.edge[0]}
        return _iter_terminals(node, prefix)

    def terminals(self) -> Iterator[tuple[bytes, Node]]:
        """Iterate over ``(key, node)`` for every key still in the trie."""
        return _iter_terminals(self.root, b"")

    def _path(self, prefix: bytes) -> Iterator[Node]:
        node, depth = self.root, 0
        yield node
        while depth < len(prefix):
            node = node.children[prefix[depth]]
            depth += len(node.edge)
            yield node


def _split_edge(child: Node, key: bytes, depth: int) -> Node:
    """Split ``child``'s edge where it diverges from ``key[depth:]`` and return the new parent."""
    length = min(len(child.edge), len(key) - depth)
    edge = np.frombuffer(child.edge, np.uint8, length)
    mismatches = edge != np.frombuffer(key, np.uint8, length, depth)
    prefix_length = int(mismatches.argmax()) if mismatches.any() else length
    parent = Node(child.edge[:prefix_length])
    child.edge = child.edge[prefix_length:]
    parent.children[child.edge[0]] = child
    parent.n_bytes, parent.n_strings = child.n_bytes, child.n_strings
    return parent


def _iter_terminals(root: Node, prefix: bytes) -> Iterator[tuple[bytes, Node]]:
    stack = [(prefix, root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.edge
        if node.entries:
            yield key, node
        stack.extend((key, child) for child in node.children.values())
