"""A compressed radix trie of byte strings that can spill subtrees to limit memory use."""

from collections.abc import Iterator

import numpy as np

# Python object overhead of a leaf and its share of the internal nodes, excluding the label.
_NODE_BYTES = 300

Entry = tuple[bytes, int | None, int]


class _Node:
    """A trie node with its incoming edge label. It is terminal if ``copies`` is nonzero."""

    __slots__ = ("children", "copies", "label", "owner")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0


class PatriciaTrie:
    """Tracks each distinct key's minimum ID and occurrence count as ``key, owner, copies``."""

    def __init__(self):
        self._root = _Node(b"")
        self.size = 0

    def insert(self, key: bytes, owner_id: int | None, count: int = 1) -> None:
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self.size += len(child.label) + _NODE_BYTES
            elif not key.startswith(child.label, depth):
                child = node.children[key[depth]] = _split_node(child, key[depth:])
            node, depth = child, depth + len(child.label)
        node.copies += count
        if owner_id is not None and (node.owner is None or owner_id < node.owner):
            node.owner = owner_id

    def spill(self, keep: bytes) -> Iterator[Entry]:
        """Evict and yield all entries except the stored key ``keep``, one subtree at a time."""
        node, depth = self._root, 0
        while node:
            next_byte = keep[depth] if depth < len(keep) else None
            if node.copies and next_byte is not None:
                yield keep[:depth], node.owner, node.copies
                node.owner, node.copies = None, 0
            for first_byte in sorted(node.children.keys() - {next_byte}):
                yield from _iter_entries(node.children.pop(first_byte), keep[:depth])
            if node := node.children.get(next_byte):
                depth += len(node.label)
        self.size = len(keep)

    def entries(self) -> Iterator[Entry]:
        return _iter_entries(self._root, b"")


def _split_node(node: _Node, suffix: bytes) -> _Node:
    """Split ``node`` after its label's common prefix with ``suffix`` and return the new parent."""
    length = min(len(node.label), len(suffix))
    mismatches = np.frombuffer(node.label, np.uint8, length) != np.frombuffer(
        suffix, np.uint8, length
    )
    prefix_length = int(mismatches.argmax()) if mismatches.any() else length
    parent = _Node(node.label[:prefix_length])
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    return parent


def _iter_entries(root: _Node, root_prefix: bytes) -> Iterator[Entry]:
    stack = [(root, root_prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.copies:
            yield key, node.owner, node.copies
        stack.extend((child, key) for child in node.children.values())
