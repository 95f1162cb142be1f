"""An adaptive radix tree over byte strings: compressed paths, nodes that grow with their children.

Each task of :mod:`evlake.llm.conversation_trie` builds one over its own range of keys.
"""

from __future__ import annotations

from collections.abc import Iterator

#: Most children of the sorted and of the indexed layout; beyond, a node has 256 places.
SORTED_CHILDREN, INDEXED_CHILDREN = 16, 48


def shared_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two byte strings share."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


class Node:
    """The end of a compressed path. ``row`` is the key that ends here, ``below`` any key at or below.

    Up to 16 children stand in the order of their first bytes. Up to 48 are found by an index
    of 256 bytes, and more have a place for every byte.
    """

    __slots__ = ("path", "row", "below", "_index", "_children")

    def __init__(self, path: bytes, row: int | None, below: int) -> None:
        self.path, self.row, self.below = path, row, below
        self._index: bytearray | None = bytearray()
        self._children: list[Node | None] = []

    def _place(self, byte: int) -> int:
        if self._index is None:
            return byte if self._children[byte] is not None else -1
        if len(self._index) == 256:
            return self._index[byte] - 1
        return self._index.find(byte)

    def child(self, byte: int) -> Node | None:
        place = self._place(byte)
        return self._children[place] if place >= 0 else None

    def put(self, child: Node) -> None:
        """Add a child, or replace the one that starts with the same byte."""
        byte = child.path[0]
        place = self._place(byte)
        if place >= 0:
            self._children[place] = child
            return
        size = len(self._children)
        if self._index is not None and size == INDEXED_CHILDREN:
            places: list[Node | None] = [None] * 256
            for known in self._children:
                places[known.path[0]] = known
            self._index, self._children = None, places
        elif self._index is not None and size == SORTED_CHILDREN:
            index = bytearray(256)
            for place, known in enumerate(self._children):
                index[known.path[0]] = place + 1
            self._index = index
        if self._index is None:
            self._children[byte] = child
        elif len(self._index) == 256:
            self._children.append(child)
            self._index[byte] = len(self._children)
        else:
            place = sum(known < byte for known in self._index)
            self._index.insert(place, byte)
            self._children.insert(place, child)

    def children(self) -> Iterator[Node]:
        """The children in the order of their first bytes."""
        if self._index is not None and len(self._index) == 256:
            return (self._children[place - 1] for place in self._index if place)
        return (child for child in self._children if child is not None)


class RadixTree:
    """Distinct keys, each with the number of its row."""

    def __init__(self) -> None:
        self.root = Node(b"", None, 0)

    def insert(self, key: bytes, row: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.child(key[at])
            if child is None:
                node.put(Node(key[at:], row, row))
                return
            if not key.startswith(child.path, at):
                shared = shared_length(child.path, key[at : at + len(child.path)])
                upper = Node(child.path[:shared], None, row)
                child.path = child.path[shared:]
                upper.put(child)
                node.put(upper)
                child = upper
            node, at = child, at + len(child.path)
        node.row = row

    def top_down(self) -> list[tuple[Node, int]]:
        """Every node after its parent, with the position of the parent (the root's is -1)."""
        found = [(self.root, -1)]
        for place, (node, _) in enumerate(found):
            found.extend((child, place) for child in node.children())
        return found
