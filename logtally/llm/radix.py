"""An adaptive radix tree over byte strings.

A node branches on one byte. Bytes that all keys below a node share are kept once,
as its path. The children's layout grows with their number: up to 16 lie beside
their sorted bytes, up to 48 behind a table of 256 slots, more in a table of 256.
"""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """The keys that begin with one prefix; ``value`` belongs to the key that ends here."""

    __slots__ = ("path", "value", "index", "children")

    def __init__(self, path: bytes, value=None) -> None:
        self.path, self.value = path, value
        self.index: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def find(self, byte: int) -> Node | None:
        """The child behind ``byte``."""
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            slot = self.index[byte]
            return self.children[slot - 1] if slot else None
        at = self.index.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        """Put ``child`` behind ``byte``, which has none yet; change the layout when it is full."""
        n = len(self.children)
        if self.index is not None and n == 48:
            table: list[Node | None] = [None] * 256
            for at, slot in enumerate(self.index):
                if slot:
                    table[at] = self.children[slot - 1]
            self.index, self.children = None, table
        elif self.index is not None and n == 16 and len(self.index) == 16:
            slots = bytearray(256)
            for slot, at in enumerate(self.index, 1):
                slots[at] = slot
            self.index = slots
        if self.index is None:
            self.children[byte] = child
        else:
            self.children.append(child)
            if len(self.index) == 256:
                self.index[byte] = n + 1
            else:
                self.index.append(byte)

    def below(self) -> Iterator[Node]:
        """All children."""
        return (child for child in self.children if child is not None)


def insert(root: Node | None, key: bytes, value) -> Node:
    """Add ``key`` with a ``value`` other than None to the tree; returns its root."""
    if root is None:
        return Node(key, value)
    node, at = root, 0
    while True:
        same = _shared(node.path, key, at)
        if same < len(node.path):
            lower = Node(node.path[same + 1:], node.value)
            lower.index, lower.children = node.index, node.children
            branch = node.path[same]
            node.path, node.value, node.index, node.children = node.path[:same], None, bytearray(), []
            node.add(branch, lower)
        at += same
        if at == len(key):
            node.value = value
            return root
        child = node.find(key[at])
        if child is None:
            node.add(key[at], Node(key[at + 1:], value))
            return root
        node, at = child, at + 1


def _shared(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``path`` equal those of ``key`` from ``at`` on."""
    part = key[at : at + len(path)]
    if part == path:
        return len(path)
    n = len(part)
    differing = int.from_bytes(part) ^ int.from_bytes(path[:n])
    return n - (differing.bit_length() + 7) // 8
