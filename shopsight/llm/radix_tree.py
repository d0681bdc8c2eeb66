"""An adaptive radix tree over byte strings, with path compression.

A node keeps its branches in one of three layouts and moves to the next when it
is full: up to 16 branches as sorted bytes, up to 48 through an index of 256
places, more in 256 places directly. Bytes without a branch are part of the
node below them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

SORTED, INDEXED = 16, 48


class Node:
    __slots__ = ("prefix", "value", "keys", "nodes")

    def __init__(self, prefix: bytes, value=None):
        #: ``keys``: the branches' bytes in order, or for more than ``SORTED`` of them each byte's place in ``nodes`` (0: none).
        self.prefix, self.value, self.keys, self.nodes = prefix, value, bytearray(), []

    def find(self, byte: int) -> int:
        """The place of a branch in ``nodes``, or -1."""
        if self.keys is None:
            return byte if self.nodes[byte] is not None else -1
        if len(self.keys) == 256:
            return self.keys[byte] - 1
        i = bisect_left(self.keys, byte)
        return i if i < len(self.keys) and self.keys[i] == byte else -1

    def add(self, byte: int, node: Node) -> None:
        if self.keys is not None and len(self.nodes) in (SORTED, INDEXED):
            self.grow()
        if self.keys is None:
            self.nodes[byte] = node
        elif len(self.keys) == 256:
            self.nodes.append(node)
            self.keys[byte] = len(self.nodes)
        else:
            i = bisect_left(self.keys, byte)
            self.keys.insert(i, byte)
            self.nodes.insert(i, node)

    def grow(self) -> None:
        """Go on with the next larger layout."""
        if len(self.nodes) == SORTED and len(self.keys) == SORTED:
            index = bytearray(256)
            for i, byte in enumerate(self.keys):
                index[byte] = i + 1
            self.keys = index
        elif len(self.nodes) == INDEXED:
            self.nodes, self.keys = [self.nodes[i - 1] if i else None for i in self.keys], None

    def branches(self) -> list[Node]:
        """The nodes below, in the order of their first bytes, which their prefixes begin with."""
        if self.keys is None:
            return [x for x in self.nodes if x is not None]
        if len(self.keys) == 256:
            return [self.nodes[i - 1] for i in self.keys if i]
        return self.nodes


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def put(self, key: bytes, value) -> None:
        """Keep a value, which must not be None, under a key."""
        node, at = self.root, 0
        while at < len(key):
            i = node.find(key[at])
            if i < 0:
                node.add(key[at], Node(key[at:], value))
                return
            below = node.nodes[i]
            n = shared(below.prefix, key, at)
            if n < len(below.prefix):
                # The path parts here: a new node takes what is common.
                fork = Node(below.prefix[:n])
                below.prefix = below.prefix[n:]
                fork.add(below.prefix[0], below)
                node.nodes[i] = below = fork
            node, at = below, at + n
        node.value = value

    def way(self, key: bytes) -> Iterator[Node]:
        """The nodes from the root down to a key that the tree holds."""
        node, at = self.root, 0
        yield node
        while at < len(key):
            node = node.nodes[node.find(key[at])]
            at += len(node.prefix)
            yield node

    def bottom_up(self) -> Iterator[tuple[Node, int, int]]:
        """(node, depth in bytes above its prefix, number of branches), each node after those below it."""
        stack = [(self.root, 0, False)]
        while stack:
            node, top, seen = stack.pop()
            below = node.branches()
            if seen or not below:
                yield node, top, len(below)
            else:
                stack.append((node, top, True))
                stack += [(x, top + len(node.prefix), False) for x in reversed(below)]


def shared(prefix: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``prefix`` the key has from ``at`` on."""
    if key.startswith(prefix, at):
        return len(prefix)
    low, high = 0, len(prefix) - 1
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if key.startswith(prefix[:middle], at) else (low, middle - 1)
    return low
