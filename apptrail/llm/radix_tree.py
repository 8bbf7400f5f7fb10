"""An adaptive radix tree over byte strings (runs on executors).

A node keeps the bytes that all strings below it share, so chains without a branch take
one node. Its children are found by their next byte in one of four layouts that grow
with their number: up to 4 or 16 sorted bytes, an index into 48 places, or 256 places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Sorted:
    """Up to `room` children beside a sorted list of their bytes."""

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self, room: int = 4, bytes_: bytearray | None = None, nodes: list | None = None):
        self.room, self.bytes, self.nodes = room, bytes_ or bytearray(), nodes or []

    def get(self, byte: int):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node) -> "Sorted | Indexed":
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            wider = Sorted(16, self.bytes, self.nodes) if self.room == 4 else Indexed(self)
            return wider.put(byte, node)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children in the order they came, with the place of each byte."""

    __slots__ = ("place", "nodes")

    def __init__(self, smaller: Sorted):
        self.place, self.nodes = bytearray(b"\xff" * 256), list(smaller.nodes)
        for i, byte in enumerate(smaller.bytes):
            self.place[byte] = i

    def get(self, byte: int):
        at = self.place[byte]
        return self.nodes[at] if at < 255 else None

    def put(self, byte: int, node) -> "Indexed | Direct":
        if self.place[byte] == 255:
            if len(self.nodes) == 48:
                return Direct(self).put(byte, node)
            self.place[byte] = len(self.nodes)
            self.nodes.append(node)
        else:
            self.nodes[self.place[byte]] = node
        return self

    def __iter__(self) -> Iterator:
        return (self.nodes[at] for at in self.place if at < 255)


class Direct:
    """A place for every byte."""

    __slots__ = ("nodes",)

    def __init__(self, smaller: Indexed):
        self.nodes = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node) -> "Direct":
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator:
        return (node for node in self.nodes if node is not None)


class Node:
    """Bytes from `start` to `end` of the string number `of`, which all strings below share."""

    __slots__ = ("of", "start", "end", "children", "held")

    def __init__(self, of: int, start: int, end: int, held: int = -1):
        self.of, self.start, self.end, self.held = of, start, end, held
        self.children: Sorted | Indexed | Direct = Sorted()


def shared_length(a: bytes, b: bytes, start: int = 0) -> int:
    """How many leading bytes two strings share, given that they share `start`."""
    n = min(len(a), len(b))
    if a[start:n] == b[start:n]:
        return n
    low, high = start, n
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class RadixTree:
    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root = Node(0, 0, 0)
        for number in range(len(strings)):
            self._insert(number)

    def _insert(self, number: int) -> None:
        """Add one string; the node that ends with it holds its number."""
        string, above, node = self.strings[number], None, self.root
        while True:
            same = shared_length(self.strings[node.of][:node.end], string, node.start)
            if same < node.end:
                upper = Node(node.of, node.start, same)
                upper.children = upper.children.put(self.strings[node.of][same], node)
                node.start = same
                above.children = above.children.put(string[upper.start], upper)
                node = upper
            if same == len(string):
                node.held = number
                return
            child = node.children.get(string[same])
            if child is None:
                node.children = node.children.put(string[same], Node(number, same, len(string), number))
                return
            above, node = node, child

    def bottom_up(self) -> Iterator[Node]:
        """All nodes, children before their parent and in the order of their bytes."""
        stack = [(self.root, False)]
        while stack:
            node, ready = stack.pop()
            if ready:
                yield node
            else:
                stack.append((node, True))
                stack += [(child, False) for child in reversed(list(node.children))]
