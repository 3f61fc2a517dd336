"""The tree of common beginnings of sorted sequences."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass
class Interval:
    """Neighbours [low, high) of a sorted list that agree in their first `depth` entries and no further together."""

    depth: int
    low: int
    high: int = 0
    inner: list[Interval] = field(default_factory=list)

    def alone(self) -> list[int]:
        """Places of the interval that lie in none of its inner intervals."""
        found, at = [], self.low
        for one in self.inner:
            found.extend(range(at, one.low))
            at = one.high
        return [*found, *range(at, self.high)]


def interval_tree(shared: list[int]) -> tuple[Interval, list[Interval]]:
    """All intervals from the common-prefix lengths of neighbours, by one scan with a stack.

    `shared[k]` is how much entry k agrees with entry k - 1; `shared[0]` is not used. Returns the outermost interval, of
    depth 0, and all intervals with inner ones before outer ones.
    """
    stack, done = [Interval(0, 0)], []
    for k in range(1, len(shared) + 1):
        depth, low, last = shared[k] if k < len(shared) else 0, k - 1, None
        while depth < stack[-1].depth:
            last = stack.pop()
            last.high, low = k, last.low
            done.append(last)
            if depth <= stack[-1].depth:
                stack[-1].inner.append(last)
                last = None
        if depth > stack[-1].depth:
            stack.append(Interval(depth, low, inner=[last] if last else []))
    root = stack[0]
    root.high = len(shared)
    return root, [*done, root]
