"""Connected rows within many small groups at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Linked = Callable[[np.ndarray, np.ndarray], np.ndarray]


def connect_groups(end: np.ndarray, linked: Linked) -> tuple[np.ndarray, np.ndarray]:
    """Compare the rows of every group and connect the linked ones.

    Rows of a group are neighbours; ``end`` holds for each row where its group ends.
    ``linked`` tells for pairs of rows whether they are linked. Returns the first row
    that each row is connected to, and links ``(a, b)`` that connect them, fewer
    than there are rows. Rows already connected are not compared.
    """
    root, links, step, first = np.arange(len(end)), [], 1, np.arange(len(end))
    while len(first := first[first + step < end[first]]):
        low = first[root[first] != root[first + step]]
        found = low[linked(low, low + step)]
        for a, b in zip(found.tolist(), (found + step).tolist(), strict=True):
            pair = (a, b)
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append(pair)
        while (root[root] != root).any():
            root = root[root]
        step += 1
    return root, np.array(links, np.int64).reshape(-1, 2)
