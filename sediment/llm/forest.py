"""Connected numbers within one task."""

from __future__ import annotations

import numpy as np


class Forest:
    """Which of ``n`` numbers are connected; ``root`` is the smallest of each set."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.root[i], self.root[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(higher := self.root[self.root], self.root):
                self.root = higher
