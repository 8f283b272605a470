"""Links between the members of two blocks."""

from __future__ import annotations

import numpy as np


def spanning_links(link: np.ndarray) -> list[tuple[int, int]]:
    """Few entries of a matrix of links that connect the same rows and columns as all of them do."""
    found, rows_left, cols_left = [], np.ones(link.shape[0], bool), np.ones(link.shape[1], bool)
    for start in range(link.shape[0]):
        if not rows_left[start]:
            continue
        rows_left[start], queue = False, [start]
        while queue:
            row = queue.pop()
            for col in np.flatnonzero(link[row] & cols_left):
                cols_left[col] = False
                found.append((row, int(col)))
                for other in np.flatnonzero(link[:, col] & rows_left):
                    rows_left[other] = False
                    found.append((int(other), int(col)))
                    queue.append(int(other))
    return found
