"""Connected components of links inside one task."""

from __future__ import annotations

import numpy as np


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components that the links ``left[i] - right[i]`` connect.

    ``labels[x]`` is the smallest member known to be connected with ``x``; the
    merged labels are returned with the same meaning.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        labels[np.maximum(a, b)] = np.minimum(a, b)
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels = further
