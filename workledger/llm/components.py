"""Connected components within one task."""

from __future__ import annotations

import numpy as np


def spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Replace edges (two rows of node ids) by one edge from every node to the
    smallest node of its component."""
    nodes, ends = np.unique(edges, return_inverse=True)
    left, right = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        # Hook the roots of both ends below the smaller label, then shorten paths.
        np.minimum.at(label, before[left], low)
        np.minimum.at(label, before[right], low)
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        while (label[label] != label).any():
            label = label[label]
        if (label[left] == label[right]).all():
            break
    inner = np.flatnonzero(label != np.arange(len(nodes)))
    return np.stack([nodes[inner], nodes[label[inner]]])
