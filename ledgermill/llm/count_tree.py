"""An R-tree over the count vectors of token sets, used for the Jaccard similarity join within one tile.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket token counts.
The sum of the element-wise minima of two vectors is an upper bound on the sets' overlap. The same sum
against the upper corner of a node's bounding box bounds the overlap with every set in its subtree
(Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

FAN_OUT = 8
# With one bucket per token, the overlap bound for unrelated sets is about half their size.
# These limits on the bucket count keep the vectors small.
_MIN_GROUPS, _MAX_GROUPS = 64, 4096


class CountTree:
    """A packed, bulk-loaded R-tree. The ``FAN_OUT`` children of node ``n`` start at ``n * FAN_OUT`` on the next level."""

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(tokens) for tokens in sets])
        self._n_groups = min(max(2 * int(sizes.mean()), _MIN_GROUPS), _MAX_GROUPS)
        points = np.stack([self.point(tokens) for tokens in sets])
        self._order = _packing_order(
            np.column_stack([sizes, points]), np.arange(len(sets))
        )
        # One entry per level, root first: each bounding box's upper corner and minimum set size.
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FAN_OUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FAN_OUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def point(self, tokens: np.ndarray) -> np.ndarray:
        """Return a set's count vector: the number of its tokens in each hash bucket."""
        return np.bincount(tokens % self._n_groups, minlength=self._n_groups).astype(
            np.int32
        )

    def search(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """Return the indices of candidate sets whose similarity upper bound with ``tokens`` is at least ``percent``."""
        point = self.point(tokens)
        nodes = np.zeros(1, int)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                is_similar(
                    max_overlap,
                    len(tokens),
                    np.maximum(min_sizes[nodes], max_overlap),
                    percent,
                )
            ]
        return self._order[nodes]


def is_similar(overlap, size, other_size, percent: int):
    """Check whether the Jaccard similarity is at least ``percent``, using integer arithmetic."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def spanning_links(
    sets: Sequence[np.ndarray],
    groups: np.ndarray,
    indexed: np.ndarray,
    probing: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int, float]]:
    """Yield verified edges ``(probing position, indexed position, similarity)`` that merge connected components.

    ``groups`` holds the known component label of each set. A pair is verified only if its sets are in
    different components, so a thousand near-duplicates need only a thousand comparisons.
    """
    tree = CountTree([sets[position] for position in indexed])
    groups = groups.copy()
    for probe in probing:
        candidates = indexed[tree.search(sets[probe], percent)]
        while len(candidates := candidates[groups[candidates] != groups[probe]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity := _verify_similarity(sets[probe], sets[candidate], percent):
                groups[groups == groups[candidate]] = groups[probe]
                yield probe, candidate, similarity


def all_links(
    sets: Sequence[np.ndarray],
    ids: np.ndarray,
    indexed: np.ndarray,
    probing: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, int, float]]:
    """Yield every verified edge, in the same format as `spanning_links`.

    When both sets are indexed, the edge is emitted only from the set with the larger id.
    """
    tree = CountTree([sets[position] for position in indexed])
    for probe, is_indexed in zip(probing, np.isin(probing, indexed)):
        candidates = indexed[tree.search(sets[probe], percent)]
        for candidate in (
            candidates[ids[candidates] < ids[probe]] if is_indexed else candidates
        ):
            if similarity := _verify_similarity(sets[probe], sets[candidate], percent):
                yield probe, candidate, similarity


def _verify_similarity(
    left: np.ndarray, right: np.ndarray, percent: int
) -> float | None:
    """Return the exact Jaccard similarity of two sets, or None if it is below the threshold."""
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    if is_similar(overlap, len(left), len(right), percent):
        return overlap / (len(left) + len(right) - overlap)
    return None


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so nearby ones share a node, recursively splitting the widest axis into one slab per child."""
    if len(indices) <= FAN_OUT:
        return indices
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    slab_size = FAN_OUT
    while slab_size * FAN_OUT < len(indices):
        slab_size *= FAN_OUT
    return np.concatenate(
        [
            _packing_order(points, indices[i : i + slab_size])
            for i in range(0, len(indices), slab_size)
        ]
    )
