"""Isolation forest (Liu, Ting and Zhou, 2008) for novelty detection against known-good samples."""

import numpy as np


def average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` points."""
    return 2 * sum(1 / i for i in range(2, n_samples + 1))


class IsolationForest:
    """Random trees fitted to ``points``. Points isolated in fewer splits are more anomalous.

    A standard forest cannot distinguish a distant outlier from the outermost training point.
    Following Guha et al. (2016), each node therefore stores its bounding box and samples its split
    uniformly over the box's combined side lengths. A point at distance ``d`` from a box whose side
    lengths sum to ``w`` is isolated at that node with probability ``d / (d + w + slack)``, roughly
    as if it had been in the training sample. Features must be on comparable scales, with ``slack``
    a distance that counts as normal variation anywhere in the feature space.

    Each tree is stored as an array row, where node ``i`` has children ``2i + 1`` and ``2i + 2``.
    """

    def __init__(
        self,
        points: np.ndarray,
        trees: int,
        tree_size: int,
        seed: int,
        slack: float = 1,
    ):
        rng = np.random.default_rng(seed)
        self.size = min(tree_size, len(points))
        self.slack = slack
        self.depth = max(1, (self.size - 1).bit_length())
        shape = trees, 2 ** (self.depth + 1) - 1
        self.feature = np.zeros(shape, np.int16)
        self.split, self.steps = np.zeros((2, *shape))
        self.low, self.high = np.zeros(
            (2, trees, 2**self.depth - 1, points.shape[1]), np.float32
        )
        for tree in range(trees):
            self._grow(tree, 0, rng.choice(points, self.size, replace=False), rng)

    def _grow(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        self.steps[tree, node] = average_path_length(len(points))
        if node >= 2**self.depth - 1 or not len(points):
            return
        low, high = self.low[tree, node], self.high[tree, node] = points.min(
            0
        ), points.max(0)
        if (ranges := high - low).any():
            feature = self.feature[tree, node] = rng.choice(
                len(ranges), p=ranges / ranges.sum()
            )
            split = self.split[tree, node] = rng.uniform(low[feature], high[feature])
            self.steps[tree, node] = 1
            self._grow(tree, 2 * node + 1, points[points[:, feature] <= split], rng)
            self._grow(tree, 2 * node + 2, points[points[:, feature] > split], rng)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 or less for inliers, close to 1 for clear outliers."""
        points = points.astype(np.float32)
        row_indices = np.arange(len(points))
        path_length = np.zeros(len(points))
        for feature, low, high, split, steps in zip(
            self.feature, self.low, self.high, self.split, self.steps
        ):
            node = np.zeros(len(points), int)
            survival_prob = np.ones(len(points))
            width = (high - low).sum(1) + self.slack
            for _ in range(self.depth):
                path_length += survival_prob * steps[node]
                clipped = np.minimum(
                    np.maximum(points, low.take(node, 0)), high.take(node, 0)
                )
                survival_prob *= width[node] / (
                    width[node] + np.abs(points - clipped).sum(1)
                )
                node = 2 * node + 1 + (points[row_indices, feature[node]] > split[node])
            path_length += survival_prob * steps[node]
        return 2 ** (
            -path_length / len(self.feature) / max(average_path_length(self.size), 1)
        )
