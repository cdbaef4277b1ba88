"""Small gradient-boosted trees for binary labels, fitted in memory on a bounded
number of rows and cheap to send to tasks."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic boosting.  ``trees`` hold (feature, threshold, left, right) or a leaf value."""

    rounds: int = 60
    depth: int = 3
    rate: float = 0.3
    least_rows: int = 10
    base: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        share = labels.mean().clip(1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 17)[1:-1], method="lower")) for c in rows.T]
        total = np.full(len(rows), self.base)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-total))
            tree = self._grow(rows, labels - chance, chance * (1 - chance), cuts, self.depth)
            self.trees.append(tree)
            total += _values(tree, rows)
        return self

    def _grow(self, rows, slope, curve, cuts, depth):
        def gain(at):
            return slope[at].sum() ** 2 / (curve[at].sum() + 1)

        best = (1e-6, None)
        if depth and len(rows) >= 2 * self.least_rows:
            whole = gain(slice(None))
            for k, thresholds in enumerate(cuts):
                for t in thresholds:
                    low = rows[:, k] <= t
                    if self.least_rows <= low.sum() <= len(rows) - self.least_rows:
                        best = max(best, (gain(low) + gain(~low) - whole, (k, float(t))), key=lambda x: x[0])
        if best[1] is None:
            return float(self.rate * slope.sum() / (curve.sum() + 1))
        low = rows[:, best[1][0]] <= best[1][1]
        sides = [self._grow(rows[s], slope[s], curve[s], cuts, depth - 1) for s in (low, ~low)]
        return (*best[1], *sides)

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 per row."""
        return 1 / (1 + np.exp(-(self.base + sum(_values(t, rows) for t in self.trees))))


def _values(tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, threshold, left, right = tree
    low, out = rows[:, feature] <= threshold, np.empty(len(rows))
    out[low], out[~low] = _values(left, rows[low]), _values(right, rows[~low])
    return out
