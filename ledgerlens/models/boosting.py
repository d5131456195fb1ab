"""Real AdaBoost (SAMME.R) over decision stumps, fitted per split.

With two classes a stump's leaf votes h = ½·ln(p1/p0), where p1 and p0 are the
weighted shares of the classes in it, and a row's weight is exp(-rate·y·F): y is
±1 and F the sum of the votes so far.  P(bad) = 1 / (1 + exp(-2·F/rounds)).
"""

from __future__ import annotations

import numpy as np

from .per_split import SplitClassifier

LEAST_SHARE = float(np.finfo(np.float64).eps)


def _vote(good: float, bad: float) -> float:
    share = np.clip(bad / (good + bad), LEAST_SHARE, 1 - LEAST_SHARE)
    return 0.5 * float(np.log(share) - np.log(1 - share))


class RealAdaBoost(SplitClassifier):
    """Boosting of depth-1 trees with learning rate ``rate``."""

    name = "adaboost"

    def __init__(self, rounds: int = 300, rate: float = 0.2):
        self.rounds, self.rate = rounds, rate

    def fit(self, x, y, ids, random) -> np.ndarray:
        """Per round the stump's feature, threshold and votes below and above it.
        Where no feature separates the rows, all get the same vote."""
        # Feature by feature, so that a round needs little memory beside the rows.
        columns = np.ascontiguousarray(x.T)
        orders = [np.argsort(column, kind="stable").astype(np.int32) for column in columns]
        cuts = [np.flatnonzero(np.diff(column[order]) > 0).astype(np.int32)
                for column, order in zip(columns, orders, strict=True)]
        stumps, votes = np.zeros((self.rounds, 4)), np.zeros(len(y))
        for stump in stumps:
            exponent = -self.rate * (2 * y - 1) * votes
            weight = np.exp(exponent - exponent.max())
            bad_weight = weight * y
            good_weight = weight - bad_weight
            all_bad, all_good = bad_weight.sum(), good_weight.sum()
            best = (np.inf,)
            for feature, (order, cut) in enumerate(zip(orders, cuts, strict=True)):
                if not len(cut):
                    continue
                bad, good = np.cumsum(bad_weight[order])[cut], np.cumsum(good_weight[order])[cut]
                with np.errstate(divide="ignore", invalid="ignore"):
                    mixed = good * bad / (good + bad) + (all_good - good) * (all_bad - bad) / (all_good + all_bad - good - bad)
                mixed[~np.isfinite(mixed)] = np.inf
                least = mixed.argmin()
                best = min(best, (mixed[least], cut[least], feature, good[least], bad[least]))
            if np.isfinite(best[0]):
                _, row, feature, good, bad = best
                low, high = columns[feature, orders[feature][row:row + 2]]
                middle = (low + high) / 2
                stump[:] = (feature, middle if middle < high else low, _vote(good, bad),
                            _vote(max(all_good - good, 0), max(all_bad - bad, 0)))
            else:
                stump[:] = (0, np.inf, _vote(all_good, all_bad), 0)
            votes += np.where(x[:, int(stump[0])] <= stump[1], stump[2], stump[3])
        return stumps

    def predict(self, model: np.ndarray, x) -> np.ndarray:
        feature, threshold, below, above = model.T
        votes = np.where(x[:, feature.astype(int)] <= threshold, below, above).sum(axis=1)
        return 1 / (1 + np.exp(-2 * votes / self.rounds))

    def importances(self, model: np.ndarray, n_features: int) -> np.ndarray:
        """A stump lies wholly on its feature: each feature's share of the rounds."""
        return np.bincount(model[:, 0].astype(int), np.isfinite(model[:, 1]), n_features) / self.rounds
