"""Neural network with one hidden layer, fitted per split."""

from __future__ import annotations

import numpy as np

from .per_split import SplitClassifier


class Perceptron(SplitClassifier):
    """``hidden`` rectified units and a softmax over the two classes, which with
    two classes is the logistic function of one output.  The loss is the mean
    log-loss plus ``penalty`` / 2 times the mean squared weight per row.  Adam
    takes at most ``max_iter`` passes over the rows and stops after ten passes
    without progress."""

    name = "mlp"

    def __init__(self, hidden: int = 200, penalty: float = 0.05, max_iter: int = 1000, rate: float = 0.001,
                 batch: int = 200, seed: int = 0):
        self.hidden, self.penalty, self.max_iter, self.rate, self.batch, self.seed = (
            hidden, penalty, max_iter, rate, batch, seed)

    def _forward(self, model, x) -> tuple[np.ndarray, np.ndarray]:
        inner, inner_bias, outer, outer_bias = model
        units = np.maximum(x @ inner + inner_bias, 0)
        return units, 1 / (1 + np.exp(-np.clip(units @ outer + outer_bias, -500, 500)))

    def fit(self, x, y, ids, random) -> list[np.ndarray]:
        widths = (x.shape[1], self.hidden)
        limits = np.sqrt(6 / (widths[0] + self.hidden)), np.sqrt(6 / (self.hidden + 1))
        model = [random.uniform(-limits[0], limits[0], widths), np.zeros(self.hidden),
                 random.uniform(-limits[1], limits[1], self.hidden), np.zeros(1)]
        means, squares = ([np.zeros_like(w) for w in model] for _ in range(2))
        best, waited, step = np.inf, 0, 0
        for _ in range(self.max_iter):
            loss = 0.0
            order = random.permutation(len(y))
            for start in range(0, len(y), self.batch):
                rows = order[start:start + self.batch]
                units, p = self._forward(model, x[rows])
                right = np.clip(np.where(y[rows] > 0.5, p, 1 - p), 1e-300, 1)
                loss += -np.log(right).sum() + self.penalty / 2 * ((model[0] ** 2).sum() + (model[2] ** 2).sum())
                error = (p - y[rows]) / len(rows)
                back = np.outer(error, model[2]) * (units > 0)
                slopes = [x[rows].T @ back + self.penalty / len(rows) * model[0], back.sum(axis=0),
                          units.T @ error + self.penalty / len(rows) * model[2], error.sum(keepdims=True)]
                step += 1
                for weights, slope, mean, square in zip(model, slopes, means, squares, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    weights -= self.rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            loss /= len(y)
            waited = 0 if loss < best - 1e-4 else waited + 1
            best = min(best, loss)
            if waited > 10:
                break
        return model

    def predict(self, model, x) -> np.ndarray:
        return self._forward(model, x)[1]
