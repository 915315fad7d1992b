"""Linear-chain conditional random field over categorical features, in numpy.

An item has a fixed number of feature slots, each with one feature (any hashable value).
Training maximises the penalised likelihood of a small labelled set; decoding runs
Viterbi over many chains in step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class ChainModel:
    """Weights of features and of label changes.  Features never seen in training weigh nothing."""

    def __init__(self, labels: Sequence[str]):
        self.labels = list(labels)
        self.index: dict = {}
        self.weights = np.zeros((1, len(self.labels)))
        self.changes = np.zeros((len(self.labels), len(self.labels)))

    def _places(self, items: Sequence[tuple]) -> np.ndarray:
        get = self.index.get
        return np.array([[get((k, f), 0) for k, f in enumerate(item)] for item in items], np.int64)

    def train(self, chains: Sequence[tuple[Sequence[tuple], Sequence[str]]], steps: int = 80,
              rate: float = 0.15, penalty: float = 0.02) -> ChainModel:
        """``chains``: the features of each item and its label."""
        for items, _ in chains:
            for item in items:
                for k, f in enumerate(item):
                    self.index.setdefault((k, f), len(self.index) + 1)
        n, longest, slots = len(chains), max(len(c[0]) for c in chains), len(chains[0][0][0])
        places = np.zeros((n, longest, slots), np.int64)
        gold = np.zeros((n, longest), np.int64)
        real = np.zeros((n, longest), bool)
        for c, (items, names) in enumerate(chains):
            places[c, :len(items)] = self._places(items)
            gold[c, :len(items)] = [self.labels.index(x) for x in names]
            real[c, :len(items)] = True
        size = (len(self.index) + 1, len(self.labels))
        seen, seen_changes = np.zeros(size), np.zeros_like(self.changes)
        one = np.eye(len(self.labels))[gold] * real[..., None]
        np.add.at(seen, places, one[:, :, None, :])
        np.add.at(seen_changes, (gold[:, :-1][real[:, 1:]], gold[:, 1:][real[:, 1:]]), 1)

        values = [np.zeros(size), np.zeros_like(self.changes)]
        means, squares = [0 * v for v in values], [0 * v for v in values]
        for step in range(1, steps + 1):
            expected = self._expected(places, real, *values)
            for k, (value, wanted, got) in enumerate(zip(values, (seen, seen_changes), expected)):
                slope = (wanted - got) / n - penalty * value / n
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
                value += rate * means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.changes = values
        self.weights[0] = 0
        return self

    @staticmethod
    def _expected(places: np.ndarray, real: np.ndarray, weights: np.ndarray, changes: np.ndarray) -> tuple:
        """Expected feature and change counts under the model (forward-backward)."""
        scores = weights[places].sum(axis=2)
        n, longest, labels = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            step = _log_sum(ahead[:, t - 1, :, None] + changes, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = _log_sum(changes + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(real[:, t + 1, None], step, 0)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + back - total) * real[..., None]
        features = np.zeros_like(weights)
        np.add.at(features, places, chance[:, :, None, :])
        pairs = ahead[:, :-1, :, None] + changes + (scores + back)[:, 1:, None, :] - total[..., None]
        return features, (np.exp(np.minimum(pairs, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))

    def scores(self, items: Sequence[tuple]) -> np.ndarray:
        return self.weights[self._places(items)].sum(axis=1) if len(items) else np.zeros((0, len(self.labels)))

    def certain(self, item: tuple, label: str) -> bool:
        """Whether the best path gives such an item this label whatever its neighbours are."""
        score, own = self.scores([item])[0], self.labels.index(label)
        lead = score[own] - np.delete(score, own).max()
        return bool(lead > 2 * (self.changes.max() - self.changes.min()))

    def decode(self, items: Sequence[tuple], lengths: Sequence[int]) -> list[str]:
        """The best labels of all items; ``lengths`` cuts them into chains."""
        scores, lengths = self.scores(items), np.asarray(lengths, np.int64)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        came = np.zeros(scores.shape, np.int64)
        best = scores.copy()
        for t in range(1, int(lengths.max(initial=0))):
            at = starts[:np.searchsorted(-lengths, -t)] + t
            ways = best[at - 1][:, :, None] + self.changes
            came[at] = ways.argmax(axis=1)
            best[at] += ways.max(axis=1)
        found = np.zeros(len(scores), np.int64)
        some = lengths > 0
        last = (starts + lengths - 1)[some]
        found[last] = best[last].argmax(axis=1)
        for t in range(int(lengths.max(initial=0)) - 1, 0, -1):
            at = starts[:np.searchsorted(-lengths, -t)] + t
            found[at - 1] = came[at, found[at]]
        return [self.labels[k] for k in found]
