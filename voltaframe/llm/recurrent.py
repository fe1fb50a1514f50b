"""A bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one (time, sequence, feature) array, and their lengths."""
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((lengths.max(), len(sequences), sequences[0].shape[1]), "f4")
    for i, s in enumerate(sequences):
        out[:len(s), i] = s
    return out, lengths


def reversed_in_place(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each sequence back to front within its own length; padding stays behind."""
    at = np.arange(len(x))[:, None]
    return x[np.where(at < lengths, lengths - 1 - at, at), np.arange(x.shape[1])]


class SequenceLabeller:
    """Two LSTMs read a sequence from either end; a logistic unit over both and the item itself gives each label."""

    def __init__(self, n_features: int, n_hidden: int, seed: int = 0):
        rng, h = np.random.default_rng(seed), n_hidden
        self.n_hidden = h
        self.weights = {"out": np.zeros(2 * h + n_features + 1, "f4")}
        for side in ("forward", "backward"):
            w = rng.normal(0, 1 / np.sqrt(n_features + h), (n_features + h + 1, 4 * h)).astype("f4")
            w[-1] = np.repeat([0, 1, 0, 0], h)  # gates start out remembering
            self.weights[side] = w

    def run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one LSTM, and what its gradient needs."""
        w, h = self.weights[side], self.n_hidden
        from_input = x @ w[:-1 - h] + w[-1]
        state = cell = np.zeros((x.shape[1], h), "f4")
        out, kept = np.empty((*x.shape[:2], h), "f4"), []
        for t in range(len(x)):
            z = from_input[t] + state @ w[-1 - h:-1]
            gates = sigmoid(z[:, :3 * h])
            fresh = np.tanh(z[:, 3 * h:])
            before, state_before = cell, state
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * fresh
            squashed = np.tanh(cell)
            state = out[t] = gates[:, 2 * h:] * squashed
            kept.append((gates, fresh, before, squashed, state_before))
        return out, kept

    def hidden(self, x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, kept_a = self.run("forward", x)
        back, kept_b = self.run("backward", reversed_in_place(x, lengths))
        return np.concatenate([ahead, reversed_in_place(back, lengths), x], axis=2), kept_a, kept_b

    def predict(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of the label for every item of every sequence."""
        x, lengths = padded(sequences)
        out = sigmoid(self.hidden(x, lengths)[0] @ self.weights["out"][:-1] + self.weights["out"][-1])
        return [out[:n, i] for i, n in enumerate(lengths)]

    def gradient(self, sequences: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all items."""
        x, lengths = padded(sequences)
        h = self.n_hidden
        hidden, kept_a, kept_b = self.hidden(x, lengths)
        error = sigmoid(hidden @ self.weights["out"][:-1] + self.weights["out"][-1]) - padded([y[:, None] for y in labels])[0][:, :, 0]
        error *= (np.arange(len(x))[:, None] < lengths) / lengths.sum()
        slope = {"out": np.r_[np.einsum("tb,tbk->k", error, hidden), error.sum()]}
        to_state = error[:, :, None] * self.weights["out"][:2 * h]
        slope["forward"] = self.gradient_of("forward", x, kept_a, to_state[:, :, :h])
        slope["backward"] = self.gradient_of("backward", reversed_in_place(x, lengths), kept_b,
                                             reversed_in_place(to_state[:, :, h:], lengths))
        return slope

    def gradient_of(self, side: str, x: np.ndarray, kept: list, to_state: np.ndarray) -> np.ndarray:
        w, h = self.weights[side], self.n_hidden
        slope = np.zeros_like(w)
        d_state = d_cell = np.zeros((x.shape[1], h), "f4")
        for t in reversed(range(len(x))):
            gates, fresh, before, squashed, state_before = kept[t]
            take, keep, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            d_state = d_state + to_state[t]
            d_cell = d_cell + d_state * show * (1 - squashed**2)
            dz = np.concatenate([d_cell * fresh * take * (1 - take), d_cell * before * keep * (1 - keep),
                                 d_state * squashed * show * (1 - show), d_cell * take * (1 - fresh**2)], axis=1)
            slope[:-1 - h] += x[t].T @ dz
            slope[-1 - h:-1] += state_before.T @ dz
            slope[-1] += dz.sum(axis=0)
            d_state, d_cell = dz @ w[-1 - h:-1].T, d_cell * keep
        return slope

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], epochs: int, batch: int = 32,
            rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(sequences))
            for start in range(0, len(order), batch):
                chosen = order[start:start + batch]
                slope = self.gradient([sequences[i] for i in chosen], [labels[i] for i in chosen])
                step += 1
                for k, g in slope.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] = (self.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (
                        np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype("f4")
