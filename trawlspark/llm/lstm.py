"""A small bidirectional LSTM for labelling sequences, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Sequences are padded to a common length in groups of at most so many steps.
GROUP_STEPS = 1 << 16


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def reverse_index(lengths: np.ndarray, steps: int) -> np.ndarray:
    """For each sequence, its steps in reverse; the padding behind it stays in place."""
    step = np.arange(steps)[:, None]
    return np.where(step < lengths, lengths - 1 - step, step)


@dataclass
class Lstm:
    """One direction: weights of the input, of the state before, and the bias."""

    inputs: np.ndarray
    state: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, features: int, hidden: int, rng: np.random.Generator) -> Lstm:
        bias = np.zeros(4 * hidden, np.float32)
        bias[hidden:2 * hidden] = 1
        return cls(rng.normal(0, 0.1, (features, 4 * hidden)).astype(np.float32),
                   rng.normal(0, hidden ** -0.5, (hidden, 4 * hidden)).astype(np.float32), bias)

    def run(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States for every step of ``x`` (steps, sequences, features), and what ``learn`` needs."""
        steps, n, hidden = len(x), x.shape[1], len(self.state)
        fixed = x.reshape(steps * n, -1) @ self.inputs + self.bias
        fixed = fixed.reshape(steps, n, -1)
        out, cells = np.zeros((steps + 1, n, hidden), np.float32), np.zeros((steps + 1, n, hidden), np.float32)
        gates = np.empty_like(fixed)
        for t in range(steps):
            z = fixed[t] + out[t - 1] @ self.state if t else fixed[t]
            g = gates[t]
            g[:, :3 * hidden] = sigmoid(z[:, :3 * hidden])
            g[:, 3 * hidden:] = np.tanh(z[:, 3 * hidden:])
            i, f, o, new = np.split(g, 4, axis=1)
            cells[t] = i * new + (f * cells[t - 1] if t else 0)
            out[t] = o * np.tanh(cells[t])
        return out[:-1], (x, gates, cells, out)

    def learn(self, kept: tuple, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weights from those of the states."""
        x, gates, cells, out = kept
        steps, n, hidden = slope.shape
        into = np.empty_like(gates)
        state, cell = np.zeros((n, hidden), np.float32), np.zeros((n, hidden), np.float32)
        for t in range(steps - 1, -1, -1):
            i, f, o, new = np.split(gates[t], 4, axis=1)
            bent = np.tanh(cells[t])
            state = slope[t] + state
            cell = cell + state * o * (1 - bent ** 2)
            before = cells[t - 1] if t else np.zeros_like(cell)
            into[t] = np.concatenate([cell * new * i * (1 - i), cell * before * f * (1 - f),
                                      state * bent * o * (1 - o), cell * i * (1 - new ** 2)], 1)
            state, cell = into[t] @ self.state.T, cell * f
        flat = into.reshape(steps * n, -1)
        earlier = out[:steps - 1].reshape((steps - 1) * n, hidden)
        return [x.reshape(steps * n, -1).T @ flat, earlier.T @ into[1:].reshape((steps - 1) * n, -1), flat.sum(0)]


@dataclass
class SequenceLabeller:
    """Reads a sequence in both directions and gives every step a probability."""

    forward: Lstm
    backward: Lstm
    weight: np.ndarray
    bias: np.ndarray

    def _run(self, x: np.ndarray, lengths: np.ndarray) -> tuple:
        turn = reverse_index(lengths, len(x)), np.arange(x.shape[1])
        ahead, kept = self.forward.run(x)
        back, kept_back = self.backward.run(x[turn])
        both = np.concatenate([ahead, back[turn]], 2)
        return both, sigmoid(both @ self.weight + self.bias), turn, kept, kept_back

    def probabilities(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """For each sequence of feature rows, one probability per row."""
        out: list[np.ndarray] = [np.zeros(0)] * len(sequences)
        order = sorted((i for i, s in enumerate(sequences) if len(s)), key=lambda i: len(sequences[i]))
        while order:
            most = max(1, GROUP_STEPS // len(sequences[order[-1]]))
            group, order = order[-most:], order[:-most]
            x, lengths = padded([sequences[i] for i in group])
            p = self._run(x, lengths)[1]
            for k, i in enumerate(group):
                out[i] = p[:lengths[k], k]
        return out

    @classmethod
    def train(cls, sequences: list[np.ndarray], labels: list[np.ndarray], hidden: int = 16, passes: int = 16,
              batch: int = 24, rate: float = 0.01, seed: int = 7) -> SequenceLabeller:
        """Fit by Adam on the log loss; sequences must not be empty, and steps labelled NaN don't count."""
        rng = np.random.default_rng(seed)
        width = sequences[0].shape[1]
        model = cls(Lstm.start(width, hidden, rng), Lstm.start(width, hidden, rng),
                    rng.normal(0, 0.1, 2 * hidden).astype(np.float32), np.zeros(1, np.float32))
        weights = [w for part in (model.forward, model.backward) for w in (part.inputs, part.state, part.bias)]
        weights += [model.weight, model.bias]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for past in range(passes):
            order = rng.permutation(len(sequences))
            order = order[np.argsort([len(sequences[i]) // 8 for i in order], kind="stable")]
            for low in rng.permutation(np.arange(0, len(order), batch)).tolist():
                group = order[low:low + batch]
                x, lengths = padded([sequences[i] for i in group])
                y = padded([labels[i][:, None] for i in group])[0][:, :, 0]
                both, p, turn, kept, kept_back = model._run(x, lengths)
                counts = (np.arange(len(x))[:, None] < lengths) & ~np.isnan(y)
                error = np.where(counts, p - y, 0).astype(np.float32) / max(counts.sum(), 1)
                slope = error[:, :, None] * model.weight
                found = [*model.forward.learn(kept, slope[:, :, :hidden]),
                         *model.backward.learn(kept_back, slope[:, :, hidden:][turn]),
                         np.einsum("tn,tnh->h", error, both), error.sum(keepdims=True)[0]]
                step += 1
                for w, g, m, s in zip(weights, found, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (1 - past / passes) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        return model


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side (steps, sequences, features) and their lengths."""
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((lengths.max(), len(sequences), sequences[0].shape[1]), np.float32)
    for k, s in enumerate(sequences):
        out[:len(s), k] = s
    return out, lengths
