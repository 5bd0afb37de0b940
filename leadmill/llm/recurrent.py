"""A bidirectional GRU (Cho et al., 2014) that labels every byte in a batch of windows.

Each window is a column in an array of byte values, padded with `PAD_ID`. The gates use a hard
sigmoid (clipping to [0, 1]), which costs a tenth as much as the logistic sigmoid. It also makes the
update gate exactly zero on padding, so padding never changes the hidden state.
"""

from dataclasses import dataclass

import numpy as np

PAD_ID = 256


@dataclass
class Direction:
    """A unidirectional GRU. The first axis of `inputs` and `recurrent` is (update gate, reset gate, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "Direction":
        """Initialise with small random weights, biased so that the gates start partly open."""
        inputs = rng.normal(
            [[[0.3]], [[0.7]], [[0.0]]],
            [[[0.1]], [[0.1]], [[0.3]]],
            (3, PAD_ID + 1, hidden_size),
        )
        inputs[0, PAD_ID] = -1e4
        weights = (
            inputs,
            rng.normal(0, 0.1, (3, hidden_size, hidden_size)),
            rng.normal(0, 0.3, (n_classes, hidden_size)),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def run(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the hidden states, shaped (step, window, unit). If given, `tape` records activations for `gradients`."""
        states = np.zeros(
            (len(windows) + 1, windows.shape[1], self.recurrent.shape[1]),
            self.inputs.dtype,
        )
        for step, byte_ids in enumerate(windows):
            state = states[step]
            gates = self.inputs.take(byte_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:2] += hidden_proj[:2]
            update, reset = gates[:2].clip(0, 1, out=gates[:2])
            candidate = np.tanh(gates[2] + reset * hidden_proj[2])
            np.add(state, update * (candidate - state), out=states[step + 1])
            if tape is not None:
                tape.append((state, update, reset, candidate, hidden_proj[2]))
        return states[1:]

    def logits(self, states: np.ndarray) -> np.ndarray:
        """Return this direction's logits, shaped (class, step, window)."""
        return (self.outputs @ states.reshape(-1, states.shape[2]).T).reshape(
            len(self.outputs), *states.shape[:2]
        )

    def gradients(
        self, windows: np.ndarray, states: np.ndarray, tape: list, d_logits: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the weight gradients from the logit gradients using backpropagation through time."""
        d_output_states = np.tensordot(d_logits, self.outputs, (0, 0))
        d_gates = np.zeros((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step in reversed(range(len(windows))):
            state, update, reset, candidate, hidden_proj = tape[step]
            d_state = d_state + d_output_states[step]
            d_gates[2, step] = d_state * update * (1 - candidate * candidate)
            d_gates[1, step] = (
                d_gates[2, step] * hidden_proj * (reset * (1 - reset) > 0)
            )
            d_gates[0, step] = (
                d_state * (candidate - state) * (update * (1 - update) > 0)
            )
            d_hidden_proj = d_gates[:, step].copy()
            d_hidden_proj[2] *= reset
            d_recurrent += state.T @ d_hidden_proj
            d_state = d_state * (1 - update) + (
                d_hidden_proj @ self.recurrent.transpose(0, 2, 1)
            ).sum(axis=0)
        d_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, states.shape[2]):
            d_inputs[gate, :, unit] = np.bincount(
                windows.ravel(), d_gates[gate, ..., unit].ravel(), PAD_ID + 1
            )
        return [d_inputs, d_recurrent, np.tensordot(d_logits, states, 2)]


@dataclass
class ByteTagger:
    """A bidirectional GRU that sums the forward and backward logits at each byte."""

    forward: Direction
    backward: Direction

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays, in the same order as `gradients`."""
        return [
            param
            for direction in (self.forward, self.backward)
            for param in vars(direction).values()
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte class probabilities, shaped (class, step, window). Padding positions are zero."""
        return self._softmax(
            windows, self.forward.run(windows), self.backward.run(windows[::-1])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean per-byte cross-entropy, using each window's label for all its bytes."""
        tapes = [], []
        fwd_states = self.forward.run(windows, tapes[0])
        bwd_states = self.backward.run(windows[::-1], tapes[1])
        valid_mask = windows != PAD_ID
        d_logits = self._softmax(windows, fwd_states, bwd_states)
        d_logits -= (np.arange(len(d_logits))[:, None, None] == labels) & valid_mask
        d_logits /= int(valid_mask.sum())
        return [
            *self.forward.gradients(windows, fwd_states, tapes[0], d_logits),
            *self.backward.gradients(
                windows[::-1], bwd_states, tapes[1], d_logits[:, ::-1]
            ),
        ]

    def _softmax(
        self, windows: np.ndarray, fwd_states: np.ndarray, bwd_states: np.ndarray
    ) -> np.ndarray:
        probs = (
            self.forward.logits(fwd_states) + self.backward.logits(bwd_states)[:, ::-1]
        )
        probs -= probs.max(axis=0)
        np.exp(probs, out=probs)
        probs *= (windows != PAD_ID) / probs.sum(axis=0)
        return probs


def train_tagger(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
    lr: float = 0.03,
) -> ByteTagger:
    """Train a tagger with Adam, gradient clipping, linear learning rate decay and class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    tagger = ByteTagger(
        *(Direction.initial(hidden_size, len(class_counts), rng) for _ in range(2))
    )
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in tagger.weights()
    ]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=1 / class_counts[labels] / len(class_counts)
    )
    for step, batch_indices in enumerate(batches, 1):
        grads = tagger.gradients(windows[:, batch_indices], labels[batch_indices])
        norm = max(1.0, float(np.sqrt(sum((grad**2).sum() for grad in grads))))
        step_size = (
            lr * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            tagger.weights(), grads, moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger
