"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Both directions are stacked and run together. Arrays have shape (step, direction, unit, window),
so each step is a few matrix multiplications batched over hundreds of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _GruStep(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights. ``inward`` and ``recurrent`` rows: update gate, reset gate, candidate state."""

    embedding: np.ndarray
    inward: np.ndarray
    recurrent: np.ndarray
    outward: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialise random weights. The first embedding column starts at 1 and acts as a bias."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        embedding = init_weights(256, hidden_size)
        embedding[:, 0] = 1
        w_input = init_weights(2, 3 * hidden_size, hidden_size)
        w_recurrent = init_weights(2, 3 * hidden_size, hidden_size)
        # Bias the update gates towards the previous state so context is retained early in training.
        w_input[:, :hidden_size, 0] = 2
        bias = np.zeros((n_classes, 1), np.float32)
        return cls(
            embedding,
            w_input,
            w_recurrent,
            init_weights(2, n_classes, hidden_size),
            bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes shaped (position, window) to probabilities shaped (position, class, window)."""
        return self._softmax(
            [self.outward @ step.after for step in self._steps(windows)]
        )

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Compute the weighted cross-entropy loss and its gradient by backpropagation through time.

        All three arguments have shape (position, window).
        """
        hidden_size = self.recurrent.shape[-1]
        steps = list(self._steps(windows))
        probs = self._softmax([self.outward @ step.after for step in steps])
        one_hot = targets[:, None] == np.arange(len(self.bias))[:, None]
        loss = -(weights * np.log((probs * one_hot).sum(axis=1) + 1e-30)).sum()
        d_logits = _stack_bidirectional((probs - one_hot) * weights[:, None])

        d_output = self.outward.swapaxes(1, 2) @ d_logits
        d_input_proj = np.empty(
            (len(steps), 2, 3 * hidden_size, windows.shape[1]), d_logits.dtype
        )
        d_state_proj = np.empty_like(d_input_proj)
        d_state_next = 0
        for t, step in reversed(list(enumerate(steps))):
            update = step.gates[:, :hidden_size]
            reset = step.gates[:, hidden_size:]
            d_state = d_state_next + d_output[t]
            d_candidate = d_state * (1 - update) * (1 - step.proposal**2)
            d_gates = np.hstack(
                [d_state * (step.before - step.proposal), d_candidate * step.recalled]
            )
            d_gates *= step.gates * (1 - step.gates)
            np.concatenate([d_gates, d_candidate], axis=1, out=d_input_proj[t])
            np.concatenate([d_gates, d_candidate * reset], axis=1, out=d_state_proj[t])
            d_state_next = (
                d_state * update + self.recurrent.swapaxes(1, 2) @ d_state_proj[t]
            )

        byte_ids = _stack_bidirectional(windows)
        d_embedded = np.moveaxis(self.inward.swapaxes(1, 2) @ d_input_proj, 2, 0)
        d_embedding = [
            np.bincount(byte_ids.ravel(), d_unit.ravel(), 256) for d_unit in d_embedded
        ]
        states = np.stack([steps[0].before, *(step.after for step in steps)]).swapaxes(
            2, 3
        )
        return float(loss), ByteGru(
            embedding=np.stack(d_embedding, axis=1),
            inward=(d_input_proj @ self.embedding.take(byte_ids, axis=0)).sum(axis=0),
            recurrent=(d_state_proj @ states[:-1]).sum(axis=0),
            outward=(d_logits @ states[1:]).sum(axis=0),
            bias=d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _steps(self, windows: np.ndarray) -> Iterator[_GruStep]:
        hidden_size = self.recurrent.shape[-1]
        state = np.zeros((2, hidden_size, windows.shape[1]), self.recurrent.dtype)
        for byte_ids in _stack_bidirectional(windows):
            input_proj = self.inward @ self.embedding.take(byte_ids, axis=0).swapaxes(
                1, 2
            )
            state_proj = self.recurrent @ state
            gates = _sigmoid_inplace(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            candidate_proj = state_proj[:, 2 * hidden_size :]
            candidate = gates[:, hidden_size:] * candidate_proj
            candidate += input_proj[:, 2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= gates[:, :hidden_size]
            next_state += candidate
            yield _GruStep(state, gates, candidate_proj, candidate, next_state)
            state = next_state

    def _softmax(self, step_logits: list[np.ndarray]) -> np.ndarray:
        stacked = np.stack(step_logits)
        scores = stacked[:, 0] + stacked[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _sigmoid_inplace(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values
