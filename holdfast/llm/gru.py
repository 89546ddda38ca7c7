"""A bidirectional GRU that predicts class probabilities for each byte in a window.

Windows are arrays of byte values with shape (time, batch), padded with `PAD`. Both directions are computed in the same
NumPy calls: axis 0 of the gate arrays indexes the update gate, reset gate and candidate, and axis 1 the direction.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256

_VOCAB_SIZE = 257
# Adam decay rates for the first and second moment estimates.
_BETAS = (0.9, 0.99)


class Network(NamedTuple):
    """The GRU weights. `inputs` is an embedding that maps a byte directly to the three gate inputs.

    The `PAD` embedding is zero, which keeps the backward hidden state at zero until the last non-padding byte.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        inputs = rng.normal(0, 0.3, (3, 2, _VOCAB_SIZE, hidden_size))
        # Initialize the update gate with a negative bias so the hidden state retains several words of context.
        inputs[0] -= 0.7
        inputs[:, :, PAD] = 0
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        output = rng.normal(0, 1 / hidden_size**0.5, (2, n_classes, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, output, np.zeros(n_classes))
            )
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (class, time, batch). Padded positions are all zero."""
        return self._classify(self._run(windows), windows)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean per-byte cross-entropy loss using backpropagation through time.

        The target for each byte is the label of its window.
        """
        tape: list[tuple[np.ndarray, np.ndarray]] = []
        states = self._run(windows, tape)
        valid_mask = windows != PAD
        d_logits = self._classify(states, windows)
        d_logits[labels, :, np.arange(len(labels))] -= valid_mask.T
        d_logits /= int(valid_mask.sum())
        d_direction_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(
            2, 0, 3, 1
        )
        d_from_output = d_direction_logits @ self.output

        d_gate_inputs = np.empty((3, 2, *windows.shape, states.shape[-1]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_from_next = 0
        recurrent_transposed = self.recurrent.swapaxes(-1, -2).copy()
        for step in reversed(range(len(windows))):
            (update, reset, candidate), hidden_proj = tape[step]
            d_state = d_from_output[step] + d_from_next
            prev_state = states[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_gates = np.stack(
                [
                    d_state * (candidate - prev_state),
                    d_candidate * hidden_proj,
                    d_candidate,
                ]
            )
            d_gates[0] *= 2 * update * (1 - update)
            d_gates[1] *= 2 * reset * (1 - reset)
            d_gate_inputs[:, :, step] = d_gates
            d_gates[2] *= reset
            d_recurrent += prev_state.swapaxes(-1, -2) @ d_gates
            d_from_next = d_state * (1 - update) + (d_gates @ recurrent_transposed).sum(
                axis=0
            )

        unique_bytes = np.unique(windows[valid_mask])
        one_hot = (
            np.stack([windows, windows[::-1]]).reshape(2, 1, -1)
            == unique_bytes[:, None]
        )
        d_inputs = np.zeros_like(self.inputs)
        d_inputs[:, :, unique_bytes] = one_hot.astype(
            states.dtype
        ) @ d_gate_inputs.reshape(3, 2, windows.size, -1)
        d_output = (d_direction_logits.swapaxes(-1, -2) @ states[1:]).sum(axis=0)
        return Network(d_inputs, d_recurrent, d_output, d_logits.sum(axis=(1, 2)))

    def _run(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states, with shape (time + 1, direction, batch, hidden)."""
        hidden_size = self.recurrent.shape[-1]
        embeddings = self.inputs.reshape(3, 2 * _VOCAB_SIZE, hidden_size)
        input_ids = np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
            np.intp
        )
        states = np.empty(
            (len(windows) + 1, 2, windows.shape[1], hidden_size), embeddings.dtype
        )
        states[0] = 0
        for prev_state, next_state, step_ids in zip(states, states[1:], input_ids):
            gates = embeddings.take(step_ids, axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster in NumPy.
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += np.multiply(gates[1], hidden_proj[2], out=next_state)
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= gates[0]
            next_state += prev_state
            if tape is not None:
                tape.append((gates, hidden_proj[2]))
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[1:].swapaxes(-1, -2)
        logits = (
            direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        ).swapaxes(0, 1)
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits * ((windows != PAD) / exp_logits.sum(axis=0))


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> Network:
    """Run one Adam step per (windows, labels) batch at the scheduled learning rate, clipping gradients to norm 1."""
    network = Network(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in _BETAS
    )
    for step, (lr, batch) in enumerate(zip(lr_schedule, batches), start=1):
        grads = network.gradient(*batch)
        clip_scale = 1 / max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        )
        step_size = lr * (1 - _BETAS[1] ** step) ** 0.5 / (1 - _BETAS[0] ** step)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _BETAS[0]) * (clip_scale * grad - first_moment)
            second_moment += (1 - _BETAS[1]) * (
                np.square(clip_scale * grad) - second_moment
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
