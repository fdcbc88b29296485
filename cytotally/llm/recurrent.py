"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Windows are the columns of a (time, batch) matrix of symbols. Both directions are computed in the same array operations,
so gates have the shape (gate, direction, batch, hidden), with the gates in the order update, reset, candidate.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from cytotally.llm.arrays import sigmoid

# Padding symbol for short windows. It saturates the update gate, so the hidden state carries over unchanged.
PADDING = 256
_NUM_SYMBOLS = 257
_GATE_SATURATION = 40.0


@dataclass(frozen=True)
class ByteTagger:
    """A byte-level sequence tagger with input, recurrent and output weights per direction, and an output bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        num_labels: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteTagger":
        """Create a network with randomly initialised weights."""
        inputs = rng.normal(0, 0.3, (3, 2 * _NUM_SYMBOLS, hidden_size))
        inputs[0, [PADDING, _NUM_SYMBOLS + PADDING]] = _GATE_SATURATION
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as :meth:`gradients`."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each label at each position, with shape (label, time, batch)."""
        return self._label(self._run(_bidirectional_indices(windows)))

    def _run(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run the forward pass and return all hidden states, with shape (direction, time + 1, batch, hidden)."""
        seq_len, _, batch_size = symbols.shape
        states = np.zeros(
            (2, seq_len + 1, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        for step in range(seq_len):
            state = states[:, step]
            input_proj = self.inputs.take(symbols[step], axis=1)
            hidden_proj = state @ self.recurrent
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            np.add(candidate, update * (state - candidate), out=states[:, step + 1])
            if tape is not None:
                tape.append((update, reset, candidate, hidden_proj[2]))
        return states

    def _label(self, states: np.ndarray) -> np.ndarray:
        _, _, batch_size, hidden_size = states.shape
        direction_logits = self.outputs @ states[:, 1:].reshape(2, -1, hidden_size).mT
        forward, backward = direction_logits.reshape(2, len(self.bias), -1, batch_size)
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate through time the mean cross-entropy of non-padding positions against their window's label."""
        symbols = _bidirectional_indices(windows)
        tape = []
        states = self._run(symbols, tape)
        (seq_len, batch_size), hidden_size = windows.shape, states.shape[-1]

        grad_logits = self._label(states)
        valid_mask = windows != PADDING
        grad_logits[labels, :, np.arange(batch_size)] -= 1
        grad_logits *= valid_mask / valid_mask.sum()
        grad_direction_logits = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
            2, len(self.bias), -1
        )
        grad_from_logits = (grad_direction_logits.mT @ self.outputs).reshape(
            2, seq_len, batch_size, hidden_size
        )

        grad_input_proj = np.empty(
            (3, seq_len, 2, batch_size, hidden_size), states.dtype
        )
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        for step in reversed(range(seq_len)):
            update, reset, candidate, hidden_proj = tape[step]
            prev_state = states[:, step]
            grad_state = grad_state + grad_from_logits[:, step]
            grad_gates = grad_input_proj[:, step]
            grad_gates[0] = (
                grad_state * (prev_state - candidate) * update * (1 - update)
            )
            grad_gates[2] = grad_state * (1 - update) * (1 - candidate * candidate)
            grad_gates[1] = grad_gates[2] * hidden_proj * reset * (1 - reset)
            grad_hidden_proj = np.stack(
                [grad_gates[0], grad_gates[1], grad_gates[2] * reset]
            )
            grad_recurrent += prev_state.mT @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)

        flat_indices = (
            symbols[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_inputs = np.stack(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in grad_input_proj
            ]
        )
        grad_outputs = grad_direction_logits @ states[:, 1:].reshape(2, -1, hidden_size)
        return [
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            grad_outputs,
            grad_logits.sum(axis=(1, 2)),
        ]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step (Kingma and Ba, 2015) per learning rate, each on a batch of windows and their labels."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            gradients = self.gradients(*batch)
            clip_divisor = max(
                1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            )
            for weights, gradient, m, v in zip(
                self.weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient / clip_divisor - m)
                v += 0.01 * (np.square(gradient / clip_divisor) - v)
                weights -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return each direction's row indices into the input weights, with shape (time, direction, batch)."""
    forward = windows.astype(np.intp)
    return np.stack([forward, forward[::-1] + _NUM_SYMBOLS], axis=1)
