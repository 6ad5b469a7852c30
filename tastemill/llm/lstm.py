"""A bidirectional LSTM in NumPy that predicts one probability per time step for a batch of sequences."""

from collections.abc import Iterator, Sequence

import numpy as np

from tastemill.llm.additive_model import sigmoid
from tastemill.llm.texts import sizes_to_offsets

# Both directions are computed together, stacked along the first axis.
DIRECTIONS = np.array([[0], [1]])


class BiLstm:
    """Bidirectional LSTM over unpadded sequences, passed as concatenated rows plus sequence lengths."""

    def __init__(self, n_inputs: int, n_hidden: int, rng: np.random.Generator):
        shapes = {
            "input": (2, n_inputs, 4 * n_hidden),
            "recurrent": (2, n_hidden, 4 * n_hidden),
            "gate_bias": (2, 1, 4 * n_hidden),
            "output": (2, n_hidden, 1),
            "shortcut": (n_inputs,),
            "bias": (1,),
        }
        self.n_hidden = n_hidden
        self.weights = {
            name: rng.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, conditioned on its entire sequence."""
        return self._read_out(inputs, self._hidden_states(inputs, lengths))

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        n_steps: int,
        rng: np.random.Generator,
        batch_size: int = 24,
        learning_rate: float = 0.03,
        weight_decay: float = 0.02,
    ) -> None:
        """Minimise log loss on (sequence, labels) pairs using Adam with learning rate decay."""
        by_length = sorted(examples, key=lambda example: len(example[1]))
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(weight) for name, weight in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            # Batch sequences of similar length so that their time steps are computed together.
            indices = rng.normal(
                rng.integers(len(by_length)), len(by_length) / 8, batch_size
            )
            inputs, labels = zip(
                *(by_length[i] for i in indices.astype(int) % len(by_length)),
                strict=True
            )
            gradients = self.gradients(
                np.vstack(inputs),
                np.array(list(map(len, labels))),
                np.concatenate(labels),
            )
            step_size = learning_rate * min(1, 2 - 2 * step / (n_steps + 1))
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
                )
                self.weights[name] -= step_size * (
                    update + weight_decay * self.weights[name]
                )

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean log loss for each weight, using backpropagation through time."""
        tape = []
        hidden = self._hidden_states(inputs, lengths, tape)
        d_logits = (self._read_out(inputs, hidden) - labels) / len(labels)
        d_hidden = d_logits[:, None] * self.weights["output"].mT
        d_preactivations = np.zeros((2, len(inputs), 4 * self.n_hidden), hidden.dtype)
        prev_hidden = np.zeros_like(hidden)
        dh_next, dc_next = np.zeros((2, 2, len(lengths), self.n_hidden), hidden.dtype)
        for rows, h_prev, c_prev, gates, candidate, tanh_c in reversed(tape):
            n_active = rows.shape[1]
            input_gate, forget_gate, output_gate = self._split(gates)
            dh = d_hidden[DIRECTIONS, rows] + dh_next[:, :n_active]
            dc = dh * output_gate * (1 - tanh_c**2) + dc_next[:, :n_active]
            d_gates = np.concatenate(
                [dc * candidate, dc * c_prev, dh * tanh_c], axis=-1
            )
            dz = np.concatenate(
                [d_gates * gates * (1 - gates), dc * input_gate * (1 - candidate**2)],
                axis=-1,
            )
            d_preactivations[DIRECTIONS, rows], prev_hidden[DIRECTIONS, rows] = (
                dz,
                h_prev,
            )
            dh_next[:, :n_active], dc_next[:, :n_active] = (
                dz @ self.weights["recurrent"].mT,
                dc * forget_gate,
            )
        return {
            "input": inputs.T @ d_preactivations,
            "recurrent": prev_hidden.mT @ d_preactivations,
            "gate_bias": d_preactivations.sum(axis=1, keepdims=True),
            "output": hidden.mT @ d_logits[:, None],
            "shortcut": d_logits @ inputs,
            "bias": d_logits.sum(keepdims=True),
        }

    def _hidden_states(
        self, inputs: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        input_projection = inputs @ self.weights["input"] + self.weights["gate_bias"]
        hidden = np.zeros((2, len(inputs), self.n_hidden), input_projection.dtype)
        h = c = np.zeros((2, len(lengths), self.n_hidden), input_projection.dtype)
        for rows in _time_steps(lengths):
            h_prev = h[:, : rows.shape[1]]
            c_prev = c[:, : rows.shape[1]]
            z = input_projection[DIRECTIONS, rows] + h_prev @ self.weights["recurrent"]
            gates = sigmoid(z[..., : -self.n_hidden])
            candidate = np.tanh(z[..., -self.n_hidden :])
            input_gate, forget_gate, output_gate = self._split(gates)
            c = forget_gate * c_prev + input_gate * candidate
            tanh_c = np.tanh(c)
            hidden[DIRECTIONS, rows] = h = output_gate * tanh_c
            if tape is not None:
                tape.append((rows, h_prev, c_prev, gates, candidate, tanh_c))
        return hidden

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[..., start : start + self.n_hidden]
            for start in range(0, 3 * self.n_hidden, self.n_hidden)
        ]

    def _read_out(self, inputs: np.ndarray, hidden: np.ndarray) -> np.ndarray:
        context_logits = (hidden @ self.weights["output"]).sum(axis=(0, 2))
        return sigmoid(
            context_logits + inputs @ self.weights["shortcut"] + self.weights["bias"]
        )


def _time_steps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices of the active sequences at each time step, longest first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = sizes_to_offsets(lengths)
    start_rows = np.stack([offsets[order], offsets[order + 1] - 1])
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield start_rows[:, :n_active] + step * (1 - 2 * DIRECTIONS)
