"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, direction, unit, window). Keeping the window (batch) axis last lets every
operation run over long contiguous rows, and one matrix multiplication advances both directions.
"""

from __future__ import annotations

import numpy as np

from stintlab.llm.learning import Weights, sigmoid


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize both directions, with rows for the reset gate, update gate and candidate state."""
    weights = {
        "from_input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "from_state": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, 0.1, 2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "output_bias": np.zeros(1),
    }
    return {name: array.astype(np.float32) for name, array in weights.items()}


def init_detector_units(weights: Weights, feature_indices: list[int]) -> None:
    """Initialize each direction's first unit, in place, to detect the given features.

    The unit tracks their sum at the current step, increasing the attention score and the logit.
    """
    units = weights["from_state"].shape[2]
    update_row, candidate_row = units, 2 * units
    for name in ("from_input", "from_state"):
        weights[name][:, [update_row, candidate_row]] = 0
    weights["from_input"][:, candidate_row, feature_indices] = 0.5
    weights["gate_bias"][:, update_row] = -4
    weights["attention"][::units] = weights["output"][::units] = 4
    weights["output_bias"][:] = -4


class ForwardPass:
    """Runs the network on ``inputs`` (step, feature, window) to compute per-window ``logits``.

    ``mask`` marks the steps that can be attended to; each window needs at least one.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ) -> None:
        n_steps, _, n_windows = inputs.shape
        units = weights["from_state"].shape[2]
        self.weights = weights
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self.states = np.zeros((n_steps + 1, 2, units, n_windows), inputs.dtype)
        self.trace = []
        for step in range(n_steps):
            state = self.states[step]
            x_proj = weights["from_input"] @ self.inputs[step]
            x_proj += weights["gate_bias"]
            h_proj = weights["from_state"] @ state
            gates = sigmoid(x_proj[:, :-units] + h_proj[:, :-units])
            reset, update = gates[:, :units], gates[:, units:]
            candidate = np.tanh(x_proj[:, -units:] + reset * h_proj[:, -units:])
            np.add(candidate, update * (state - candidate), out=self.states[step + 1])
            if learning:
                self.trace.append((reset, update, candidate, h_proj[:, -units:]))

        self.outputs = np.concatenate(
            [self.states[1:, 0], self.states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self.outputs, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.values = weights["output"] @ self.outputs + weights["output_bias"]
        self.logits = (self.attention * self.values).sum(axis=0)

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits to the weights and inputs."""
        weights = self.weights
        units = self.states.shape[2]
        d_values = d_logits * self.attention
        d_scores = d_values * (self.values - self.logits)
        d_outputs = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)

        d_state, d_x_proj, d_h_proj = 0, [], []
        for step, (reset, update, candidate, h_proj_cand) in reversed(
            list(enumerate(self.trace))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (self.states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * h_proj_cand * reset * (1 - reset)
            d_x_proj.append(np.concatenate([d_reset, d_update, d_candidate], axis=1))
            d_h_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = d_state * update + weights["from_state"].mT @ d_h_proj[-1]
        d_x_proj = np.stack(d_x_proj[::-1])
        d_h_proj = np.stack(d_h_proj[::-1])

        gradients = {
            "from_input": (d_x_proj @ self.inputs.mT).sum(axis=0),
            "from_state": (d_h_proj @ self.states[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,suw->u", d_scores, self.outputs),
            "output": np.einsum("sw,suw->u", d_values, self.outputs),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["from_input"].mT @ d_x_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
