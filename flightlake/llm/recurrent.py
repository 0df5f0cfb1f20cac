"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). Inputs have shape
(step, sequence, feature). Hidden states put the sequence axis last, so that each gate is one contiguous array.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]
# Maps the gradient with respect to the logits to the gradients with respect to the weights and the inputs.
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(features: int, units: int, rng: np.random.Generator) -> Weights:
    """Return random weights for ``units`` hidden units per direction. Row order: update gate, reset gate, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[-1] ** -0.5, size=shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * units, features),
        "recurrent": sample_normal(2, 3 * units, units) / 2,
        "bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": sample_normal(2 * units),
        "output": sample_normal(2 * units),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
    """Return one logit per sequence and a function that backpropagates gradients from those logits."""
    passes = [
        _run(weights, direction, inputs[order])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = np.concatenate(
        [gru_pass.states[1:][order] for gru_pass, order in zip(passes, _DIRECTIONS)],
        axis=1,
    )
    scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = attention * grad_logits
        grad_scores = grad_step_logits * (step_logits - pooled)
        grad_states = sum(
            weights[name][:, None] * grad[:, None]
            for name, grad in (("output", grad_step_logits), ("attention", grad_scores))
        )
        pass_grads = [
            gru_pass.backward(grad_half[order])
            for gru_pass, order, grad_half in zip(
                passes, _DIRECTIONS, np.split(grad_states, 2, axis=1)
            )
        ]
        gradients = {
            name: np.stack([grads[name] for grads, _ in pass_grads])
            for name in pass_grads[0][0]
        } | {
            "attention": np.einsum("tus,ts->u", states, grad_scores),
            "output": np.einsum("tus,ts->u", states, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, sum(
            grad_inputs[order]
            for (_, grad_inputs), order in zip(pass_grads, _DIRECTIONS)
        )

    return pooled + weights["output_bias"], backward


@dataclass
class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    weights: Weights
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments.get(name, (0, 0))
            mean, mean_sq = self.moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.999 * mean_sq + 0.001 * gradient**2,
            )
            denominator = np.sqrt(mean_sq / (1 - 0.999**self.steps)) + 1e-6
            self.weights[name] -= (
                learning_rate * mean / (1 - 0.9**self.steps) / denominator
            )


@dataclass(frozen=True)
class _GRUPass:
    """The cached forward pass for one direction. ``states`` begins with the initial zero state."""

    input_weights: np.ndarray
    recurrent_weights: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: np.ndarray

    def backward(self, grad_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        prev_states = self.states[:-1]
        units = self.states.shape[1]
        update, reset, candidate = np.split(self.gates, 3, axis=1)
        hidden_proj = self.recurrent_weights[2 * units :] @ prev_states
        # Local derivatives of the state with respect to each gate's pre-activation and its recurrent term.
        d_candidate = update * (1 - candidate**2)
        d_gates = [
            (candidate - prev_states) * update * (1 - update),
            d_candidate * hidden_proj * reset * (1 - reset),
        ]
        grad_preactivation = np.concatenate([*d_gates, d_candidate], axis=1)
        grad_hidden_proj = np.concatenate([*d_gates, d_candidate * reset], axis=1)
        grad_hidden = np.zeros_like(prev_states[0])
        for step in reversed(range(len(prev_states))):
            grad_hidden += grad_states[step]
            grad_tiled = np.tile(grad_hidden, (3, 1))
            grad_preactivation[step] *= grad_tiled
            grad_hidden_proj[step] *= grad_tiled
            grad_hidden = (
                grad_hidden * (1 - update[step])
                + self.recurrent_weights.T @ grad_hidden_proj[step]
            )
        gradients = {
            "input": (grad_preactivation @ self.inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ prev_states.transpose(0, 2, 1)).sum(
                axis=0
            ),
            "bias": grad_preactivation.sum(axis=(0, 2))[:, None],
        }
        return gradients, grad_preactivation.transpose(0, 2, 1) @ self.input_weights


def _run(weights: Weights, direction: int, inputs: np.ndarray) -> _GRUPass:
    recurrent_weights = weights["recurrent"][direction]
    (num_steps, batch_size, _), units = inputs.shape, recurrent_weights.shape[1]
    gates = weights["input"][direction] @ inputs.transpose(0, 2, 1)
    gates += weights["bias"][direction]
    states = np.zeros((num_steps + 1, units, batch_size), gates.dtype)
    for step in range(num_steps):
        state = states[step]
        sigmoid_gates = gates[step, : 2 * units]
        candidate = gates[step, 2 * units :]
        hidden_proj = recurrent_weights @ state
        sigmoid_gates[:] = sigmoid(sigmoid_gates + hidden_proj[: 2 * units])
        np.tanh(
            candidate + sigmoid_gates[units:] * hidden_proj[2 * units :], out=candidate
        )
        np.add(state, sigmoid_gates[:units] * (candidate - state), out=states[step + 1])
    return _GRUPass(
        weights["input"][direction], recurrent_weights, inputs, states, gates
    )
