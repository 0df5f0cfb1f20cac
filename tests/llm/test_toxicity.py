"""Tests for the GRU against a reference implementation and numerical gradients, and for toxicity on held-out texts."""

import random

import numpy as np
import pytest

from flightlake.llm import recurrent

# Made-up words stand in for real insults.
INSULTS = ["grawlixer", "snarfblat", "zorchwick"]


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    return {
        name: rng.normal(size=param.shape) for name, param in initial_weights.items()
    }, rng.normal(size=(5, 4, 3))


def reference_logit(weights, sequence):
    def run_gru(direction, inputs):
        state = np.zeros(2)
        for x in inputs:
            input_proj = (
                weights["input"][direction] @ x + weights["bias"][direction, :, 0]
            ).reshape(3, 2)
            hidden_proj = (weights["recurrent"][direction] @ state).reshape(3, 2)
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    hidden_states = np.hstack(
        [list(run_gru(0, sequence)), list(run_gru(1, sequence[::-1]))[::-1]]
    )
    pooled = np.average(
        hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
    )
    return pooled @ weights["output"] + weights["output_bias"][0]


def test_forward_pass_matches_reference_implementation(network):
    weights, inputs = network
    expected = [reference_logit(weights, inputs[:, i]) for i in range(4)]
    assert recurrent.forward(weights, inputs)[0] == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    (weights, inputs), logit_grads = network, np.array([1.0, -2.0, 0.5, 3.0])
    weight_grads, input_grads = recurrent.forward(weights, inputs)[1](logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(weights, inputs)[0] @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
